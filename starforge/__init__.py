"""starforge: a PySpark library that turns operational clinic records into a
dimensional warehouse and reports on it.

Layers:

* ``starforge.functions``  - column expressions (NULL-aware predicates, exact means,
  length checks, seeded hash draws).
* ``starforge.sources``    - table specs, typed CSV/JDBC/Parquet IO and the
  run-partitioned warehouse store with its commit log.
* ``starforge.operators``  - schema-agnostic DataFrame operators: dense surrogate
  keys, incremental loads, cleansing, first-row deduplication, type 2 history,
  dimension extension, synthetic data, connected components.
* ``starforge.plans``      - the hospital pipeline built from those operators:
  staging, warehouse refresh, reports, data-quality views, operational loads.
* ``starforge.streaming``  - Structured Streaming versions of the report, the
  billing fact load and the doctor history.
"""

__version__ = "0.1.0"

"""Table specs and the IO layer: typed CSV, JDBC, Parquet and the warehouse store."""

"""The clinic pipeline: operational loads, warehouse refresh, reports and
data-quality views, composed from ``starforge.operators``."""

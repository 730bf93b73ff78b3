"""Structured Streaming jobs: the top-patients report, the billing fact load and
the doctor history, each kept current as source rows arrive."""

"""Movie and streaming catalog analytics on Spark: builds a star schema and reports from raw files."""

__version__ = "0.1.0"

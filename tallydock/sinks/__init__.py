"""Data sinks: the Parquet warehouse, SQL databases and CSV exports."""

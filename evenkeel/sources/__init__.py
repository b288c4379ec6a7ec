"""Data sources and sinks: spreadsheets, SQL databases and Parquet folders."""

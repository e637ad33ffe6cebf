"""Data sources and sinks: downloads, Parquet tables, CSV, the catalog and JDBC."""

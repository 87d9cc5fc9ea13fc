"""Storage layer: Parquet tables, the shared scratch directory, delimited exports and JDBC."""

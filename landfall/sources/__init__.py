"""Readers for the raw inputs: Parquet, delimited text, SAS7BDAT files and the code dictionary."""

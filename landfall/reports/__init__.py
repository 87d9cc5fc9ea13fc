"""Analytical reports over the star schema.

Each report is a DataFrame transformation with an entry point that takes ``(spark, data_dir)``.
Fact rows are aggregated first, so joins, windows and rankings operate only on the counts.
"""

"""Quality checks and profiling: keys, referential integrity, codes, missing values, duplicates."""

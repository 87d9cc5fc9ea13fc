"""The snowflake schema: table definitions and transformations from raw data."""

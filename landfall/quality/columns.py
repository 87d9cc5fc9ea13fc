"""Data dictionary with a description and current statistics for each column in the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from landfall.model.star import Star
from landfall.model.tables import TABLES, Table
from landfall.operators.joins import union_all


def describe_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per column with its metadata, null count and min/max, in a single pass."""
    column_profiles = (
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name == table.key).alias("is_key"),
            lit(field.name in table.partition_by).alias("is_partition"),
            lit(table.meaning_of(field.name)).alias("meaning"),
            expr("count(*) AS n_rows"),
            expr(f"count(*) - count(`{field.name}`) AS n_null"),
            expr(f"string(min(`{field.name}`)) AS least_value"),
            expr(f"string(max(`{field.name}`)) AS greatest_value"),
        )
        for field in table.schema
    )
    return rows.agg(array(*column_profiles).alias("entries")).select(inline("entries"))


def describe_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary for the six tables, with each column's null count and min/max."""
    star = Star(spark, data_dir)
    return union_all(describe_columns(table, star.rows(table)) for table in TABLES)

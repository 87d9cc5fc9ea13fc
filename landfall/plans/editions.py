"""Yearly refreshes of the airport and demographics tables from new source snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from landfall.model.demographics import build_demographics
from landfall.model.lake import Lake
from landfall.model.places import airport_rows
from landfall.model.tables import AIRPORT, DEMOGRAPHICS
from landfall.plans.build import ensure_lake_with_table
from landfall.quality.keys import check_key
from landfall.sources.delimited import read_airport_csv, read_demographics_csv
from landfall.storage.scratch import materialize


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys added, removed or changed between two deduplicated snapshots."""
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    change_type = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        combined_df.dropna(subset=key)
        .groupBy(*old_df.columns)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy(key)
        .agg(
            count_if("in_old").alias("n_old"),
            count_if("in_new").alias("n_new"),
            bool_or(col("in_old") != col("in_new")).alias("differs"),
        )
        .filter("differs")
        .select(key, change_type.alias("change"), "n_old", "n_new")
    )


def refresh_airports(
    lake: Lake, records: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Overwrite the airport table with a new snapshot and return the diff."""
    table = lake.complete_table(AIRPORT)
    table.recover()
    old_df = table.read()
    new_df = materialize(airport_rows(records))
    check_key(new_df, AIRPORT.name, AIRPORT.key, strict=strict)
    diff_df = materialize(diff_snapshots(old_df, new_df, AIRPORT.key))
    table.rewrite_partitions(new_df, table.partitions_of(old_df.unionByName(new_df)))
    return diff_df


def refresh_states(lake: Lake, records: DataFrame, *, strict: bool = False) -> None:
    """Overwrite only the demographics partitions for states present in the new snapshot."""
    table = lake.complete_table(DEMOGRAPHICS)
    table.recover()
    new_df = materialize(build_demographics(records))
    state_partitions = table.partitions_of(new_df)
    retained_df = table.read().filter(~table.in_partitions(state_partitions))
    check_key(
        retained_df.unionByName(new_df),
        DEMOGRAPHICS.name,
        DEMOGRAPHICS.key,
        strict=strict,
    )
    table.rewrite_partitions(new_df, state_partitions)


def refresh_airport_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the airports in the lake at ``output``; return those added, removed or changed."""
    lake = ensure_lake_with_table(spark, data_dir, AIRPORT, output)
    records = read_airport_csv(spark, data_dir, lake.rejected_lines_folder(AIRPORT))
    return refresh_airports(lake, records)


def refresh_demographics_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the states present in the new city files; return the full demographics table."""
    lake = ensure_lake_with_table(spark, data_dir, DEMOGRAPHICS, output)
    records = read_demographics_csv(
        spark, data_dir, lake.rejected_lines_folder(DEMOGRAPHICS)
    )
    refresh_states(lake, records)
    return lake.read(DEMOGRAPHICS)

"""Incrementally update the stored arrivals table from the daily feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from landfall.functions.numbers import floor_to_integer
from landfall.model.feed import (
    VERSIONED_ARRIVALS,
    FULL_ARRIVALS,
    get_latest_messages,
    to_messages,
)
from landfall.model.lake import Lake
from landfall.model.tables import ARRIVALS
from landfall.operators.changes import build_key_range_filter, find_rows_with_new_keys
from landfall.plans.build import ensure_lake_with_table
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_FEED
from landfall.storage import files
from landfall.storage.scratch import materialize
from landfall.storage.table import StoredTable
from landfall.storage.upsert import upsert


def get_null_key_quarantine(spark: SparkSession, root: str) -> StoredTable:
    """Return the quarantine table under ``root`` for raw messages with a null record id."""
    return StoredTable(
        spark, files.join(root, "quarantine", "messages"), ARRIVALS_FEED.schema
    )


def quarantine_null_keys(feed: DataFrame, root: str) -> None:
    """Append messages with a null record id to the quarantine table, skipping duplicates."""
    quarantine = get_null_key_quarantine(feed.sparkSession, root)
    null_key_messages = feed.filter(
        isnull(floor_to_integer("cicid", "bigint"))
    ).distinct()
    if quarantine.exists():
        null_key_messages = null_key_messages.join(
            quarantine.read(), "feed_seq", "left_anti"
        )
    quarantine.write(null_key_messages, "append")


def append_arrivals(lake: Lake, feed: DataFrame) -> DataFrame:
    """Append the latest message for each id not yet in the table and return the appended rows."""
    table = lake.complete_table(FULL_ARRIVALS)
    table.recover()
    quarantine_null_keys(feed, lake.root)
    latest_messages = materialize(get_latest_messages(to_messages(feed)))
    new_df = materialize(
        find_rows_with_new_keys(latest_messages, table.read(), ARRIVALS.key)
    )
    table.write(new_df.to(table.schema), "append")
    stored_df = table.read().filter(build_key_range_filter(new_df, ARRIVALS.key))
    return stored_df.join(new_df, ARRIVALS.key, "left_semi").select(
        *ARRIVALS.schema.names
    )


def merge_arrivals(lake: Lake, feed: DataFrame) -> None:
    """Upsert the latest message for each id into the arrivals table."""
    table = lake.complete_table(FULL_ARRIVALS)
    quarantine_null_keys(feed, lake.root)
    upsert(
        table,
        get_latest_messages(to_messages(feed)).to(table.schema),
        ARRIVALS.key,
        "feed_seq",
    )


def append_new_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new feed records to the lake at ``output`` without modifying existing rows."""
    lake = ensure_lake_with_table(spark, data_dir, ARRIVALS, output)
    return append_arrivals(lake, read_raw(spark, data_dir, ARRIVALS_FEED))


def merge_arrival_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's corrections, departures and new arrivals; return the full table."""
    lake = ensure_lake_with_table(spark, data_dir, ARRIVALS, output)
    merge_arrivals(lake, read_raw(spark, data_dir, ARRIVALS_FEED))
    return lake.read(VERSIONED_ARRIVALS)

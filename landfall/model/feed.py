"""The daily feed: each message is a full arrival record, and a higher ``feed_seq`` is newer."""

from pyspark.sql import Column, DataFrame

from landfall.model.arrivals import convert_raw_arrivals
from landfall.model.tables import ARRIVALS, PUBLISHED_ARRIVALS
from landfall.operators.groups import max_row_per_key

# The arrivals schema used for merges. ``feed_seq`` reads as null in files from the monthly load.
VERSIONED_ARRIVALS = ARRIVALS.plus(feed_seq=("bigint", "Number of the last message"))
# Every column that an arrivals file may contain. Jobs that rewrite files must preserve them all.
FULL_ARRIVALS = PUBLISHED_ARRIVALS.plus(**VERSIONED_ARRIVALS.columns)


def to_messages(feed_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert feed rows to arrival records with ``feed_seq``, without deduplicating replays."""
    return convert_raw_arrivals(feed_df, "feed_seq", *extra_cols)


def get_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the message with the highest ``feed_seq`` for each non-null ``immi_id``."""
    return max_row_per_key(
        messages_df.dropna(subset="immi_id"), "immi_id", ["feed_seq"]
    )

"""Version history (SCD Type 2) of the records in the arrivals feed, for auditing changes."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from landfall.model.feed import to_messages
from landfall.model.lake import Lake
from landfall.model.tables import ARRIVALS
from landfall.operators.ordered import (
    Scan,
    lead_scan,
    lag_scan,
    scan_in_blocks,
    scan_with_window,
    exclusive_prefix_sum,
)
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_FEED
from landfall.storage.scratch import materialize, temporary_steps

TRACKED_COLUMNS = (
    "residency",
    "entry_port",
    "arrival_date",
    "arrival_state",
    "departure_date",
)
MESSAGES_PER_BLOCK = 16_384


def build_version_history(
    feed: DataFrame, block_messages: int = MESSAGES_PER_BLOCK
) -> DataFrame:
    """Return one row per id and version. Each message that changes a value starts a new version.

    Non-skewed ids need a single shuffle. A hot key (an id with more than ``block_messages`` rows)
    is sorted in blocks of that many sequence numbers, so it cannot overload a single task.
    """

    def apply_window_scans(rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        return scan_with_window(rows, ["immi_id"], "feed_seq", scans)

    def apply_block_scans(rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        block_id = expr(f"feed_seq div {block_messages}")
        return scan_in_blocks(
            materialize(rows), ["immi_id"], block_id, "feed_seq", scans
        )

    messages = to_messages(feed, "received_at").dropna(subset="immi_id")
    hot_keys = materialize(
        messages.groupBy("immi_id").count().filter(col("count") > block_messages)
    )
    if hot_keys.isEmpty():
        return _build_versions(messages, apply_window_scans)
    non_skewed_df = messages.join(hot_keys, "immi_id", "left_anti")
    skewed_df = messages.join(hot_keys, "immi_id", "left_semi").distinct()
    return _build_versions(non_skewed_df, apply_window_scans).unionByName(
        _build_versions(skewed_df, apply_block_scans)
    )


def arrival_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full version history of each feed record to the lake at ``output``."""
    with temporary_steps(spark):
        versions = build_version_history(read_raw(spark, data_dir, ARRIVALS_FEED))
        return Lake.at(spark, output).store("arrival_versions", versions)


def _build_versions(
    messages: DataFrame,
    apply_scans: Callable[[DataFrame, Mapping[str, Scan]], DataFrame],
) -> DataFrame:
    """Build numbered versions per id. Replayed messages match the previous row and are dropped."""
    values = struct(*ARRIVALS.schema.names)
    changes = (
        apply_scans(messages, {"before": lag_scan(values)})
        .filter(~values.eqNullSafe(col("before")))
        .select("immi_id", "feed_seq", "received_at", *TRACKED_COLUMNS)
    )
    version_scans = {
        "n_before": exclusive_prefix_sum(lit(1)),
        "to_seq": lead_scan(col("feed_seq")),
    }
    return apply_scans(changes, version_scans).select(
        "immi_id",
        (col("n_before") + 1).cast("int").alias("version"),
        col("feed_seq").alias("from_seq"),
        "to_seq",
        "received_at",
        *TRACKED_COLUMNS,
    )

"""Incrementally maintained dashboard counts of arrivals and departures per day and port.

Each batch appends a ledger entry per record, plus reversal entries for the versions it supersedes,
so late corrections update historical days without recomputing them.
The ledger stores each accepted version once, in files sorted by id, and each batch reads only the
ranges that cover its own ids.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from landfall.functions.numbers import null_to_zero
from landfall.model.arrivals import has_departed
from landfall.model.feed import VERSIONED_ARRIVALS, get_latest_messages, to_messages
from landfall.model.lake import Lake
from landfall.model.star import Star
from landfall.operators.changes import filter_by_incoming_keys
from landfall.operators.joins import join_null_safe
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_FEED
from landfall.storage.scratch import materialize
from landfall.storage.tally import IncrementalAggregate

GROUP_COLUMNS = {"arrival_date": "date", "entry_port": "string"}
METRIC_COLUMNS = ("n_arrivals", "n_departed")
VERSION_COLUMNS = {"immi_id": "bigint", "feed_seq": "bigint", "is_initial": "boolean"}


class Dashboard:
    """Dashboard aggregates for a lake. Batch and streaming updates may alternate in any order."""

    def __init__(self, lake: Lake) -> None:
        self.root = lake.path("dashboard")
        self._tally = IncrementalAggregate(
            lake.spark,
            self.root,
            GROUP_COLUMNS,
            METRIC_COLUMNS,
            VERSION_COLUMNS,
            sort_by=("immi_id",),
        )

    def is_loaded(self) -> bool:
        """Return whether the ledger has entries from the initial load of the arrivals table."""
        next_batch_number = self._tally.next_number()
        return (
            next_batch_number > 0
            and not self._tally.posted(next_batch_number).filter("is_initial").isEmpty()
        )

    def load(self, arrivals: DataFrame) -> None:
        """Run the initial load, skipping rows already superseded by an applied feed message.

        A row with a null ``feed_seq`` is superseded by any message for its id.
        """
        if self.is_loaded():
            raise FileExistsError(f"{self.root} has had its initial load already")
        entries = _entries(arrivals.to(VERSIONED_ARRIVALS.schema), is_initial=True)
        self._tally.post(entries, _with_reversals)

    def apply(self, feed: DataFrame) -> None:
        """Add new records to the counts and move corrected ones to their new day and port."""
        entries = _entries(to_messages(feed), is_initial=False)
        self._tally.post(get_latest_messages(entries), _with_reversals)

    def counts(self) -> DataFrame:
        """Return ``n_arrivals`` and ``n_departed`` per day and port."""
        return self._tally.counts()


def refresh_dashboard(
    dashboard: Dashboard, arrivals: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply the feed and return the counts, with each group's previous count as ``n_before``.

    ``arrivals`` is read only if the dashboard still needs its initial load.
    """
    if not dashboard.is_loaded():
        dashboard.load(arrivals)
    previous_counts = materialize(
        dashboard.counts().select(*GROUP_COLUMNS, col("n_arrivals").alias("n_before"))
    )
    dashboard.apply(feed)
    updated_counts = join_null_safe(
        dashboard.counts(), previous_counts, list(GROUP_COLUMNS), "left"
    )
    return updated_counts.withColumn("n_before", null_to_zero("n_before"))


def refresh_daily_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the dashboard of the lake at ``output`` from the feed, including historical days."""
    dashboard = Dashboard(Lake.at(spark, output))
    feed = read_raw(spark, data_dir, ARRIVALS_FEED)
    return refresh_dashboard(dashboard, Star(spark, data_dir).arrivals, feed)


def _entries(records: DataFrame, *, is_initial: bool) -> DataFrame:
    """Build a ledger entry per record with its contribution to the counts for its day and port."""
    return records.withColumn("is_initial", lit(is_initial)).select(
        *VERSION_COLUMNS,
        *GROUP_COLUMNS,
        lit(1).cast("bigint").alias("n_arrivals"),
        has_departed().cast("bigint").alias("n_departed"),
    )


def _with_reversals(delivered: DataFrame, posted: DataFrame) -> DataFrame:
    """Return incoming entries with a new id or newer version, plus reversals of those they replace.

    An id's current entries are those with its highest version in the ledger. Matching entries are
    pre-aggregated, so the window sees at most one row per version, day and port for an id.
    """
    existing_entries = filter_by_incoming_keys(posted, delivered, "immi_id")
    is_reversal = col("n_arrivals") < 0
    id_window = Window.partitionBy("immi_id")
    # Wrap in a struct so that max() treats a null feed_seq as the lowest version, not as absent.
    version = struct("feed_seq")
    max_versions = {
        "standing": F.max(when(is_reversal, version)).over(id_window),
        "offered": F.max(when(~is_reversal, version)).over(id_window),
    }
    return (
        delivered.unionByName(
            existing_entries.withColumns({name: -col(name) for name in METRIC_COLUMNS})
        )
        .groupBy(*VERSION_COLUMNS, *GROUP_COLUMNS, is_reversal)
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
        .withColumns(max_versions)
        .filter("standing IS NULL OR offered > standing")
        .filter(~is_reversal | (version == col("standing")))
        .select(*VERSION_COLUMNS, *GROUP_COLUMNS, *METRIC_COLUMNS)
    )

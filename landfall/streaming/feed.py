"""Streaming jobs for the daily feed, whose messages may be late, out of order or replayed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, isnull, struct, when

from landfall.model.arrivals import arrival_month, filed_date, has_departed
from landfall.model.codes import with_label
from landfall.model.feed import get_latest_messages, to_messages
from landfall.model.lake import Lake
from landfall.operators.changes import build_date_range_filter
from landfall.operators.joins import prefilter_by_key_hash
from landfall.plans.dashboard import Dashboard
from landfall.plans.deliveries import quarantine_null_keys
from landfall.sources.schemas import ARRIVALS_FEED
from landfall.storage import files
from landfall.storage.table import StoredTable
from landfall.storage.tally import IncrementalAggregate
from landfall.storage.upsert import upsert
from landfall.streaming.runner import catch_up, read_landing_stream

# A message counts as delayed if it is received this many days or more after it was filed.
DELAY_DAYS = 2

# Data quality metrics and their SQL predicates. Each distinct message is counted once.
QUALITY_CHECKS = {
    "n_null_id": "immi_id IS NULL",
    "n_undated": "arrival_date IS NULL",
    "n_unlisted_state": "arrival_state IS NOT NULL AND state_name IS NULL",
    "n_delayed": f"delay >= {DELAY_DAYS}",
}


def upsert_arrivals(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Upsert the latest version of each delivered record and return the resulting table."""
    feed = read_landing_stream(spark, ARRIVALS_FEED, landing)
    table = _month_partitioned_table(
        _with_arrival_month(to_messages(feed)), files.join(output, "delivered_arrivals")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        quarantine_null_keys(batch_df, output)
        upsert(
            table,
            _with_arrival_month(get_latest_messages(to_messages(batch_df))),
            "immi_id",
            "feed_seq",
        )

    catch_up(feed, upsert_batch, output, "delivered_arrivals")
    return table.read_or_empty().drop("arrival_month")


def count_daily_ports(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Update the dashboard under ``output`` from the stream and return counts per day and port."""
    dashboard = Dashboard(Lake(spark, output))
    feed = read_landing_stream(spark, ARRIVALS_FEED, landing)
    catch_up(
        feed, lambda batch_df, _batch_id: dashboard.apply(batch_df), output, "dashboard"
    )
    return dashboard.counts()


def monitor_feed(
    spark: SparkSession, landing: str, output: str, labels: DataFrame
) -> DataFrame:
    """Update and return the counts of replays and data quality failures per received date."""
    received_date = col("received_at").cast("date")
    delay = datediff(received_date, filed_date())
    feed = read_landing_stream(spark, ARRIVALS_FEED, landing)
    rows = to_messages(feed, received_date.alias("received_date"), delay.alias("delay"))
    quality_flags = with_label(rows, labels, "arrival_state", "state_name").selectExpr(
        "received_date",
        "feed_seq",
        *(
            f"if({predicate}, 1L, 0L) AS {name}"
            for name, predicate in QUALITY_CHECKS.items()
        ),
    )
    quality_metrics = IncrementalAggregate(
        spark,
        files.join(output, "feed_quality"),
        group={"received_date": "date"},
        figures=["n_messages", "n_replays", *QUALITY_CHECKS],
        details={"feed_seq": "bigint"},
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.groupBy(*batch_df.columns).agg(
            expr("1L AS n_messages"), expr("count(*) - 1 AS n_replays")
        )
        # Only the batch ID distinguishes a retried batch from a batch of replayed messages.
        quality_metrics.post(messages, _mark_counted_as_replays, batch_id)

    catch_up(quality_flags, update_metrics, output, "feed_quality")
    return quality_metrics.counts()


def match_departures(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Match arrival and departure notices, upsert them into the visits table and return it.

    The streaming state holds the latest notice of each type per ID, so notices match regardless
    of their order or the time between them.
    """
    notices = to_messages(read_landing_stream(spark, ARRIVALS_FEED, landing)).dropna(
        subset="immi_id"
    )

    def get_latest_notice(condition: Column, date_column: str) -> Column:
        return F.max(when(condition, struct("feed_seq", date_column)))

    status = (
        when(isnull("departure"), "open")
        .when(isnull("arrival"), "departure_only")
        .otherwise("matched")
    )
    visits = _with_arrival_month(
        notices.groupBy("immi_id")
        .agg(
            get_latest_notice(~has_departed(), "arrival_date").alias("arrival"),
            get_latest_notice(has_departed(), "departure_date").alias("departure"),
            # Increases with every row received, so it serves as the visit's version.
            count("*").alias("n_received"),
        )
        .select(
            "immi_id",
            status.alias("status"),
            "arrival.arrival_date",
            "departure.departure_date",
            datediff("departure.departure_date", "arrival.arrival_date").alias(
                "stay_days"
            ),
            "n_received",
        )
    )
    table = _month_partitioned_table(visits, files.join(output, "visits"))

    def upsert_batch(updated_visits: DataFrame, _batch_id: int) -> None:
        upsert(table, updated_visits, "immi_id", "n_received")

    catch_up(visits, upsert_batch, output, "visits")
    return table.read_or_empty().drop("n_received", "arrival_month")


def _mark_counted_as_replays(messages: DataFrame, posted: DataFrame) -> DataFrame:
    """Reclassify messages already counted by an earlier batch as replays."""
    counted = posted.filter(
        build_date_range_filter(messages, "received_date") & (col("n_messages") == 1)
    )
    seen_keys = prefilter_by_key_hash(counted, messages, ["feed_seq"]).selectExpr(
        "feed_seq", "1L AS known"
    )
    deduplicated_counts = {
        name: col(name) * (1 - col("known")) for name in ("n_messages", *QUALITY_CHECKS)
    }
    return (
        messages.join(seen_keys, "feed_seq", "left")
        .fillna(0, "known")
        .withColumns(
            {**deduplicated_counts, "n_replays": col("n_replays") + col("known")}
        )
    )


def _with_arrival_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("arrival_month", arrival_month())


def _month_partitioned_table(template_df: DataFrame, path: str) -> StoredTable:
    """Return a table with the schema of ``template_df``, partitioned by arrival month.

    Most messages concern recent months, so a batch leaves the other partitions untouched.
    """
    return StoredTable(
        template_df.sparkSession,
        path,
        template_df.schema,
        ("arrival_month",),
        ("immi_id",),
    )

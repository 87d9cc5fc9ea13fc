"""Streaming jobs for daily, weekly or monthly extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.dates import week_start
from landfall.model.arrivals import arrival_rows
from landfall.model.calendar import in_calendar
from landfall.model.codes import with_label
from landfall.model.feed import FULL_ARRIVALS
from landfall.model.lake import COMPLETE, Lake
from landfall.model.tables import ARRIVALS
from landfall.operators.changes import find_new_rows
from landfall.sources.schemas import ARRIVALS_RAW
from landfall.storage import files
from landfall.storage.scratch import materialize
from landfall.storage.tally import IncrementalAggregate
from landfall.streaming.runner import catch_up, read_landing_stream


def load_arrivals(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Deduplicate new extract rows and append them to the arrivals table under ``output``.

    Rows are deduplicated against the table itself, so a retried batch appends only the rows that
    earlier attempts did not write.
    """
    lake = Lake(spark, output)
    table = lake.table(ARRIVALS)
    if lake.status(ARRIVALS) is None:
        table.write_as_spread(table.empty(), "ignore")
        lake.record(ARRIVALS, COMPLETE)

    def append_new_arrivals(batch_df: DataFrame, _batch_id: int) -> None:
        lake.table(FULL_ARRIVALS).recover()
        table.write(
            _find_new_arrivals(
                materialize(arrival_rows(batch_df)), lake.read(ARRIVALS)
            ),
            "append",
        )

    catch_up(
        read_landing_stream(spark, ARRIVALS_RAW, landing),
        append_new_arrivals,
        output,
        "arrivals",
    )
    return lake.read(ARRIVALS)


def count_weekly_origins(
    spark: SparkSession, landing: str, output: str, labels: DataFrame
) -> DataFrame:
    """Update arrival counts by week and country of residence; return them with country names."""
    aggregate = IncrementalAggregate(
        spark,
        files.join(output, "weekly_origins"),
        group={"week_start": "date", "residency": "int"},
        figures=["n_arrivals"],
        details=ARRIVALS.types,
        sort_by=ARRIVALS.sort_by,
    )

    def count_new_arrivals(batch_df: DataFrame, _batch_id: int) -> None:
        arrivals_df = arrival_rows(batch_df).filter(in_calendar("arrival_date"))
        entry_cols = {
            "week_start": week_start("arrival_date"),
            "n_arrivals": lit(1).cast("bigint"),
        }
        aggregate.post(arrivals_df.withColumns(entry_cols), _find_new_arrivals)

    catch_up(
        read_landing_stream(spark, ARRIVALS_RAW, landing),
        count_new_arrivals,
        output,
        "weekly_origins",
    )
    labeled_df = with_label(aggregate.counts(), labels, "residency", "residence_name")
    return labeled_df.select("week_start", "residency", "residence_name", "n_arrivals")


def _find_new_arrivals(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    return find_new_rows(delivered, stored, ARRIVALS.key, "arrival_date")

"""A dimensional data mart with four dimensions and a daily arrivals fact table.

Surrogate keys are hashes of the natural keys, so they are stable across runs and need no lookup in
the stored tables. The key check fails the build on a hash collision.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from landfall.model.arrivals import count_arrivals
from landfall.model.calendar import in_calendar
from landfall.model.codes import OTHER_STATE, entries, with_pooled_state
from landfall.model.lake import Lake
from landfall.model.star import Star
from landfall.parallel import run_in_parallel
from landfall.quality.keys import QualityError, check_key
from landfall.storage.scratch import held
from landfall.storage.table import StoredTable

# The natural key column of each dimension.
DIMENSION_CODE_COLUMNS = {
    "date": "date",
    "residence": "residence_code",
    "port": "port_code",
    "state": "state_code",
}
FACTS = "daily_arrivals"


def surrogate_key(dimension: str) -> Column:
    """Hash a dimension's natural key into a surrogate key. A null natural key also gets one."""
    return xxhash64(lit(dimension), DIMENSION_CODE_COLUMNS[dimension]).alias(
        f"{dimension}_key"
    )


def count_by_dimensions(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count arrivals by date, residence, port and state.

    Dates outside the calendar become null, and unknown states are grouped under ``OTHER_STATE``.
    """
    return count_arrivals(
        with_pooled_state(arrivals, labels, "state_code"),
        when(in_calendar("arrival_date"), col("arrival_date")).alias("date"),
        col("residency").cast("string").alias("residence_code"),
        col("entry_port").alias("port_code"),
        "state_code",
    )


def build_dimension_members(star: Star, counts: DataFrame) -> dict[str, DataFrame]:
    """Build each dimension from its reference data, a default member and any other codes in use."""

    def build_code_dimension(
        code_column: str, domain: str, default_code: str | None
    ) -> DataFrame:
        known_members = entries(star.labels, domain).select(
            col("code").alias(code_column), "label"
        )
        default_member = star.spark.range(1).select(
            lit(default_code).cast("string").alias(code_column)
        )
        members = known_members.unionByName(
            counts.select(code_column).union(default_member), allowMissingColumns=True
        )
        return members.groupBy(code_column).agg(F.max("label").alias("label"))

    null_date_member = star.spark.range(1).select(lit(None).cast("date").alias("date"))
    return {
        "date": star.calendar.unionByName(null_date_member, allowMissingColumns=True),
        "residence": build_code_dimension("residence_code", "country", None),
        "port": build_code_dimension("port_code", "port", None),
        "state": build_code_dimension("state_code", "state", OTHER_STATE),
    }


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add natural keys from uniquely keyed dimensions to the facts. Raise on orphaned facts."""
    joined_df = facts
    for name, members in dimensions.items():
        joined_df = joined_df.join(
            members.select(f"{name}_key", DIMENSION_CODE_COLUMNS[name]), f"{name}_key"
        )
    n_facts = facts.count()
    n_joined = joined_df.count()
    if n_facts != n_joined:
        raise QualityError(
            f"{n_facts} facts give {n_joined} rows when joined to their dimensions"
        )
    return joined_df.select(
        *facts.columns[:-1], *DIMENSION_CODE_COLUMNS.values(), "n_arrivals"
    )


def build_warehouse_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create or overwrite the mart in the lake at ``output``; return facts with natural keys."""
    star = Star(spark, data_dir)
    lake = Lake.at(spark, output)

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        table = StoredTable(spark, lake.path("mart", name), rows.schema)
        table.write(rows, "overwrite")
        return table.read()

    def write_dimension(name: str) -> tuple[str, DataFrame]:
        dimension_df = members[name].select(surrogate_key(name), "*")
        check_key(dimension_df, name, f"{name}_key", strict=True)
        return name, write_table(name, dimension_df)

    with held(count_by_dimensions(star.arrivals, star.labels)) as counts:
        members = build_dimension_members(star, counts)
        dimensions = dict(
            run_in_parallel(spark, write_dimension, list(DIMENSION_CODE_COLUMNS))
        )
        facts = write_table(
            FACTS,
            counts.select(*map(surrogate_key, DIMENSION_CODE_COLUMNS), "n_arrivals"),
        )
    return join_dimensions(facts, dimensions)

"""Reports comparing arrivals with the demographics of their destination states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, pmod, sequence, sqrt

from landfall.functions.numbers import null_to_zero, zero_padded_sum_squared_deviations
from landfall.model.arrivals import count_arrivals
from landfall.model.demographics import (
    arrivals_per_1000,
    compute_race_shares,
    aggregate_by_state,
)
from landfall.model.star import Star
from landfall.operators.groups import share_of_group_total
from landfall.storage.scratch import materialize

RACE_BLOCKS = 64


def count_by_state(arrivals: DataFrame, *group_cols: str) -> DataFrame:
    """Count arrivals by ``group_cols`` and ``state_code``, excluding rows with any null key."""
    valid_df = arrivals.filter(
        " AND ".join(f"{c} IS NOT NULL" for c in (*group_cols, "arrival_state"))
    )
    return count_arrivals(
        valid_df, *group_cols, col("arrival_state").alias("state_code")
    )


def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city demographics by state, counting each city once."""
    return aggregate_by_state(Star(spark, data_dir).demographics)


def arrivals_per_resident(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return arrival counts and population metrics for every state in either input."""
    return (
        count_by_state(arrivals)
        .join(aggregate_by_state(demographics), "state_code", "full")
        .withColumn("n_arrivals", null_to_zero("n_arrivals"))
        .select(
            "state_code",
            "n_arrivals",
            "total_population",
            "foreign_born",
            arrivals_per_1000(),
            "foreign_born_share",
        )
    )


def state_arrivals_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's arrivals with its city population and foreign-born share."""
    star = Star(spark, data_dir)
    return arrivals_per_resident(star.arrivals, star.demographics)


def compute_port_shares(arrivals: DataFrame) -> DataFrame:
    """Count arrivals by port and state, with each port's ``port_share`` of the state total."""
    counts = count_by_state(arrivals, "entry_port")
    return counts.withColumn(
        "port_share", share_of_group_total("n_arrivals", "state_code")
    )


def join_port_and_race_shares(
    arrivals: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Join port and race shares, giving one row per port, state and race listed for that state."""
    joined_df = compute_port_shares(arrivals).join(
        compute_race_shares(demographics), "state_code"
    )
    return joined_df.select(
        "entry_port", "state_code", "race", "n_arrivals", "port_share", "race_share"
    )


def port_state_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals by port and state, with each state's racial composition."""
    star = Star(spark, data_dir)
    return join_port_and_race_shares(star.arrivals, star.demographics)


def correlate_ports_and_races(
    arrivals: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each port's share with each race's share across states.

    Race shares are zero-filled and mean-centred. A port's zero shares then contribute nothing to
    the covariance, so only the states that the port serves are joined.
    """
    port_shares = materialize(compute_port_shares(arrivals))
    race_shares = materialize(
        compute_race_shares(demographics)
        .filter(col("total_population") > 0)
        .join(port_shares, "state_code", "left_semi")
    )
    # Every state needs a share for every race. Build the cross product by joining on hash buckets.
    states = race_shares.select("state_code").distinct()
    race_bucket = pmod(F.hash("race"), lit(RACE_BLOCKS))
    dense_race_shares = (
        states.withColumn("block", explode(sequence(lit(0), lit(RACE_BLOCKS - 1))))
        .join(
            race_shares.select("race").distinct().withColumn("block", race_bucket),
            "block",
        )
        .join(race_shares, ["state_code", "race"], "left")
        .select("state_code", "race", null_to_zero("race_share").alias("y"))
    )
    race_stats = dense_race_shares.groupBy("race").agg(
        count("*").cast("int").alias("n_states"),
        avg("y").alias("mean_y"),
        zero_padded_sum_squared_deviations("y", count("*")).alias("syy"),
    )

    sxx = zero_padded_sum_squared_deviations("port_share", col("n_states"))
    sxy = F.sum(col("port_share") * (col("y") - col("mean_y")))
    return (
        port_shares.join(dense_race_shares.join(race_stats, "race"), "state_code")
        .groupBy("entry_port", "race", "n_states", "syy")
        .agg((sxy / sqrt(sxx * col("syy"))).alias("correlation"))
        .drop("syy")
    )


def entry_race_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each port's share of state arrivals with the states' racial composition."""
    star = Star(spark, data_dir)
    return correlate_ports_and_races(star.arrivals, star.demographics)


def airlines_by_state(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count arrivals by airline and state, with shares of both totals and population metrics."""
    return (
        count_by_state(arrivals, "airline")
        .join(aggregate_by_state(demographics), "state_code", "left")
        .select(
            "airline",
            "state_code",
            "n_arrivals",
            share_of_group_total("n_arrivals", "airline").alias("share_of_airline"),
            share_of_group_total("n_arrivals", "state_code").alias("share_of_state"),
            "total_population",
            "foreign_born_share",
        )
    )


def airline_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's arrivals by destination state, with state demographics."""
    star = Star(spark, data_dir)
    return airlines_by_state(star.arrivals, star.demographics)

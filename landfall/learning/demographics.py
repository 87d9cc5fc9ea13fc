"""Demographic models: city clustering and per-country regression of visitor rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, struct, when

from landfall.functions.numbers import zero_padded_sum_squared_deviations
from landfall.functions.text import MISSING_PLACEHOLDER
from landfall.model.demographics import (
    CITY_KEY,
    arrivals_per_1000,
    get_city_metrics,
    foreign_born_share,
    aggregate_by_state,
)
from landfall.model.star import Star
from landfall.operators.kmeans import assign_clusters
from landfall.reports.states import count_by_state
from landfall.storage.scratch import materialize

CITY_FEATURES = ("median_age", "avg_household_size", "foreign_born_share")

# Two predictors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def city_types(demographics: DataFrame, n_types: int) -> DataFrame:
    """Assign a k-means ``cluster`` to each city that has valid feature values."""
    valid_cities = get_city_metrics(demographics).filter(
        "median_age > 0 AND avg_household_size > 0 AND total_population > 0"
    )
    features = valid_cities.select(
        *CITY_KEY, "median_age", "avg_household_size", foreign_born_share()
    )
    return assign_clusters(materialize(features), CITY_FEATURES, n_types)


def cluster_cities(spark: SparkSession, data_dir: str, n_types: int = 5) -> DataFrame:
    """Cluster cities by age, household size and share of foreign-born residents."""
    return city_types(Star(spark, data_dir).demographics, n_types)


def fit_visitor_rates(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Fit a least-squares regression per country of visitors per 1,000 residents across states.

    All countries share the predictors, foreign-born share (a) and age (b). After centring, states
    with no visitors contribute nothing to the right-hand side of the normal equations, so a single
    aggregation over the observed counts fits every country.
    """
    states = materialize(
        aggregate_by_state(demographics)
        .filter(
            (col("total_population") > 0) & (col("state_code") != MISSING_PLACEHOLDER)
        )
        .withColumnsRenamed({"foreign_born_share": "a", "mean_city_age": "b"})
        .select("state_code", "total_population", "a", "b")
        .dropna()
    )
    predictor_stats = states.agg(
        struct(
            count("*").alias("n"),
            avg("a").alias("mean_a"),
            avg("b").alias("mean_b"),
            zero_padded_sum_squared_deviations("a", count("*")).alias("saa"),
            zero_padded_sum_squared_deviations("b", count("*")).alias("sbb"),
            (covar_pop("a", "b") * count("*")).alias("sab"),
        )
    ).scalar()
    n, mean_a, mean_b, saa, sbb, sab = (
        col(f"design.{name}") for name in ("n", "mean_a", "mean_b", "saa", "sbb", "sab")
    )
    y = col("arrivals_per_1000")
    country_stats = (
        count_by_state(arrivals, "residency")
        .join(states.withColumn("design", predictor_stats), "state_code")
        .select("*", arrivals_per_1000())
        .groupBy("residency", "design")
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            F.sum(y).alias("sum_y"),
            F.sum(y * (col("a") - mean_a)).alias("say"),
            F.sum(y * (col("b") - mean_b)).alias("sby"),
            zero_padded_sum_squared_deviations(y, F.max(n)).alias("syy"),
        )
    )

    say = col("say")
    sby = col("sby")
    determinant = saa * sbb - sab * sab
    denominator = when(
        (n > 2) & (determinant > COLLINEARITY_TOLERANCE * saa * sbb), determinant
    )
    coef_a = (sbb * say - sab * sby) / denominator
    coef_b = (saa * sby - sab * say) / denominator
    return country_stats.select(
        "residency",
        "n_arrivals",
        (col("sum_y") / n - coef_a * mean_a - coef_b * mean_b).alias("intercept"),
        coef_a.alias("coef_foreign_born"),
        coef_b.alias("coef_age"),
        ((coef_a * say + coef_b * sby) / col("syy")).alias("r_squared"),
    )


def regress_arrivals_on_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each country's visitor rate on state-level foreign-born share and age."""
    star = Star(spark, data_dir)
    return fit_visitor_rates(star.arrivals, star.demographics)

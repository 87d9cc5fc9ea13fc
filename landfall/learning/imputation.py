"""Impute missing stay lengths and destination states in arrival records.

Both models are tables of statistics per *context*, a combination of fields known at entry. A single
aggregation with grouping sets trains all contexts. Prediction looks a row up in each context, so
rare or unseen combinations fall back to a coarser one.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    dayofmonth,
    greatest,
    grouping,
    isnotnull,
    min_by,
    struct,
    when,
)

from landfall.functions.numbers import null_to_zero
from landfall.model.arrivals import stay_length_days
from landfall.model.calendar import REPORT_YEAR
from landfall.model.codes import OTHER_STATE, with_pooled_state
from landfall.model.star import Star
from landfall.operators.groups import summarize_histogram
from landfall.operators.joins import join_null_safe
from landfall.storage.scratch import materialize

Contexts = Sequence[tuple[str, ...]]

# Ordered from coarsest to finest; each context refines the previous one.
STAY_CONTEXTS: Contexts = (
    ("travel_purpose",),
    ("travel_purpose", "visa_type"),
    ("travel_purpose", "visa_type", "transportation"),
    ("travel_purpose", "visa_type", "transportation", "residency"),
    ("travel_purpose", "visa_type", "transportation", "residency", "age_group"),
)
# Prior weight: above this many stays, a context's median outweighs the coarser estimate.
STAY_PRIOR = 8

STATE_CONTEXTS: Contexts = (
    ("airline",),
    ("residency",),
    ("entry_port",),
    ("entry_port", "residency"),
)
# Pseudocount added to the denominator of the top state's share to discount small samples.
STATE_PRIOR = 8


def fit_stay_model(arrivals: DataFrame) -> DataFrame:
    """Compute the median and count of known stay lengths for each context."""
    stays = (
        _with_age_group(arrivals)
        .withColumn("stay", stay_length_days())
        .dropna(subset="stay")
    )
    counts = _count_by_context(stays, STAY_CONTEXTS, "stay")
    keys = ["context", *_fields(STAY_CONTEXTS)]
    medians = summarize_histogram(counts, keys, "stay", {"median": Fraction(1, 2)})
    return materialize(
        medians.select(*keys, struct("median", "n_rows").alias("learned"))
    )


def predict_stays(arrivals: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_days``, shrinking small-sample context medians towards coarser estimates."""
    rows, global_stats, context_stats = _join_context_estimates(
        _with_age_group(arrivals), model, STAY_CONTEXTS
    )

    def apply_shrinkage(prior: Column, stats: Column) -> Column:
        n_rows = null_to_zero(stats["n_rows"])
        return (prior * STAY_PRIOR + null_to_zero(stats["median"]) * n_rows) / (
            STAY_PRIOR + n_rows
        )

    estimate = reduce(
        apply_shrinkage,
        context_stats,
        null_to_zero(global_stats["median"]).cast("double"),
    )
    return rows.select(*arrivals.columns, estimate.alias("predicted_days"))


def predict_stay_length(
    spark: SparkSession, data_dir: str, last_training_day: int = 24
) -> DataFrame:
    """Predict stay length where it is unknown and for a holdout set of late-month arrivals."""
    arrivals = Star(spark, data_dir).arrivals.withColumn(
        "actual_days", stay_length_days()
    )
    is_train = isnotnull("actual_days") & (
        dayofmonth("arrival_date") <= last_training_day
    )
    predicted = predict_stays(
        arrivals.filter(~is_train), fit_stay_model(arrivals.filter(is_train))
    )
    return predicted.select(
        "immi_id", "arrival_date", "visa_type", "actual_days", "predicted_days"
    )


def fit_state_model(arrivals: DataFrame) -> DataFrame:
    """Compute the most frequent ``arrival_state`` and its smoothed confidence for each context."""
    top_state = min_by("arrival_state", struct(-col("n_rows"), "arrival_state"))
    confidence = F.max("n_rows") / (F.sum("n_rows") + STATE_PRIOR)
    return materialize(
        _count_by_context(arrivals, STATE_CONTEXTS, "arrival_state")
        .groupBy("context", *_fields(STATE_CONTEXTS))
        .agg(
            struct(confidence.alias("confidence"), top_state.alias("state")).alias(
                "learned"
            )
        )
    )


def predict_states(arrivals: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_state``, the most frequent state in the highest-confidence context."""
    rows, global_stats, context_stats = _join_context_estimates(
        arrivals, model, STATE_CONTEXTS
    )
    state = greatest(global_stats, *context_stats)["state"]
    return rows.select(*arrivals.columns, state.alias("predicted_state"))


def infer_arrival_state(
    spark: SparkSession, data_dir: str, train_before: date = date(REPORT_YEAR, 10, 1)
) -> DataFrame:
    """Predict the state where it is missing or invalid and for a holdout set of later arrivals."""
    star = Star(spark, data_dir)
    arrivals = with_pooled_state(star.arrivals, star.labels, "pooled").withColumn(
        "state_valid", col("pooled") != OTHER_STATE
    )
    is_train = col("state_valid") & (col("arrival_date") < train_before).eqNullSafe(
        True
    )
    predicted = predict_states(
        arrivals.filter(~is_train), fit_state_model(arrivals.filter(is_train))
    )
    return predicted.select(
        "immi_id", "entry_port", "arrival_state", "state_valid", "predicted_state"
    )


def _with_age_group(arrivals: DataFrame) -> DataFrame:
    age = col("age")
    age_group = when(age < 18, "minor").when(age < 30, "young").when(age < 60, "adult")
    return arrivals.withColumn("age_group", age_group.when(age >= 60, "senior"))


def _fields(contexts: Contexts) -> list[str]:
    return list(dict.fromkeys(name for context in contexts for name in context))


def _count_by_context(rows: DataFrame, contexts: Contexts, target: str) -> DataFrame:
    """Count rows per ``target`` value, globally and per ``context`` (named after its fields)."""
    fields = _fields(contexts)
    name = concat_ws(
        ",", *(when(grouping(field) == 0, field) for field in sorted(fields))
    )
    grouping_sets = [[*context, target] for context in ((), *contexts)]
    # Pre-aggregate because grouping sets replicate their input once per set.
    return (
        rows.groupBy(*fields, target)
        .agg(count("*").alias("n_rows"))
        .groupingSets(grouping_sets, *fields, target)
        .agg(name.alias("context"), F.sum("n_rows").alias("n_rows"))
    )


def _join_context_estimates(
    rows: DataFrame, model: DataFrame, contexts: Contexts
) -> tuple[DataFrame, Column, list[Column]]:
    """Return the rows joined to the model, the global statistics and the per-context statistics."""

    def get_context_stats(context: tuple[str, ...]) -> DataFrame:
        name = ",".join(sorted(context))
        return model.filter(col("context") == name).select(*context, "learned")

    stats_columns = [f"_learned_{index}" for index in range(len(contexts))]
    for name, context in zip(stats_columns, contexts):
        lookup = get_context_stats(context).withColumnRenamed("learned", name)
        rows = join_null_safe(rows, lookup, context, "left")
    return rows, get_context_stats(()).scalar(), [col(name) for name in stats_columns]

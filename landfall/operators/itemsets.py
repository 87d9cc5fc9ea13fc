"""Association rule mining over a small set of categorical columns."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    size,
)

from landfall.storage.scratch import materialize


def mine_association_rules(
    df: DataFrame,
    columns: Sequence[str],
    min_support: Fraction,
    min_confidence: Fraction,
) -> DataFrame:
    """Return all rules that meet both thresholds, with ``n_rows``, ``confidence`` and ``lift``.

    An item is a non-null value, formatted as ``column=value``. ``antecedent`` is an array of items
    in the order of ``columns``, and ``consequent`` is a single item. A row has at most one item per
    column, so its itemsets are the cells of a cube: one aggregation counts them all, and map-side
    partial aggregation prevents skew from very common values.
    """
    baskets = materialize(df.groupBy(*columns).agg(count("*").alias("n_rows")))
    n_total = baskets.agg(F.sum("n_rows")).first()[0] or 0
    min_rows = math.ceil(n_total * min_support)

    # A null in a column of the grouping set is a missing value, not a subtotal marker.
    non_null_sql = " AND ".join(
        f"(grouping(`{c}`) = 1 OR `{c}` IS NOT NULL)" for c in columns
    )
    items = array(*(concat(lit(f"{c}="), col(c).cast("string")) for c in columns))
    # Each grouping set has at most 1 / min_support frequent itemsets.
    frequent_itemsets = materialize(
        baskets.cube(*columns)
        .agg(F.sum("n_rows").alias("n_rows"), expr(non_null_sql).alias("no_gaps"))
        .filter(col("no_gaps") & (col("n_rows") >= min_rows))
        .select(array_compact(items).alias("items"), "n_rows")
    )

    rules = (
        frequent_itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(frequent_itemsets.toDF("antecedent", "n_antecedent"), "antecedent")
        .join(
            frequent_itemsets.toDF("single", "n_consequent"),
            col("single") == array("consequent"),
        )
        .filter(_meets_min_ratio("n_rows", min_confidence, "n_antecedent"))
    )
    confidence = col("n_rows") / col("n_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        "n_rows",
        confidence.alias("confidence"),
        (confidence / (col("n_consequent") / n_total)).alias("lift"),
    )


def _meets_min_ratio(count_col: str, min_ratio: Fraction, total_col: str) -> Column:
    return (
        col(count_col) * min_ratio.denominator >= col(total_col) * min_ratio.numerator
    )

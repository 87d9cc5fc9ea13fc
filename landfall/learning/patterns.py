"""Association rule mining over origins, ports, states, airlines and visa types."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from landfall.model.star import Star
from landfall.operators.itemsets import mine_association_rules

TRAVEL_FIELDS = ("airline", "arrival_state", "entry_port", "residency", "visa_type")


def mine_travel_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 500),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine and score rules such as ``airline=XY & residency=112`` -> ``entry_port=SEA``."""
    arrivals = Star(spark, data_dir).arrivals
    return (
        mine_association_rules(arrivals, TRAVEL_FIELDS, min_support, min_confidence)
        .withColumn("antecedent", array_join("antecedent", " & "))
        .withColumnRenamed("n_rows", "n_arrivals")
    )

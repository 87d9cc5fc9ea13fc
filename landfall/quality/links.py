"""Referential integrity checks against parent tables and the code dictionary."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    ltrim,
    struct,
    when,
)

from landfall.functions.dates import month_start
from landfall.functions.numbers import total
from landfall.functions.text import normalize_place_name
from landfall.model.arrivals import count_arrivals, has_departed
from landfall.model.codes import DOMAINS, unpivot_codes
from landfall.model.star import Star
from landfall.model.tables import (
    AIRPORT,
    ARRIVALS,
    CALENDAR,
    COUNTRY,
    DEMOGRAPHICS,
    REGION,
    Table,
)
from landfall.operators.groups import share_of_group_total
from landfall.operators.joins import union_all


class ForeignKey(NamedTuple):
    """A child column whose values should each match exactly one row in the parent table."""

    child: Table
    child_column: str
    parent: Table
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(ARRIVALS, "arrival_date", CALENDAR, "date"),
    ForeignKey(ARRIVALS, "departure_date", CALENDAR, "date"),
    ForeignKey(ARRIVALS, "arrival_state", REGION, "state_code"),
    ForeignKey(DEMOGRAPHICS, "state_code", REGION, "state_code"),
    ForeignKey(AIRPORT, "region", REGION, "country_state"),
    ForeignKey(REGION, "country_code", COUNTRY, "country_code"),
)


def audit_foreign_key(fk: ForeignKey, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Count child rows with a null key, no parent or multiple parents. Joins distinct keys only."""
    child_counts = child.groupBy(col(fk.child_column).alias("value")).agg(
        count("*").alias("n")
    )
    parent_counts = parent.groupBy(col(fk.parent_column).alias("value")).agg(
        count("*").alias("n_parents")
    )
    return child_counts.join(parent_counts, "value", "left").agg(
        lit(f"{fk.child.name}.{fk.child_column}").alias("child"),
        lit(f"{fk.parent.name}.{fk.parent_column}").alias("parent"),
        total("n").alias("n_rows"),
        total("n", isnull("value")).alias("n_null"),
        total("n", isnotnull("value") & isnull("n_parents")).alias("n_orphans"),
        total("n", col("n_parents") > 1).alias("n_ambiguous"),
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key for orphaned rows and duplicate parents that would fan out a join."""
    star = Star(spark, data_dir)
    departure_date = when(has_departed(), col("departure_date"))
    arrivals = star.arrivals.withColumn("departure_date", departure_date)

    def get_table_df(table: Table) -> DataFrame:
        return arrivals if table is ARRIVALS else getattr(star, table.name)

    return union_all(
        audit_foreign_key(fk, get_table_df(fk.child), get_table_df(fk.parent))
        for fk in FOREIGN_KEYS
    )


def find_unknown_codes(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Return codes with no dictionary entry.

    All code columns are aggregated in a single pass before the join.
    """
    code_usage = (
        arrivals.select("arrival_date", unpivot_codes(DOMAINS))
        .dropna(subset="code")
        .groupBy("column_name", "domain", "code")
        .agg(
            count("*").alias("n_arrivals"),
            F.min("arrival_date").alias("first_seen"),
            F.max("arrival_date").alias("last_seen"),
        )
    )
    return code_usage.join(labels, ["domain", "code"], "left_anti").select(
        *code_usage.columns
    )


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes missing from the dictionary, with their counts and first and last seen dates."""
    star = Star(spark, data_dir)
    return find_unknown_codes(star.arrivals, star.labels).drop("domain")


def match_normalized_codes(unknown_codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return unknown codes matching exactly one entry, ignoring case, padding and leading zeros."""
    normalized_code = ltrim(normalize_place_name("code"), lit("0")).alias("spelling")
    unambiguous_labels = (
        labels.groupBy("domain", normalized_code)
        .agg(
            F.min(struct("code", "label")).alias("entry"), count("*").alias("n_entries")
        )
        .filter(col("n_entries") == 1)
    )
    matched_df = unknown_codes.select("*", normalized_code).join(
        unambiguous_labels, ["domain", "spelling"]
    )
    return matched_df.selectExpr(
        "column_name",
        "code",
        "entry.code AS suggested_code",
        "entry.label",
        "n_arrivals",
    )


def suggest_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed codes with their suggested corrections and affected arrival counts."""
    star = Star(spark, data_dir)
    return match_normalized_codes(
        find_unknown_codes(star.arrivals, star.labels), star.labels
    )


def count_monthly_code_statuses(
    arrivals: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] = ("residency", "entry_port", "arrival_state"),
) -> DataFrame:
    """Count arrivals by month, code column and status.

    The status comes from the dictionary; unknown codes are ``unlisted`` and nulls are ``missing``.
    """
    codes = arrivals.select(
        month_start("arrival_date").alias("month_start"), unpivot_codes(columns)
    )
    status = when(isnull("code"), "missing").otherwise(
        coalesce("status", lit("unlisted"))
    )
    return (
        count_arrivals(codes, *codes.columns)
        .join(labels, ["domain", "code"], "left")
        .groupBy("month_start", "column_name", status.alias("status"))
        .agg(F.sum("n_arrivals").alias("n_arrivals"))
        .withColumn(
            "share", share_of_group_total("n_arrivals", "month_start", "column_name")
        )
    )


def code_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals with valid, retired, invalid, unlisted or missing codes per month."""
    star = Star(spark, data_dir)
    return count_monthly_code_statuses(star.arrivals, star.labels)

"""Standard checks for every table: the key is non-null and unique, and the table is not empty."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from landfall.functions.numbers import total
from landfall.model.star import Star
from landfall.model.tables import TABLES
from landfall.operators.joins import union_all
from landfall.storage.scratch import materialize

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when a data quality check fails in strict mode."""


@dataclass(frozen=True)
class KeyCheck:
    """Check results for a key column. Null is treated as a value, so two nulls are duplicates."""

    table_name: str
    key_column: str
    n_rows: int
    n_null: int
    n_repeated: int

    @property
    def n_bad(self) -> dict[str, int]:
        """The number of violations per check."""
        is_empty = self.n_rows == 0
        return {
            "not_null": self.n_null,
            "unique": self.n_repeated,
            "not_empty": int(is_empty),
        }

    @property
    def key_ok(self) -> bool:
        """Whether the key is non-null and unique."""
        return not (self.n_null or self.n_repeated)


def compute_key_stats(rows: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return the :class:`KeyCheck` fields as a single row. Only the key column is shuffled."""
    return (
        rows.groupBy(key)
        .agg(count("*").alias("copies"))
        .agg(
            lit(table_name).alias("table_name"),
            lit(key).alias("key_column"),
            total("copies").alias("n_rows"),
            total("copies", isnull(key)).alias("n_null"),
            (total("copies") - count("*")).alias("n_repeated"),
        )
    )


def check_key(
    rows: DataFrame, table_name: str, key: str, *, strict: bool = False
) -> KeyCheck:
    """Run the key checks on one table and log each result. Raise on failure if ``strict``."""
    check = KeyCheck(*compute_key_stats(rows, table_name, key).first())
    report_key_checks([check], strict=strict)
    return check


def report_key_checks(checks: Iterable[KeyCheck], *, strict: bool = False) -> None:
    """Log every result before raising in strict mode, so that all failures are reported."""
    failures = []
    for check in checks:
        for name, n_bad in check.n_bad.items():
            check_label = f"{check.table_name}.{check.key_column} {name}"
            if n_bad:
                failures.append(
                    f"{check_label} failed: {n_bad} bad, {check.n_rows} rows"
                )
                log.warning(failures[-1])
            else:
                log.info("%s passed: %d rows", check_label, check.n_rows)
    if strict and failures:
        raise QualityError("; ".join(failures))


def check_table_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one row per table and check. Log failures, and raise on any if ``strict``."""
    star = Star(spark, data_dir)
    key_stats = materialize(
        union_all(compute_key_stats(star.rows(t), t.name, t.key) for t in TABLES)
    )
    report_key_checks((KeyCheck(*row) for row in key_stats.collect()), strict=strict)
    violation_counts = {
        "not_null": col("n_null"),
        "unique": col("n_repeated"),
        "not_empty": (col("n_rows") == 0).cast("bigint"),
    }
    return (
        key_stats.withColumns(violation_counts)
        .unpivot(
            ["table_name", "key_column", "n_rows"],
            list(violation_counts),
            "check_name",
            "n_bad",
        )
        .select("table_name", "check_name", "key_column", "n_rows", "n_bad")
        .withColumn("passed", col("n_bad") == 0)
    )

"""Expressions over whole rows, or over columns of any type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_missing(field: StructField) -> Column:
    """Return whether a value is null or, for floating-point columns, NaN."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return expr(f"`{field.name}` IS NULL OR isnan(`{field.name}`)")
    return expr(f"`{field.name}` IS NULL")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns, independent of partitioning and row order.

    Spark's hash skips nulls, so each value is paired with a null flag to distinguish ``(null, 1)``
    from ``(1, null)``.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"xxhash64({int(seed)}L, {hash_inputs})")

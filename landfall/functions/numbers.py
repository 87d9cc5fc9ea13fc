"""Numeric conversions for source doubles and free text, plus safe arithmetic and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    var_pop,
    when,
)

_INTEGER_BITS = {"int": 32, "bigint": 64}
_VARIANCE_TOLERANCE = 1e-26

# Stricter than a cast, which also accepts "NaN", "1d", hexadecimal floats and tabs.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def floor_to_integer(column: str, data_type: str = "int") -> Column:
    """Floor a double column to ``int`` or ``bigint``; null if NaN or out of range."""
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    return expr(
        f"CASE WHEN `{column}` >= -{limit}D AND `{column}` < {limit}D "
        f"THEN CAST(floor(`{column}`) AS {data_type}) END"
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal, allowing an exponent and surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning zero instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if where is None else when(where, value)))


def zero_padded_sum_squared_deviations(value: Column | str, n: Column) -> Column:
    """Return the sum of squared deviations of a group's values, zero-padded to ``n`` values.

    The result is null if the variance is zero within floating-point tolerance, so it is safe to
    divide by.
    """
    n_observed = count(value)
    squared_mean = F.pow(avg(value), 2)
    sum_squares = n_observed * (
        var_pop(value) + squared_mean * safe_divide(n - n_observed, n)
    )
    return when(
        sum_squares > _VARIANCE_TOLERANCE * n_observed * squared_mean, sum_squares
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))

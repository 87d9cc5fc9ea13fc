"""String cleaning helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, nullif, split, trim

# Placeholder for missing text. It is also a valid code, so it is never read back as null.
MISSING_PLACEHOLDER = "NA"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def fill_missing_text(text: Column | str) -> Column:
    """Replace null or empty strings with ``MISSING_PLACEHOLDER``."""
    return coalesce(empty_to_null(text), lit(MISSING_PLACEHOLDER))


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Return the part of a delimited string at a zero-based index; null if missing or empty."""
    return empty_to_null(get(split(text, re.escape(separator)), index))


def normalize_place_name(name: Column | str) -> Column:
    """Trim and lowercase a place name for matching across sources. Accents are preserved."""
    return lower(trim(name))

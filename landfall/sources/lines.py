"""Line-level validation and parsing of delimited text.

Spark's CSV reader silently repairs stray quotes, so a malformed line can be accepted as valid. Here
a line is valid only if it has exactly the expected number of correctly quoted fields. Records never
span lines, so a malformed record cannot corrupt others, and large files remain splittable.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from landfall.functions.text import empty_to_null


def is_valid_record(line: Column, separator: str, n_fields: int) -> Column:
    """Check that a line has exactly ``n_fields`` fields, each quote-free or fully quoted."""
    pattern = _field_pattern(separator)
    return line.rlike(
        rf"\A{pattern}(?:{re.escape(separator)}{pattern}){{{n_fields - 1}}}\z"
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    terminated = concat(record, lit(separator))
    return regexp_extract_all(
        terminated, lit(_field_pattern(separator) + re.escape(separator))
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; empty values become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))


def _field_pattern(separator: str) -> str:
    return f'("(?:[^"]++|"")*+"|[^{re.escape(separator)}"]*+)'

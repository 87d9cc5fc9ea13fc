"""Parse the code dictionary's SAS ``value`` lists into a lookup table.

The text is parsed in blocks of lines. Each block depends on the preceding parser state: whether a
comment is open, and the last *delimiter*, which is a ``value`` line or a semicolon. A first pass
computes each block's end state for a start both outside and inside a comment. These transitions are
chained in order, and each block is then parsed with a prefix that restores its actual start state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    try_element_at,
    when,
)

from landfall.sources.readers import read_raw
from landfall.sources.schemas import LABEL_LINES, schema_of
from landfall.storage import files
from landfall.storage.scratch import new_scratch_path
from landfall.storage.table import StoredTable

LABEL_SCHEMA = schema_of(
    domain="string", code="string", label="string", status="string"
)
LINES_PER_BLOCK = 65_536

# Label prefixes that identify codes not in regular use.
STATUS_PATTERNS = {
    "invalid": "^INVALID",
    "collapsed": "^Collapsed",
    "no_code": "^No (Country|PORT) Code",
}

# Token patterns. Possessive quantifiers keep Java's regex engine from recursing on long inputs.
_WHITESPACE = r"[ \t\r]*+"
_LITERAL = r"'((?:[^'\n]++|'')*+)'"
_QUOTED = r"'[^'\n]*+'?+"  # An unterminated string stops at the end of the line.
_COMMENT = r"/\*(?:(?!\*/)[^\n])*+(\n)?.*?(?:\*/|\z)"  # Captures its first line break.
_VALUE_LINE = rf"^{_WHITESPACE}value[ \t\r]++\$?([^ \t\r\n;'=]+){_WHITESPACE}$"

# Block-level patterns. Token searches match quoted strings first to skip their contents.
_QUOTE_OR_COMMENT = rf"(?s)({_QUOTED})|{_COMMENT}"
_QUOTE_OR_DELIMITER = rf"(?md){_QUOTED}|(;|{_VALUE_LINE})"
_ENDS_IN_COMMENT = rf"(?s)\A(?:{_QUOTED}|/\*.*?\*/|[^'/]++|/(?!\*))*+/\*"
_VALUE_LIST = rf"(?md){_VALUE_LINE}(?:{_QUOTED}|[^';\n]++|\n(?!{_VALUE_LINE}))*+"
_ENTRY = rf"(?md)^{_WHITESPACE}(?:([0-9]+)|{_LITERAL}){_WHITESPACE}={_WHITESPACE}{_LITERAL}{_WHITESPACE}$"


def parse_labels(lines: DataFrame, block_lines: int = LINES_PER_BLOCK) -> DataFrame:
    """Parse rows of ``line_no`` and ``line_text`` into one row per ``domain`` and ``code``.

    Duplicate codes keep their first entry. No task holds more than ``block_lines`` lines at once.
    """
    sorted_lines = expr("sort_array(collect_list((line_no, line_text))).line_text")
    blocks = lines.groupBy(expr(f"line_no div {block_lines} AS block")).agg(
        array_join(sorted_lines, "\n").alias("text")
    )
    source = _strip_comments(concat_ws("", _block_context_prefix(blocks), "text"))
    entries = (
        blocks.select(
            "block",
            posexplode(_extract_matches(source, _VALUE_LIST)).alias("list_no", "list"),
        )
        .withColumn("domain", regexp_extract("list", f"(?md){_VALUE_LINE}", 1))
        .select(
            "*", posexplode(_extract_matches("list", _ENTRY)).alias("entry_no", "entry")
        )
    )
    code, label = (
        _unescape(regexp_replace("entry", _ENTRY, backref))
        for backref in ("$1$2", "$3")
    )
    statuses = (
        when(col("label").rlike(p), status) for status, p in STATUS_PATTERNS.items()
    )
    return (
        entries.groupBy("domain", code.alias("code"))
        .agg(min_by(label, expr("(block, list_no, entry_no)")).alias("label"))
        .withColumn("status", coalesce(*statuses, lit("valid")))
    )


def get_label_table(spark: SparkSession, lake_root: str) -> StoredTable:
    """Return the lake table that stores the parsed code dictionary."""
    return StoredTable(spark, files.join(lake_root, "labels"), LABEL_SCHEMA)


def parse_label_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the country, port, transport mode and state labels to the lake at ``output``."""
    table = get_label_table(spark, output or new_scratch_path(spark, "lake"))
    table.write(parse_labels(read_raw(spark, data_dir, LABEL_LINES)))
    return table.read()


def _block_context_prefix(blocks: DataFrame) -> Column:
    """Build each block's start-state prefix: the last delimiter, plus ``/*`` if a comment is open.

    Only a few bytes of parser state per block are collected to the driver.
    """

    def compute_end_state(text: Column) -> Column:
        delimiters = array_remove(
            _extract_matches(_strip_comments(text), _QUOTE_OR_DELIMITER, 1), ""
        )
        return struct(try_element_at(delimiters, lit(-1)), text.rlike(_ENDS_IN_COMMENT))

    transitions = blocks.select(
        "block", compute_end_state(col("text")), compute_end_state(expr("'/*' || text"))
    )
    prefixes, delimiter, in_comment = {}, ";", False
    for block, state_from_code, state_from_comment in sorted(transitions.collect()):
        prefixes[block] = f"{delimiter}\n/*" if in_comment else f"{delimiter}\n"
        last_delimiter, in_comment = (
            state_from_comment if in_comment else state_from_code
        )
        delimiter = last_delimiter or delimiter
    block_ids = lit(list(prefixes)).cast("array<bigint>")
    return map_from_arrays(block_ids, lit(list(prefixes.values())))[col("block")]


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _strip_comments(text: Column) -> Column:
    """Remove comments. Multi-line comments leave one newline so adjacent lines are not merged."""
    return regexp_replace(text, _QUOTE_OR_COMMENT, "$1$2")


def _unescape(literal: Column) -> Column:
    return trim(regexp_replace(literal, "''", "'"))

"""Per-row operations on text spans, stored as arrays of structs, using Spark built-in functions.

Each span has a ``kind`` and ``start`` and ``end`` offsets in code points, end exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` and pass it to ``body``, evaluating it once even if it is used in a loop."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a ``let``-bound array of counts in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda value, i: merge(value, coalesce(get(acc, i - stride), lit(0)))
        )

    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(steps, values, scan_step)


def locate_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return each match's ``start``, ``end`` and ``value``, and its ``before``/``after`` context.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. Context is limited to ``context_chars`` characters and stops
    at the adjacent match.
    """

    def compute_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -context_chars, context_chars).alias("before"),
                substring(gaps[i + 1], 1, context_chars).alias("after"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            let(lengths, lambda bound: prefix_scan(bound, add)), build_match
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: compute_offsets(values, gaps),
        ),
    )


def with_running_max_end(spans: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to the running maximum end offset of the ``let``-bound ``spans``.

    Element ``i`` is the maximum end before span ``i``; an extra last element covers all spans.
    """
    ends = array_prepend(spans["end"], 0)
    return let(let(ends, lambda bound: prefix_scan(bound, greatest)), body)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlaps. Spans must be sorted by start offset."""

    def rebuild_text(chars: Column, bound_spans: Column, max_ends: Column) -> Column:
        def build_segment(cursor: Column, i: Column) -> Column:
            span = get(bound_spans, i)
            gap = coalesce(span.start, size(chars)) - cursor
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                gap >= 0, concat_ws("", F.slice(chars, cursor + 1, gap), placeholder)
            )

        return concat_ws("", transform(max_ends, build_segment))

    def replace_spans(bound_spans: Column) -> Column:
        # Slice a character array: unlike a substring, its cost does not grow with the offset.
        redacted = let(
            split(text, ""),
            lambda chars: with_running_max_end(
                bound_spans, lambda max_ends: rebuild_text(chars, bound_spans, max_ends)
            ),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as ``n_<kind>``."""
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )

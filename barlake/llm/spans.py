"""Column expressions that find and replace text spans. Offsets are in code points.

Runtime is near-linear in the text length, regardless of the number of matches.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 80


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def find_matches(text: Column, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping matches: ``start``, exclusive ``end`` and ``value``.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` of context, stopping at adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(lengths, lambda left, right: left + right),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlapping spans merge into the first."""

    def rebuild_text(utf32: Column, offsets: Column) -> Column:
        def decode_slice(start: Column, n_bytes: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, n_bytes)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            gap = span["start"] - offsets[index]
            return F.when(
                gap >= 0,
                F.concat(decode_slice(offsets[index], 4 * gap), replacement(span)),
            )

        suffix = decode_slice(F.element_at(offsets, -1), F.length(utf32))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    # UTF-32 is fixed-width, so slicing at an offset does not scan the preceding text.
    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda offsets: rebuild_text(utf32, offsets)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def running_lengths(parts: Column) -> Column:
    """Return the cumulative lengths (end offsets) of the non-empty array ``parts``."""
    return _prefix_scan(F.transform(parts, F.length), lambda left, right: left + right)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items)).cast("int")), items, scan_step
        )

    return let(values, scan)

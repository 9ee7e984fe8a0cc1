"""Find, format and replace text spans using only built-in Spark functions.

A span is a struct with a `kind`, a `start` and an exclusive `end`, as 0-based code point offsets.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pubworks.llm.expressions import let, prefix_scan

_MATCHES_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of a Java regex `pattern`, filtered by `accepts`.

    `needs` is a prefilter: every match must contain one of its strings, so other texts are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    needs: Sequence[str] = ()

    def find(self, text: Column) -> Column:
        """Return the matching spans in order, each with the matched text as `value`."""
        empty = array().cast(_MATCHES_SCHEMA)
        matches = let(
            regexp_extract_all(text, lit(self.pattern), 0),
            lambda values: when(size(values) > 0, self._place(text, values)).otherwise(
                empty
            ),
        )
        if self.accepts:
            matches = F.filter(matches, lambda span: self.accepts(span.value))
        if not self.needs:
            return matches
        may_match = exists(
            lit(list(self.needs)), lambda substring: text.contains(substring)
        )
        return when(may_match, matches).otherwise(empty)

    def _place(self, text: Column, values: Column) -> Column:
        """Build spans from cumulative match and gap lengths, since Spark reports no offsets."""
        gaps = F.slice(split(text, self.pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            prefix_scan(lengths, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(self.kind).alias("kind"),
                value.alias("value"),
            ),
        )


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detected spans, ordered by detector, then start. Different kinds may overlap."""
    return concat(*(detector.find(text) for detector in detectors))


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so `slice_code_points` can seek without scanning."""
    return encode(text, "UTF-32")


def slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the range [`start`, `end`) of a `code_points` column, clamped to the text's bounds."""
    start = greatest(start, lit(0))
    sliced = F.substring(encoded, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(_BYTE_ORDER_MARK), sliced), "UTF-32")


def with_previous_max_end(spans: Column) -> Column:
    """Sort by start, longest first, and pair each `span` with `reach`, the maximum previous end."""

    def zip_with_max_ends(sorted_spans: Column) -> Column:
        ends = transform(sorted_spans, lambda item: item.span.end)
        max_ends = F.slice(
            prefix_scan(array_prepend(ends, 0), greatest), 1, size(sorted_spans)
        )
        return zip_with(
            sorted_spans,
            max_ends,
            lambda item, max_end: struct(
                item.span.alias("span"), max_end.alias("reach")
            ),
        )

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start.alias("start"), (-span.end).alias("longest"), span.alias("span")
        )

    return let(sort_array(transform(spans, with_sort_key)), zip_with_max_ends)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Overlapping spans merge and use the first one's.

    Text with no spans, including null text, is returned unchanged.
    """

    def apply_replacements(encoded: Column) -> Column:
        leading_spans = F.filter(
            with_previous_max_end(spans), lambda item: item.span.start >= item.reach
        )
        fragments = transform(
            leading_spans,
            lambda item: concat(
                slice_code_points(encoded, item.reach, item.span.start),
                item.span.replacement,
            ),
        )
        last_end = array_max(transform(spans, lambda span: span.end))
        return concat(
            array_join(fragments, ""),
            slice_code_points(encoded, last_end, length(text)),
        )

    return when(size(spans) > 0, let(code_points(text), apply_replacements)).otherwise(
        text
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Format spans as comma-separated `kind:start:end` entries.

    Entries are sorted by start, then by position in `kinds`. `by_kind` swaps the two sort keys.
    """

    def to_entry(span: Column) -> Column:
        sort_keys = [
            span.start.alias("start"),
            array_position(lit(list(kinds)), span.kind),
        ]
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(*(sort_keys[::-1] if by_kind else sort_keys), label)

    sorted_entries = sort_array(transform(spans, to_entry))
    return array_join(transform(sorted_entries, lambda item: item.label), ",")

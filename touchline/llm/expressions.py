"""Column expressions for arrays and spans, using only Spark's built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.arrays import let, prefix_scan

# Positions are zero-based code point offsets, and a span's end is exclusive.
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (``value``, ``start``, ``end``)."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = let(strides, lambda lengths: prefix_scan(lengths, lambda a, b: a + b))
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Format spans as the string ``kind:start:end,kind:start:end``."""
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each cluster of overlapping spans with ``marker``. Spans must be sorted by start."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve the text's.
            part = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            starts_cluster = span["start"] >= previous_end
            return F.when(
                starts_cluster,
                F.concat(slice_text(previous_end, span["start"]), F.lit(marker)),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), trailing_text
        )

    def redact(sorted_spans: Column) -> Column:
        # A fixed-width encoding can be sliced without rescanning the text for every span.
        utf32_bytes = F.encode(text, "UTF-32")
        max_ends = let(sorted_spans["end"], lambda ends: prefix_scan(ends, F.greatest))
        redacted = let(
            max_ends,
            lambda ends: let(
                utf32_bytes, lambda data: replace_spans(sorted_spans, ends, data)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact)

"""Helpers to merge and remove half-open spans of a document's bytes, words or lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fleetlake.llm.documents import let


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based span ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def union_of_spans() -> Column:
    """Aggregate a document's ``start`` and ``end`` columns into a sorted array of merged spans."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def merge_spans(spans: Column) -> Column:
        starts = sort_array(spans["start"])
        ends = sort_array(spans["end"])
        return let(
            starts, lambda starts: let(ends, lambda ends: merge_bounds(starts, ends))
        )

    return let(collect_set(span(col("start"), col("end"))), merge_spans)


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge possibly overlapping ``(doc_key, start, end)`` rows into ``(doc_key, spans)``."""
    return spans.groupBy("doc_key").agg(union_of_spans().alias("spans"))


def with_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Left join documents to their ``spans``, defaulting to an empty array."""
    joined = docs.join(doc_spans, "doc_key", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def remove_items_in_spans(items: Column, spans: Column) -> Column:
    """Return the elements of the array ``items`` that are not covered by any span."""

    def select_uncovered(items: Column) -> Column:
        gaps = _complement_spans(spans, size(items))
        indices = flatten(
            transform(gaps, lambda gap: sequence(gap["start"], gap["end"] - 1))
        )
        return transform(indices, lambda i: items[i])

    return when(size(spans) == 0, items).otherwise(let(items, select_uncovered))


def remove_bytes_in_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` that are not covered by any span."""

    def select_uncovered(data: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        # Only strings can be concatenated in one pass. The casts do not validate or modify the bytes.
        return array_join(
            transform(_complement_spans(spans, F.length(data)), slice_gap), ""
        ).cast("binary")

    return let(data, select_uncovered)


def _complement_spans(spans: Column, length: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return F.filter(zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"])

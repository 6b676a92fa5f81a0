"""Deduplicate runs of lines across a corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetlake.llm.documents import (
    WORD_PATTERN,
    digest,
    keyed,
    restore_columns_with_results,
)
from fleetlake.llm.line_suffixes import (
    ENTRIES_PER_BLOCK,
    find_longest_previous_matches,
    sort_suffixes,
)
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.spans import (
    total_span_length,
    remove_items_in_spans,
    span,
    merge_spans_by_document,
    with_spans,
)

_MAX_ID_SENTINEL = 2**63 - 1


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 1, entries_per_block: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Remove every run of whole lines that contains a word and has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller ``doc_id``, or on a previous
    line of the same document. Lines are split on ``\\n`` and must match exactly. Blank lines are
    kept when they only separate paragraphs, and removed when part of a duplicate passage. Runs
    never cross documents and are matched against the original input. Raise ``min_chars`` to keep
    short runs; blank lines do not count toward it. ``entries_per_block`` only affects task size.

    Returns the documents with the deduplicated ``text``, the original ``n_lines``, ``n_removed``
    and the maximal ``removed`` runs as spans of line numbers.

    Null and empty texts have no lines and are unchanged; long texts are not truncated. Null ids
    sort last, and ties on id are broken by a hash. Rows with the same id and text are treated as
    one document and all get the same result. Empty input returns an empty result. Result columns
    overwrite input columns of the same name.
    """
    keyed_docs = keyed(docs)
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    exploded_lines = keyed_docs.select(
        "doc_key", "doc_id", posexplode(lines).alias("line", "content")
    )
    line_ids = exploded_lines.select(
        "doc_key",
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID_SENTINEL)).alias(
            "doc_order"
        ),
        "line",
        digest("content").alias("line_id"),
        when(col("content").rlike(WORD_PATTERN), length("content"))
        .otherwise(0)
        .alias("n_chars"),
    )
    with ScratchTables() as scratch:
        suffix_array = sort_suffixes(scratch.save(line_ids), scratch)
        matches = find_longest_previous_matches(
            suffix_array, scratch, entries_per_block
        )
        duplicate_spans = save(
            merge_spans_by_document(_filter_by_min_chars(matches, min_chars))
        )

    spans = col("spans")
    deduplicated_text = array_join(remove_items_in_spans(lines, spans), "\n")
    return restore_columns_with_results(
        docs,
        with_spans(keyed_docs, duplicate_spans),
        text=when(size(spans) > 0, deduplicated_text).otherwise(col("text")),
        n_lines=size(lines).cast("bigint"),
        n_removed=total_span_length(spans),
        removed=spans,
    )


def _filter_by_min_chars(matches: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(doc_key, start, end)`` for matches with at least ``min_chars`` characters."""
    doc_window = Window.partitionBy("doc_key").orderBy("line")
    matches_with_totals = matches.withColumns(
        {
            "stretch": col("line") - row_number().over(doc_window),
            "chars_so_far": F.sum("n_chars").over(doc_window),
        }
    )
    suffix_length = (
        F.max("line").over(Window.partitionBy("doc_key", "stretch")) - col("line") + 1
    )
    suffix = struct("line", "n_shared", "n_chars", "chars_so_far")
    doc_suffixes = (
        matches_with_totals.withColumn("n_shared", coalesce("n_shared", suffix_length))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(suffix)).alias("suffixes"))
    )

    def build_duplicate_span(first: Column, index: Column) -> Column:
        last = get("suffixes", index + first["n_shared"] - 1)
        chars = last["chars_so_far"] - first["chars_so_far"] + first["n_chars"]
        run = span(first["line"], first["line"] + first["n_shared"])
        return when((first["n_shared"] > 0) & (chars >= min_chars), run)

    runs = array_compact(transform("suffixes", build_duplicate_span))
    return doc_suffixes.select("doc_key", inline(runs))

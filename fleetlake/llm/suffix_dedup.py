"""Byte-level exact substring deduplication using sharded suffix arrays.

Data is partitioned by content: all windows with the same anchor go to the same shard, so that
shard's suffix array finds every duplicate among them and no cross-shard comparison is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, struct, substring, transform

from fleetlake.llm.anchors import find_candidate_pieces
from fleetlake.llm.batches import concat_ranges
from fleetlake.llm.documents import (
    digest,
    keyed,
    let,
    text_or_empty,
    restore_columns_with_results,
)
from fleetlake.llm.induced_sort import build_plcp_array, build_suffix_array
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import hash_bucket, n_rows, salted_join
from fleetlake.llm.spans import (
    remove_bytes_in_spans,
    total_span_length,
    merge_spans_by_document,
    with_spans,
)

MIN_BYTES = 200
SHARD_BYTES = 2**20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the original input and never cross document boundaries. ``shard_bytes``
    only affects task size.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed`` spans and ``kept_bytes``, which is
    binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, and long texts are compared in full. Ids are not used, so they
    may be null or duplicated, and duplicate rows count as separate occurrences. Empty input returns
    an empty result, and input columns with the same name as an output column are overwritten.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must have at least one byte, not {min_bytes}")
    keyed_docs = keyed(docs)
    data = text_or_empty().cast("binary")
    texts = keyed_docs.select("doc_key", data.alias("data"), lit(1).alias("copies"))
    with ScratchTables() as scratch:
        matches = _find_repeated_spans(
            texts, min_bytes, max(min_bytes // 6, 1), shard_bytes, scratch
        )
        doc_spans = save(merge_spans_by_document(matches))

    spans = col("spans")
    return restore_columns_with_results(
        docs,
        with_spans(keyed_docs, doc_spans),
        n_bytes=length(data).cast("bigint"),
        n_removed=total_span_length(spans),
        removed=spans,
        kept_bytes=remove_bytes_in_spans(data, spans),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_length: int,
    shard_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``(doc_key, start, end)`` for the repeated windows in ``(doc_key, data, copies)``.

    Pieces are deduplicated before suffix sorting. If an anchor's distinct pieces still exceed the
    shard size, such as at the boundaries of a very common passage, they are searched recursively
    with longer anchors. Recursion stops at the latest when the anchor covers the whole window.
    """
    tokenize = partial(np.frombuffer, dtype=np.uint8)
    candidates = find_candidate_pieces(texts, tokenize, window, anchor_length, scratch)
    pieces = scratch.save(
        texts.join(candidates, "doc_key")
        .select("doc_key", "copies", inline(_slice_pieces(window)))
        .withColumn("piece", digest("data"))
    )
    distinct_pieces = scratch.save(
        pieces.groupBy("piece", "anchor", "data").agg(
            F.sum("copies").alias("copies"), n_rows()
        )
    )
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(
        F.sum(length("data")).alias("load"), n_rows()
    )
    total_bytes = distinct_pieces.agg(F.sum(length("data"))).first()[0]
    hot_anchors = scratch.save(
        anchor_sizes.filter((col("load") > shard_bytes) & (anchor_length < window))
    )

    contents = distinct_pieces.drop("n_rows")
    flagged_pieces = salted_join(contents, hot_anchors, ["anchor"], ["piece"], "left")
    piece_spans = (
        flagged_pieces.filter(col("load").isNull())
        .withColumn("shard", hash_bucket(total_bytes, shard_bytes, "anchor"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            "piece binary, lo bigint, hi bigint",
        )
    )
    if hot_anchors.count():
        hot_pieces = flagged_pieces.filter(col("load").isNotNull())
        hot_texts = scratch.save(
            hot_pieces.select(col("piece").alias("doc_key"), "data", "copies")
        )
        next_length = window - (window - anchor_length) // 6
        piece_spans = piece_spans.union(
            _find_repeated_spans(hot_texts, window, next_length, shard_bytes, scratch)
        )

    # Longer anchors produce many small spans per piece. Merge them before the join so that they
    # do not fan out across every occurrence of the piece.
    merged = merge_spans_by_document(piece_spans.toDF("doc_key", "start", "end")).toDF(
        "piece", "spans"
    )
    occurrences = pieces.select("piece", "doc_key", col("start").alias("origin"))
    matches = salted_join(
        occurrences,
        scratch.save(merged),
        ["piece"],
        ["doc_key", "origin"],
        counts=distinct_pieces,
    )
    bounds = ((col("origin") + col(name)).alias(name) for name in ("start", "end"))
    return matches.select("doc_key", "origin", inline("spans")).select(
        "doc_key", *bounds
    )


def _slice_pieces(window: int) -> Column:
    def slice_piece(data: Column, piece: Column) -> Column:
        piece_bytes = substring(
            data, piece["start"] + 1, piece["n_windows"] + (window - 1)
        )
        return struct(
            piece["anchor"].alias("anchor"),
            piece["start"].alias("start"),
            piece_bytes.alias("data"),
        )

    return let(
        col("data"),
        lambda data: transform("pieces", lambda piece: slice_piece(data, piece)),
    )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans ``[lo, hi)`` of each piece that are covered by repeated windows.

    A duplicated piece is fully covered. It is added to the suffix array only if it shares an
    anchor with a unique piece, which may still match it.
    """
    anchors = shard["anchor"].to_numpy()
    is_duplicate = shard["copies"].to_numpy() > 1
    duplicates = shard.filter(is_duplicate)
    ends = pc.binary_length(duplicates["data"]).to_numpy().astype(np.int64)
    full_spans = pa.table(
        {"piece": duplicates["piece"], "lo": np.zeros_like(ends), "hi": ends}
    )
    candidates = shard.filter(np.isin(anchors, anchors[~is_duplicate]))
    return pa.concat_tables([full_spans, _find_suffix_matches(candidates, window)])


def _find_suffix_matches(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of unique pieces covered by windows that match an adjacent suffix array entry."""
    pieces = shard["data"].to_pylist()
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.cumsum(lengths + 1) - lengths - 1
    # Sentinel 0 terminates the shard and 1 terminates a piece, so no window can match across pieces.
    text = np.frombuffer(b" ".join([*pieces, b" "]), np.uint8).astype(np.int16) + 2
    text[starts + lengths], text[-1] = 1, 0

    suffix_array = build_suffix_array(text)
    matches_previous = build_plcp_array(text, suffix_array)[suffix_array] >= window
    has_match = np.empty(len(text), bool)
    has_match[suffix_array] = matches_previous | np.roll(matches_previous, -1)

    is_unique = shard["copies"].to_numpy() == 1
    window_starts = concat_ranges(starts[is_unique], lengths[is_unique] - window + 1)
    is_repeated = np.zeros(len(text), np.int8)
    is_repeated[window_starts] = has_match[window_starts]
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(starts, run_starts, "right") - 1
    lo = run_starts - starts[piece_indices]
    hi = run_ends - starts[piece_indices] + window - 1
    return pa.table({"piece": shard["piece"].take(piece_indices), "lo": lo, "hi": hi})

"""Word-level exact substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document
is a walk. Two edges belong to the same path if every walk through either passes through both, so
the start or end of a document counts as a branch. A walk that enters a path therefore follows it
to the end, and the positions of a path's first edge identify all of its occurrences.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from fleetlake.llm.anchors import hash_ngrams, find_candidate_pieces, hash_words
from fleetlake.llm.batches import flat_map, concat_ranges
from fleetlake.llm.documents import (
    keyed,
    let,
    text_or_empty,
    restore_columns_with_results,
    words,
)
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import hash_bucket, n_rows, salted_join
from fleetlake.llm.spans import (
    total_span_length,
    remove_items_in_spans,
    span,
    merge_spans_by_document,
    with_spans,
)

MIN_WORDS = 35
EDGES_PER_SHARD = 2**18
HOT_ANCHOR_THRESHOLD = 1024

# Sentinel for an edge with no neighbour, or more than one, on a given side.
_BRANCH = 0
_EDGE_COLUMNS = ["anchor", "edge", "place", "n_rows", "before", "after"]
_FRAGMENT_SCHEMA = (
    "anchor bigint, before bigint, first bigint, last bigint, after bigint,"
    " n_edges bigint, n_rows bigint"
)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    edges_per_shard: int = EDGES_PER_SHARD,
    max_crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    All occurrences are removed, including those within a single document. Words must match
    exactly, but the whitespace between them may differ. ``edges_per_shard`` and ``max_crowd`` (the
    hot anchor threshold) only affect task size.

    Adds ``n_words``, ``n_removed``, ``removed`` (the merged spans of word indices) and
    ``kept_text`` (the remaining words joined by single spaces).

    Null texts are treated as empty, and long texts are compared in full. Ids are not used, so they
    may be null or duplicated, and duplicate rows count as separate occurrences. Empty input returns
    an empty result, and input columns with the same name as an output column are overwritten.
    """
    if min_words < 1:
        raise ValueError(f"a repeat must have at least one word, not {min_words}")
    keyed_docs = keyed(docs)
    texts = keyed_docs.select("doc_key", text_or_empty().cast("binary").alias("data"))
    with ScratchTables() as scratch:
        walks = scratch.save(_build_walks(texts, min_words, scratch))
        paths = compact(
            _find_repeated_fragments(walks, edges_per_shard, max_crowd, scratch),
            scratch,
        )
        occurrences = scratch.save(_locate(paths, walks, min_words, scratch))
        scratch.drop(walks, paths)
        doc_spans = save(
            merge_spans_by_document(_verify_spans(texts, occurrences, scratch))
        )

    spans = col("spans")

    def build_result(tokens: Column) -> Column:
        kept_text = array_join(remove_items_in_spans(tokens, spans), " ")
        return array(
            struct(size(tokens).alias("n_words"), kept_text.alias("kept_text"))
        )

    return restore_columns_with_results(
        docs,
        with_spans(keyed_docs, doc_spans).select(
            "*", inline(let(words(text_or_empty()), build_result))
        ),
        n_words=col("n_words").cast("bigint"),
        n_removed=total_span_length(spans),
        removed=spans,
        kept_text=col("kept_text"),
    )


def compact(fragments: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Merge adjacent fragments into maximal paths: ``(anchor, first, n_edges, n_rows)``.

    A fragment runs from its ``first`` edge to its ``last`` and stores its neighbouring edges in
    ``before`` and ``after``. Two fragments are adjacent if each references the other. Each round of
    pointer jumping doubles the length a row covers and drops interior rows no longer referenced.
    """
    join_keys = {
        "entry": array("before", "first"),
        "exit": when(col("after") != _BRANCH, array("last", "after")),
    }
    keyed_fragments = scratch.save(
        fragments.withColumns(join_keys).drop("before", "last", "after")
    )
    interior_keys = _exits_as_entries(keyed_fragments).withColumn("inner", lit(True))
    segments = scratch.save(
        keyed_fragments.join(interior_keys, "entry", "left").fillna(False, ["inner"])
    )
    scratch.drop(keyed_fragments)

    is_interior = col("inner")
    has_next = col("exit").isNotNull()
    paths = segments.filter(~is_interior & ~has_next)
    while segments.filter(~is_interior & has_next).count():
        successors = segments.filter(is_interior).select("entry", "exit", "n_edges")
        extended = (
            segments.filter(has_next)
            .join(successors.toDF("exit", "next", "more"), "exit", "left")
            .withColumn("exit", col("next"))
            .withColumn("n_edges", col("n_edges") + zeroifnull("more"))
            .drop("next", "more")
        )
        interior = extended.filter(is_interior).unionByName(
            segments.filter(is_interior & ~has_next)
        )
        referenced = interior.join(_exits_as_entries(extended), "entry", "left_semi")
        segments = scratch.save(extended.filter(~is_interior).unionByName(referenced))
        paths = paths.unionByName(segments.filter(~is_interior & ~has_next))
    return scratch.save(paths.select("anchor", "first", "n_edges", "n_rows"))


def _exits_as_entries(fragments: DataFrame) -> DataFrame:
    return fragments.filter(col("exit").isNotNull()).select(col("exit").alias("entry"))


def _build_walks(texts: DataFrame, window: int, scratch: ScratchTables) -> DataFrame:
    """Build each candidate piece's ``walk``: its edges plus one neighbouring edge at each end."""

    def tokenize(data: bytes) -> np.ndarray:
        return hash_words(data.split())

    def extract_walks(data: bytes, pieces: list[dict]) -> Iterator[tuple]:
        edges = np.pad(hash_ngrams(tokenize(data), window).view(np.int64), 1)
        walks = [
            edges[piece["start"] : piece["start"] + piece["n_windows"] + 2]
            for piece in pieces
        ]
        yield *(
            [piece[name] for piece in pieces] for name in ("start", "anchor", "crowd")
        ), walks

    with_counts = texts.withColumn("copies", lit(1))
    candidates = find_candidate_pieces(
        with_counts, tokenize, window, max(window // 4, 1), scratch
    )
    schema = "start int, anchor bigint, crowd bigint, walk array<bigint>"
    return flat_map(
        texts.join(candidates, "doc_key"), ["data", "pieces"], extract_walks, schema
    )


def _find_repeated_fragments(
    walks: DataFrame, edges_per_shard: int, max_crowd: int, scratch: ScratchTables
) -> DataFrame:
    """Find repeated edges and group them into non-branching fragments.

    Walks with a regular anchor are sharded by anchor and compacted directly. Hot anchors are
    handled separately to avoid skew: identical walks are counted, each task pre-aggregates its
    edges, and the edges are sharded by their own hash, packed into one row per shard.
    """
    is_hot = col("crowd") > max_crowd
    regular_walks = walks.filter(~is_hot).select(
        "anchor", "walk", lit(1).alias("n_rows")
    )
    hot_walks = scratch.save(
        walks.filter(is_hot).groupBy("anchor", "walk").agg(n_rows())
    )
    n_regular_edges, n_hot_edges = (
        df.agg(F.sum(size("walk"))).first()[0] or 0 for df in (regular_walks, hot_walks)
    )
    by_anchor = (
        regular_walks.withColumn(
            "shard", hash_bucket(n_regular_edges, edges_per_shard, "anchor")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _compact_edges(_extract_edges(shard)), _FRAGMENT_SCHEMA
        )
    )

    def pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _extract_edges(pa.table(batch))
            shard = edges["edge"].to_numpy() % (n_hot_edges // edges_per_shard + 1)
            by_shard = edges.append_column("shard", [shard]).group_by(
                "shard", use_threads=False
            )
            packed = by_shard.aggregate([(name, "list") for name in _EDGE_COLUMNS])
            yield from packed.rename_columns(["shard", *_EDGE_COLUMNS]).to_batches()

    def compact_shard(packed: pa.Table) -> pa.Table:
        edges = pa.table(
            {name: pc.list_flatten(packed[name]) for name in _EDGE_COLUMNS}
        )
        return _compact_edges(_merge_duplicate_edges(edges))

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in _EDGE_COLUMNS)]
    )
    by_edge = (
        hot_walks.mapInArrow(pack_edges, schema)
        .groupBy("shard")
        .applyInArrow(compact_shard, _FRAGMENT_SCHEMA)
    )
    return by_anchor.unionByName(by_edge)


def _extract_edges(walks: pa.Table) -> pa.Table:
    """Return the distinct edges of ``walks``. ``place`` orders them by first occurrence."""
    hashes = pc.list_flatten(walks["walk"]).to_numpy()
    sizes = pc.list_value_length(walks["walk"]).to_numpy()
    idx = concat_ranges(np.cumsum(sizes) - sizes + 1, sizes - 2)
    edges = {
        "edge": hashes[idx],
        "before": hashes[idx - 1],
        "after": hashes[idx + 1],
        "place": idx,
    }
    walk_columns = {
        name: np.repeat(walks[name], sizes - 2) for name in ("anchor", "n_rows")
    }
    return _merge_duplicate_edges(pa.table(edges | walk_columns))


def _merge_duplicate_edges(edges: pa.Table) -> pa.Table:
    """Return one row per edge, with its neighbour on each side, or ``_BRANCH`` if not unique."""
    bounds = [(side, bound) for side in ("before", "after") for bound in ("min", "max")]
    groups = edges.group_by(["anchor", "edge"], use_threads=False)
    merged = groups.aggregate([("place", "min"), ("n_rows", "sum"), *bounds])

    def resolve_neighbour(side: str) -> pa.ChunkedArray:
        minimum = merged[f"{side}_min"]
        return pc.if_else(pc.equal(minimum, merged[f"{side}_max"]), minimum, _BRANCH)

    base_columns = merged.select(["anchor", "edge", "place_min", "n_rows_sum"]).columns
    return pa.table(
        [*base_columns, resolve_neighbour("before"), resolve_neighbour("after")],
        _EDGE_COLUMNS,
    )


def _compact_edges(edges: pa.Table) -> pa.Table:
    """Compact repeated edges into fragments by merging consecutive edges that reference each other."""
    repeated = edges.filter(pc.greater(edges["n_rows"], 1)).sort_by("place")
    anchor, edge, _, counts, before, after = (
        repeated[name].to_numpy() for name in _EDGE_COLUMNS
    )
    is_start = np.ones(len(edge), bool)
    is_start[1:] = (after[:-1] != edge[1:]) | (before[1:] != edge[:-1])
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(np.roll(is_start, -1))
    return pa.table(
        {
            "anchor": anchor[first],
            "before": before[first],
            "first": edge[first],
            "last": edge[last],
            "after": after[last],
            "n_edges": last - first + 1,
            "n_rows": counts[first],
        }
    )


def _locate(
    paths: DataFrame, walks: DataFrame, window: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``(doc_key, copies)``, the word spans where the paths occur in each document."""
    salt_columns = ["doc_key", "start"]
    anchor_counts = scratch.save(
        paths.groupBy("anchor").agg(F.sum("n_rows").alias("n_rows"))
    )
    exploded = posexplode(F.slice("walk", 2, size("walk") - 2)).alias("step", "first")
    edges = salted_join(walks, anchor_counts, ["anchor"], salt_columns)[
        *salt_columns, "anchor", exploded
    ]
    start = col("start") + col("step")
    return (
        salted_join(edges, paths, ["anchor", "first"], salt_columns)
        .groupBy("doc_key")
        .agg(
            collect_set(span(start, start + col("n_edges") + (window - 1))).alias(
                "copies"
            )
        )
    )


def _verify_spans(
    texts: DataFrame, occurrences: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Keep the spans whose words, re-read from the documents, match those of another span.

    Edges are only 64-bit hashes, so this prevents a hash collision from removing unique text.
    """

    def hash_passages(data: bytes, spans: list[dict]) -> Iterator[tuple]:
        tokens = data.split()
        starts, ends = ([s[bound] for s in spans] for bound in ("start", "end"))
        passages = (
            b" ".join(tokens[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        yield starts, ends, [hashlib.sha256(passage).digest() for passage in passages]

    schema = "start int, end int, passage binary"
    spans = scratch.save(
        flat_map(
            texts.join(occurrences, "doc_key"),
            ["data", "copies"],
            hash_passages,
            schema,
        )
    )
    repeated = scratch.save(
        spans.groupBy("passage").agg(n_rows()).filter(col("n_rows") > 1)
    )
    return salted_join(spans, repeated, ["passage"], ["doc_key", "start"])

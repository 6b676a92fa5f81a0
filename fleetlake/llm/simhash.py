"""Near-duplicate document grouping with SimHash and a count filter over positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair, and the exact
distance is computed only for pairs that reach this minimum.

A single corpus-wide index would have posting lists holding 1/256 of the corpus each. The index is
therefore partitioned into buckets of fingerprints that already match in some bytes, chosen so
that every near-duplicate pair shares a bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, transform
from xxhash import xxh64_intdigest

from fleetlake.llm.batches import map_values, concat_ranges
from fleetlake.llm.components import find_connected_components
from fleetlake.llm.documents import keyed, text_or_empty, restore_columns_with_results
from fleetlake.llm.scratch import ScratchTables, save
from fleetlake.llm.skew import hash_bucket, n_rows, salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1024
HASH_SEED = 42

_POSITIONS = 8
_ROWS_PER_SHARD = 2**15
_SHINGLES_PER_STEP = 2**16
_POSTINGS_PER_STEP = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``
    (0 to 3). ``component_id`` is the smallest id in the connected component. ``max_bucket_size``
    only affects task size.

    Null, empty and blank texts have fingerprint zero and are matched like any others; long texts
    are hashed in full. Rows with null ids are included, but ``component_id`` is null only if every
    id in the component is null. Duplicate ids and duplicate rows each produce an output row. Empty
    input returns an empty result, and other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance, max_bucket_size)
    component_id = col("keeper.doc_id").alias("component_id")
    return members.select("doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    members = _assign_groups(docs, shingle_words, max_distance, MAX_BUCKET_SIZE)
    representatives = members.filter(col("doc_key") == col("keeper.doc_key"))
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_id"))
    deduplicated = keyed(docs).withColumn("copy", row_number).filter(col("copy") == 1)
    return restore_columns_with_results(
        docs, deduplicated.join(representatives, "doc_key", "left_semi")
    )


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    tokens = data.lower().split()
    length = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(tokens[shift:] for shift in range(length)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges that connect the distinct ``fingerprints`` as all near-duplicate pairs would.

    A bucket larger than ``max_bucket_size`` is split on one more byte. A pair within distance d
    matches in at least one of any d + 1 unmasked positions, so splitting on each of them loses no
    pairs. Splitting stops when only d bytes are unmasked, which limits a bucket to ``256 ** d``
    members.
    """
    bucketed = _assign_buckets(fingerprints, lit(_initial_masks(max_distance)))
    byte_masks = lit([_build_byte_mask([position]) for position in range(_POSITIONS)])
    mask = col("mask")
    split_masks = F.slice(
        F.filter(byte_masks, lambda m: m.bitwiseAND(mask) == 0), 1, max_distance + 1
    )

    buckets = bucketed.limit(0)
    for splits_left in range(max_distance, -1, -1):
        sizes = bucketed.groupBy("mask", "cell").agg(n_rows()).filter(col("n_rows") > 1)
        needs_split = (col("n_rows") > max_bucket_size) & (splits_left > 0)
        bucket_stats = scratch.save(sizes.withColumn("crowded", needs_split))
        members = scratch.save(
            salted_join(bucketed, bucket_stats, ["mask", "cell"], ["fingerprint"])
        )
        buckets = buckets.unionByName(members.filter(~col("crowded")).drop("crowded"))
        if not bucket_stats.filter("crowded").count():
            break
        refined_masks = transform(split_masks, lambda m: m.bitwiseOR(mask))
        bucketed = _assign_buckets(members.filter("crowded"), refined_masks).distinct()

    sharded = buckets.withColumn(
        "shard", hash_bucket(buckets.count(), _ROWS_PER_SHARD, "mask", "cell")
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _find_spanning_edges(shard, max_distance),
        "one bigint, other bigint",
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each document's key, id and fingerprint, and its group's ``keeper`` and ``group_size``."""
    if shingle_words < 1 or not 0 <= max_distance <= 3:
        raise ValueError(
            "shingles need a word or more, and the distance must be from 0 to 3"
        )
    simhash = map_values(
        partial(fingerprint, shingle_words=shingle_words),
        "bigint",
        text_or_empty().cast("binary"),
    )
    fingerprints = save(
        keyed(docs).select("doc_key", "doc_id", simhash.alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")
    with ScratchTables() as scratch:
        distinct = scratch.save(
            fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("keeper"), n_rows()
            )
        )
        edges = find_similarity_edges(
            distinct.select("fingerprint"), max_distance, max_bucket_size, scratch
        )
        roots = find_connected_components(edges, scratch).toDF("fingerprint", "root")
        with_roots = scratch.save(
            distinct.join(roots, "fingerprint", "left")
            .withColumn("root", coalesce("root", "fingerprint"))
            .withColumnRenamed("n_rows", "n_docs")
        )
        groups = scratch.save(
            with_roots.groupBy("root").agg(
                F.min("keeper").alias("keeper"),
                F.sum("n_docs").alias("group_size"),
                n_rows(),
            )
        )
        labels = salted_join(
            with_roots.drop("keeper"), groups, ["root"], ["fingerprint"]
        )
        labels = save(labels.drop("root").withColumnRenamed("n_docs", "n_rows"))
    return salted_join(fingerprints, labels, ["fingerprint"], ["doc_key"])


def _build_byte_mask(positions: list[int]) -> int:
    mask_bytes = bytes(0xFF * (position in positions) for position in range(_POSITIONS))
    return int.from_bytes(mask_bytes, "little", signed=True)


def _initial_masks(max_distance: int) -> list[int]:
    """Return every mask covering all but d of the four byte pairs; d bits affect at most d pairs."""
    choices = combinations(range(0, _POSITIONS, 2), _POSITIONS // 2 - max_distance)
    return [
        _build_byte_mask([start + offset for start in starts for offset in (0, 1)])
        for starts in choices
    ]


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return masked.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))


def _find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Verify the shard's candidate pairs and return at most one edge per fingerprint."""
    fingerprints = shard["fingerprint"].to_numpy()
    masks = shard["mask"].to_numpy()
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in _iter_candidate_pairs(
        fingerprints, masks, _POSITIONS - max_distance
    ):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        endpoints = np.stack(
            [row_to_node[left[is_match]], row_to_node[right[is_match]]]
        )
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
    has_parent = nodes[root] != nodes
    return pa.table({"one": nodes[has_parent], "other": nodes[root[has_parent]]})


def _iter_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket row pairs that match in at least ``min_matches`` byte positions."""
    size = len(fingerprints)
    bucket_ids = np.unique(
        np.stack([masks, fingerprints & masks]), axis=1, return_inverse=True
    )[1].ravel()
    byte_values, mask_bytes = (
        arr.view(np.uint8).reshape(size, _POSITIONS) for arr in (fingerprints, masks)
    )
    # Bucket key bytes count as matches without being indexed, but at least one match must come
    # from a posting list for the pair to be found.
    is_implicit = (mask_bytes > 0) & (np.cumsum(mask_bytes > 0, axis=1) < min_matches)
    implicit_matches = is_implicit.sum(axis=1)

    rows, positions = np.nonzero(~is_implicit)
    terms = (bucket_ids[rows] * _POSITIONS + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    next_posting = np.argsort(order) + 1
    n_remaining = np.searchsorted(terms[order], terms, "right") - next_posting

    row_to_batch = np.cumsum(np.bincount(rows, n_remaining)) // _POSTINGS_PER_STEP
    for batch in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(row_to_batch[rows])) + 1
    ):
        candidates = postings[concat_ranges(next_posting[batch], n_remaining[batch])]
        pairs, match_counts = np.unique_counts(
            np.repeat(rows[batch], n_remaining[batch]) * size + candidates
        )
        yield np.divmod(
            pairs[match_counts + implicit_matches[pairs // size] >= min_matches], size
        )

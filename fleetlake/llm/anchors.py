"""Group identical token windows across a corpus without shuffling every window.

A window's anchor (minimizer) is the shorter n-gram within it that has the smallest hash, so
identical windows have the same anchor. Adjacent windows usually share an anchor and are shuffled
as one piece. A piece with a unique anchor cannot contain a duplicate window and is filtered out.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct
from xxhash import xxh3_64_intdigest

from fleetlake.llm.batches import flat_map
from fleetlake.llm.scratch import ScratchTables
from fleetlake.llm.skew import n_rows, salted_join

WINDOWS_PER_SLICE = 8192

# The odd number nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` tokens."""
    tokens_u64 = tokens.astype(np.uint64, copy=False)
    return _mix_hashes(
        _rolling_reduce(
            tokens_u64, length, lambda left, right: _mix_hashes(left) + right
        )
    )


def split_by_anchor(
    tokens: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield blocks of ``(anchor, start, n_windows, n_anchors)`` covering each window exactly once.

    ``n_anchors`` is 2 for a piece of periodic text, which contains its anchor more than once.
    """
    for offset in range(0, len(tokens) - window_size + 1, WINDOWS_PER_SLICE):
        hashes = hash_ngrams(
            tokens[offset : offset + WINDOWS_PER_SLICE + window_size - 1], anchor_length
        )
        sort_keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions = (
            _rolling_reduce(sort_keys, window_size - anchor_length + 1, np.minimum)
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        anchors = hashes.view(np.int64)[positions]
        boundaries = np.concatenate(
            [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(positions)]]
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        n_anchors = 1 + (positions[starts] != positions[ends - 1])
        yield anchors[starts], offset + starts, ends - starts, n_anchors


def find_candidate_pieces(
    texts: DataFrame,
    tokenize: Callable[[bytes], np.ndarray],
    window_size: int,
    anchor_length: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``(doc_key, pieces)`` for the pieces that may contain a duplicate window.

    ``texts`` has columns ``(doc_key, data, copies)``. Each piece has ``start``, ``n_windows``,
    ``anchor`` and ``crowd``, the number of pieces sharing that anchor.
    """

    def split_text(data: bytes) -> Iterator[tuple]:
        return split_by_anchor(tokenize(data), window_size, anchor_length)

    piece_ddl = "anchor bigint, start int, n_windows int, n_anchors int"
    pieces = scratch.save(flat_map(texts, ["data"], split_text, piece_ddl))
    repeated_anchors = scratch.save(
        pieces.groupBy("anchor")
        .agg(n_rows(), F.sum(col("n_anchors") * col("copies")).alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select("anchor", "n_rows", col("n_rows").alias("crowd"))
    )
    candidates = scratch.save(
        salted_join(pieces, repeated_anchors, ["anchor"], ["doc_key", "start"])
        .groupBy("doc_key")
        .agg(
            collect_set(struct("start", "n_windows", "anchor", "crowd")).alias("pieces")
        )
    )
    scratch.drop(pieces, repeated_anchors)
    return candidates


def _rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling; the last halves may overlap."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _MULTIPLIER
    product ^= product >> np.uint64(32)
    return product

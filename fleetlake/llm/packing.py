"""Pack document pieces into fixed-length training sequences using bounded-space best fit."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from fleetlake.llm.documents import (
    alias_passthrough_columns,
    restore_columns_with_results,
)
from fleetlake.llm.scratch import save
from fleetlake.llm.skew import hash_bucket

MAX_OPEN_BINS = 1024
PIECES_PER_BUCKET = 2**13

_PIECE_COLUMNS = ("doc_id", "piece", "length")
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"
_BINS_PER_BUCKET = 2**32


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_bins`` bins open at a time.

    Free space is tracked in a bitmask: bit f is set if an open bin has exactly f free slots. The
    best fit is the lowest set bit at or above the piece length, and the fullest bin is the lowest
    set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._max_open = open_bins
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin ID and offset.

        If opening a new bin would exceed the limit, the fullest bin is closed first.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._max_open and length < self._capacity:
                self._take(_lowest_set_bit_index(self._free_spaces))
            free_space, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_lane: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Add a ``sequence_id`` and contiguous ``offset`` to each ``(doc_id, piece, length, ...)`` row.

    Pieces are hashed into buckets (``lane``), each streamed through its own ``BestFitPacker``.
    Each bucket is processed in sub-buckets of about ``2 * open_bins`` pieces, longest first, so
    short pieces fill the gaps left by long ones. The result is independent of input partitioning.

    Rows with null or duplicate IDs and duplicate rows are packed normally. Rows with a null or
    zero length have no tokens and are dropped. Empty input produces an empty result, and input
    columns with the same name as an output column are overwritten.
    """
    if open_bins < 1:
        raise ValueError(f"at least one bin must be open, not {open_bins}")
    non_empty_pieces = save(
        alias_passthrough_columns(pieces, _PIECE_COLUMNS).filter(col("length") > 0)
    )
    n_pieces = non_empty_pieces.count()
    bucket = hash_bucket(n_pieces, pieces_per_lane, *_PIECE_COLUMNS)
    sub_bucket = hash_bucket(
        min(n_pieces, pieces_per_lane), 2 * open_bins, *_PIECE_COLUMNS, "lane"
    )
    sorted_pieces = (
        non_empty_pieces.withColumn("lane", bucket)
        .repartition("lane")
        .sortWithinPartitions("lane", sub_bucket, desc("length"), "doc_id", "piece")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket_id = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            bucket_ids = batch["lane"].to_pylist()
            lengths = batch["length"].to_pylist()
            for bucket_id, length in zip(bucket_ids, lengths, strict=True):
                if bucket_id != current_bucket_id:
                    current_bucket_id = bucket_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bucket_id * _BINS_PER_BUCKET + bin_id)
                offsets.append(offset)
            packed_batch = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed_batch.append_column("offset", pa.array(offsets, pa.int64()))

    schema = StructType(
        sorted_pieces.schema.fields + StructType.fromDDL(_PLACEMENT_SCHEMA).fields
    )
    result_cols = {"sequence_id": col("sequence_id"), "offset": col("offset")}
    return restore_columns_with_results(
        pieces,
        sorted_pieces.mapInArrow(pack_partition, schema),
        _PIECE_COLUMNS,
        **result_cols,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

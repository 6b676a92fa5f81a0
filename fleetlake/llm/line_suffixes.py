"""Distributed suffix array over line ID sequences, used to find repeated runs of lines.

Suffixes are ranked by prefix doubling. Identical suffixes share a rank, so the array has one
entry per distinct suffix regardless of how many duplicates exist.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lead, lit, struct, when

from fleetlake.llm.scratch import ScratchTables
from fleetlake.llm.skew import n_rows, salted_join
from fleetlake.operators.ranges import (
    range_partition,
    row_index_in_partition,
    with_partition_offsets,
)

ENTRIES_PER_BLOCK = 2**17
BLOCKS_PER_GROUP = 256

_POSITION_TYPE = "struct<doc_order: bigint, doc_key: binary, line: int>"
_INTERVALS_TYPE = f"array<struct<place: {_POSITION_TYPE}, depth: int>>"
_BOUNDARY_SCHEMA = (
    f"block bigint, forward {_INTERVALS_TYPE}, backward {_INTERVALS_TYPE}"
)
_DIRECTIONS = {"forward": 1, "backward": -1}

# A suffix's earliest corpus position and its common prefix length with the previous entry.
Entry = tuple[tuple, int]


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes with their final ``rank``, plus the rank table for each prefix-doubling level.

    ``levels[k]`` holds the rank (``name``) of every distinct prefix of ``2 ** (k + 1)`` lines and
    the ranks of its two halves, ``head`` and ``rest``. ``rest`` is -1 past the end of the suffix.
    """

    suffixes: DataFrame
    levels: list[DataFrame]
    n_entries: int


def sort_suffixes(lines: DataFrame, scratch: ScratchTables) -> SuffixArray:
    """Rank the suffix that starts at each repeated line of ``(doc_key, line, line_id, ...)``.

    A unique line cannot be part of a repeat, so it terminates a suffix like the end of a document.
    """
    repeated_lines = lines.groupBy("line_id").agg(n_rows()).filter(col("n_rows") > 1)
    ranks, n_ranks = _assign_ranks(repeated_lines, ["line_id"], scratch)
    suffixes = (
        _join_ranks(lines, ranks, ["line_id"])
        .withColumnsRenamed({"name": "head"})
        .withColumn("opening", col("head"))
        .drop("line_id")
        .distinct()
    )
    doc_window = Window.partitionBy("doc_key").orderBy("line")
    levels, stale_tables = [], []
    while True:
        length = 2 ** len(levels)
        is_contiguous = lead("line", length).over(doc_window) == col("line") + length
        rest = when(is_contiguous, lead("head", length).over(doc_window)).otherwise(-1)
        rank_pairs = scratch.save(suffixes.withColumn("rest", rest))
        scratch.drop(*stale_tables)
        prefixes = rank_pairs.groupBy("head", "rest", "opening").agg(n_rows())
        ranks, n_new_ranks = _assign_ranks(prefixes, ["head", "rest"], scratch)
        if n_new_ranks == n_ranks:
            ranked = rank_pairs.drop("rest").withColumnRenamed("head", "rank")
            return SuffixArray(ranked, levels, n_ranks)
        reranked = _join_ranks(rank_pairs, ranks.drop("opening"), ["head", "rest"])
        suffixes = reranked.drop("head", "rest").withColumnRenamed("name", "head")
        levels = [*levels, ranks]
        stale_tables = [rank_pairs]
        n_ranks = n_new_ranks


def compute_lcp(suffix_array: SuffixArray) -> DataFrame:
    """Return ``(rank, lcp)`` for each entry that shares a prefix with the previous entry.

    ``lcp`` is the longest common prefix (LCP) length in lines. Distinct prefixes differ in either
    ``head`` or ``rest``, so one comparison per level finds the first mismatching line.
    """
    entries = suffix_array.suffixes.select("rank", "opening").distinct()
    shifted_entries = entries.withColumn("rank", col("rank") + 1)
    pairs = entries.join(shifted_entries, ["rank", "opening"]).select(
        "rank",
        (col("rank") - 1).alias("a"),
        col("rank").alias("b"),
        lit(0).alias("lcp"),
    )
    for level, ranks in reversed(list(enumerate(suffix_array.levels))):
        for side in "ab":
            halves = ranks.select("name", "head", "rest").toDF(
                side, f"{side}_head", f"{side}_rest"
            )
            pairs = pairs.join(halves, side, "left")
        same_head = col("a_head") == col("b_head")
        lcp = (col("lcp") + when(same_head, 2**level).otherwise(0)).alias("lcp")
        pairs = pairs.select("rank", *(_descend(side, same_head) for side in "ab"), lcp)
    return pairs.select("rank", "lcp")


def find_longest_previous_matches(
    suffix_array: SuffixArray,
    scratch: ScratchTables,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shared``, the length in lines of each suffix's longest match at an earlier position.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier one.
    It is null if the suffix is an exact duplicate of an earlier suffix.

    Blocks of the array are swept in both directions. A first pass finds the intervals still open
    at each block boundary, one per depth, and only those are propagated to other blocks. This
    lets arbitrarily large intervals be split across tasks.
    """
    position = struct("doc_order", "doc_key", "line")
    lcp_df = scratch.save(compute_lcp(suffix_array))
    next_lcp_df = lcp_df.select(
        (col("rank") - 1).alias("rank"), col("lcp").alias("next_lcp")
    )
    entries = scratch.save(
        suffix_array.suffixes.groupBy("rank")
        .agg(F.min(position).alias("first"), n_rows())
        .join(lcp_df, "rank", "left")
        .join(next_lcp_df, "rank", "left")
        .fillna(0, ["lcp", "next_lcp"])
        .withColumn("block", _int_div("rank", entries_per_block))
    )
    blocks = entries.groupBy("block")
    boundaries = scratch.save(
        blocks.applyInArrow(_compute_boundary_intervals, _BOUNDARY_SCHEMA)
    )
    group_size = min(max(entries_per_block, 2), BLOCKS_PER_GROUP)
    incoming = _scan_incoming_intervals(
        boundaries, suffix_array.n_entries // entries_per_block, group_size, scratch
    )

    def find_block_matches(block: pa.Table, opened: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        forward, backward = (
            _sweep_lcp_intervals(
                sweep_entries, *_intervals_in_sweep_order(opened, direction)
            )[0]
            for sweep_entries, direction in zip(
                _bidirectional_entries(block), _DIRECTIONS, strict=True
            )
        )
        match_lengths = pa.array(map(max, forward, reversed(backward)), pa.int32())
        return block.select(["rank", "first", "n_rows"]).append_column(
            "n_shared", match_lengths
        )

    schema = entries.select(
        "rank", "first", "n_rows", col("lcp").alias("n_shared")
    ).schema
    matches = scratch.save(
        blocks.cogroup(incoming.groupBy("block")).applyInArrow(
            find_block_matches, schema
        )
    )
    matched = salted_join(suffix_array.suffixes, matches, ["rank"], ["doc_key", "line"])
    return matched.withColumn(
        "n_shared", when(position == col("first"), col("n_shared"))
    )


def _scan_incoming_intervals(
    boundaries: DataFrame, last_block: int, group_size: int, scratch: ScratchTables
) -> DataFrame:
    """Compute the intervals open on entry to each block from the per-block boundary intervals.

    This is a hierarchical prefix scan. Each group of blocks is treated as one larger block and
    scanned recursively, so no task processes more than ``group_size`` blocks.
    """
    groups = boundaries.withColumn("group", _int_div("block", group_size)).groupBy(
        "group"
    )
    if last_block < group_size:
        return scratch.save(
            groups.applyInArrow(
                lambda group: _propagate_intervals(group, group[:0]), _BOUNDARY_SCHEMA
            )
        )
    merged = scratch.save(groups.applyInArrow(_merge_group_intervals, _BOUNDARY_SCHEMA))
    incoming = _scan_incoming_intervals(
        merged, last_block // group_size, group_size, scratch
    )
    return scratch.save(
        groups.cogroup(incoming.groupBy("block")).applyInArrow(
            _propagate_intervals, _BOUNDARY_SCHEMA
        )
    )


def _int_div(col_name: str, divisor: int) -> Column:
    return call_function("div", col(col_name), lit(divisor))


def _assign_ranks(
    df: DataFrame, sort_cols: list[str], scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Rank distinct rows by ``sort_cols`` in a ``name`` column; return them and the row count.

    Sorted integers compress so well that file size is a poor estimate of in-memory size, so a
    merge join hint prevents these tables from being auto-broadcast.
    """
    partitioned = scratch.save(
        range_partition(df, sort_cols).withColumn("name", row_index_in_partition())
    )
    with_offsets, totals = with_partition_offsets(partitioned, offset=count("*"))
    ranked = with_offsets.withColumn("name", col("offset") + col("name"))
    return ranked.drop("part", "offset").hint("merge"), totals["offset"]


def _join_ranks(df: DataFrame, ranks: DataFrame, join_keys: list[str]) -> DataFrame:
    return salted_join(df, ranks, join_keys, ["doc_key", "line"], may_broadcast=False)


def _descend(side: str, same_head: Column) -> Column:
    child_rank = when(same_head, col(f"{side}_rest")).otherwise(col(f"{side}_head"))
    # Give each exhausted suffix a unique, unused rank so they do not all share one join key.
    return when(child_rank >= 0, child_rank).otherwise(-col("rank")).alias(side)


def _sweep_lcp_intervals(
    entries: Iterable[Entry], opened: Iterable[Entry] = ()
) -> tuple[list[int], list[Entry]]:
    """Return each entry's longest match length and the intervals left open by the sweep.

    Only already swept entries at earlier corpus positions count as matches. The open intervals
    summarize the entries: sweeping either one has the same effect on subsequent entries.
    """
    match_lengths, stack = [], list(opened)
    for position, depth in entries:
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        match_lengths.append(depth if stack else 0)
        while len(stack) > 1 and stack[-1][1] >= depth:
            stack.pop()
        stack.append((position, depth))
    return match_lengths, stack


def _bidirectional_entries(block: pa.Table) -> tuple[list[Entry], list[Entry]]:
    positions = list(
        zip(*(field.to_pylist() for field in block["first"].flatten()), strict=True)
    )
    forward = list(zip(positions, block["lcp"].to_pylist(), strict=True))
    backward = list(zip(positions, block["next_lcp"].to_pylist(), strict=True))
    return forward, backward[::-1]


def _compute_boundary_intervals(block: pa.Table) -> pa.Table:
    intervals_type = pa.list_(
        pa.struct({"place": block["first"].type, "depth": pa.int32()})
    )
    forward, backward = (
        pa.array([_sweep_lcp_intervals(entries)[1]], intervals_type)
        for entries in _bidirectional_entries(block.sort_by("rank"))
    )
    return pa.table(
        {"block": block["block"][:1], "forward": forward, "backward": backward}
    )


def _intervals_in_sweep_order(
    boundaries: pa.Table, direction: str
) -> list[list[Entry]]:
    """Return each block's intervals, with blocks ordered by the sweep direction."""
    blocks = boundaries.sort_by("block")[direction].to_pylist()[
        :: _DIRECTIONS[direction]
    ]
    return [
        [(tuple(interval["place"].values()), interval["depth"]) for interval in block]
        for block in blocks
    ]


def _accumulate_open_intervals(
    group: pa.Table, direction: str, opened: Iterable[Entry] = ()
) -> list[list]:
    """Return the open intervals before each block in a group and after the last block."""
    states = [list(opened)]
    for intervals in _intervals_in_sweep_order(group, direction):
        states.append(_sweep_lcp_intervals(intervals, states[-1])[1])
    return states


def _merge_group_intervals(group: pa.Table) -> pa.Table:
    outgoing = {
        direction: pa.array(
            _accumulate_open_intervals(group, direction)[-1:], group[direction].type
        )
        for direction in _DIRECTIONS
    }
    return pa.table({"block": group["group"][:1], **outgoing})


def _propagate_intervals(group: pa.Table, opened: pa.Table) -> pa.Table:
    """Return each block's incoming intervals, given the group's in ``opened`` (at most one row)."""
    columns = {"block": group["block"].sort()}
    for direction, step in _DIRECTIONS.items():
        incoming = _accumulate_open_intervals(
            group, direction, *_intervals_in_sweep_order(opened, direction)
        )[:-1]
        columns[direction] = pa.array(incoming[::step], group[direction].type)
    return pa.table(columns)

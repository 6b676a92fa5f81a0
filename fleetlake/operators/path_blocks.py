"""Pairwise path similarity, blocked by map tile and computed in blocks of bounded size.

The number of pairs is quadratic in the trips on a street, so only the paths are shuffled. Each task
compares a block of paths with a block of models and emits only the caller's summary of the pairs.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.operators.grid_graph import (
    NEIGHBOUR_OFFSETS,
    neighbourhood,
    tile_origin_cell,
)

# Pickle the per-block functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_BITS = 5
_MATRIX_BYTES = 64 * 1024**2

# Takes a block of paths, a block of models and their similarity matrix, with one row per path.
BlockSummariser = Callable[[pa.Table, pa.Table, np.ndarray], pa.Table]


def compare_blocks(
    paths: DataFrame,
    models: DataFrame,
    min_similarity: float,
    block_size: int,
    summarise: BlockSummariser,
    output_schema: str,
) -> DataFrame:
    """Apply ``summarise`` to each block, returning rows with the DDL schema ``output_schema``.

    Both inputs have a ``trip`` and its distinct ``cells``. Similarity is the fraction of one side's
    cells in or adjacent to the other's, taking the minimum of both directions. Each pair that
    reaches ``min_similarity`` is scored in exactly one block, and all other entries are zero.
    ``block_size`` only affects task size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def compare(path_block: pa.Table, model_block: pa.Table) -> pa.Table:
        # Input timestamps carry the session time zone, but output timestamps must be tagged UTC.
        return summarise(
            path_block,
            model_block,
            _compute_path_shares(path_block, model_block, min_similarity),
        ).cast(arrow_schema)

    path_tiles = _explode_prefix_tiles(paths, min_similarity)
    model_tiles = _explode_model_tiles(models)
    tile_entries = path_tiles.select("tile", lit(True).alias("probe")).union(
        model_tiles.select("tile", lit(False))
    )
    # Only tiles that need more than one block have a row here.
    oversized_tiles = broadcast(
        tile_entries.groupBy("tile")
        .agg(
            ceil(count_if("probe") / block_size).alias("rows"),
            ceil(count_if(~col("probe")) / block_size).alias("columns"),
        )
        .where(greatest("rows", "columns") > 1)
    )

    def assign_blocks(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            greatest(f"{axis}s", lit(1)) for axis in (hash_axis, replicate_axis)
        )
        assigned = (
            df.join(oversized_tiles, "tile", "left")
            .withColumn(hash_axis, pmod(xxhash64("trip"), num_buckets))
            .withColumn(replicate_axis, explode(sequence(lit(0), num_replicas - 1)))
            .drop("rows", "columns")
        )
        # Re-alias the columns to avoid ambiguity, as both cogroup sides may come from one table.
        return assigned.toDF(*assigned.columns)

    block_keys = ["tile", "row", "column"]
    path_blocks = assign_blocks(path_tiles, "row", "column")
    model_blocks = assign_blocks(model_tiles, "column", "row")
    return (
        path_blocks.groupBy(block_keys)
        .cogroup(model_blocks.groupBy(block_keys))
        .applyInArrow(compare, output_schema)
    )


def sizes(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def count_overlaps(
    lists: pa.ChunkedArray, other_lists: pa.ChunkedArray, offsets: Sequence[int] = (0,)
) -> np.ndarray:
    """Return a matrix counting the items of each list that match each of ``other_lists``.

    An item matches if it equals an item of the other list plus one of ``offsets``.
    """
    counts = np.zeros((len(lists), len(other_lists)), np.int32)
    items, inverse_indices = np.unique(
        pc.list_flatten(lists).to_numpy(), return_inverse=True
    )
    if not len(items):
        return counts
    indices_per_list = np.split(inverse_indices, np.cumsum(sizes(lists))[:-1])
    batch_size = max(_MATRIX_BYTES // len(items), 1)
    for start in range(0, len(other_lists), batch_size):
        adjacency = _build_adjacency_matrix(
            items, other_lists.slice(start, batch_size), offsets
        )
        for row, indices in zip(
            counts[:, start : start + batch_size], indices_per_list, strict=True
        ):
            row[:] = adjacency[indices].sum(
                axis=0, dtype=np.min_scalar_type(len(indices))
            )
    return counts


def _build_adjacency_matrix(
    items: np.ndarray, lists: pa.ChunkedArray, offsets: Sequence[int]
) -> np.ndarray:
    """Build a binary matrix with a row for each of the sorted ``items`` and a column per list.

    An entry is 1 if the item equals a value in the list plus one of ``offsets``.
    """
    values, inverse_indices = np.unique(
        pc.list_flatten(lists).to_numpy(), return_inverse=True
    )
    list_indices = np.repeat(np.arange(len(lists)), sizes(lists))
    adjacency = np.zeros((len(items) + 1, len(lists)), np.uint8)
    for offset in offsets:
        row_indices = np.searchsorted(items, values + offset)
        row_indices[items.take(row_indices, mode="clip") != values + offset] = len(
            items
        )
        adjacency[row_indices[inverse_indices], list_indices] = 1
    return adjacency[:-1]


def _compute_path_shares(
    paths: pa.Table, models: pa.Table, min_similarity: float
) -> np.ndarray:
    def compute_overlap_ratios(left: pa.Table, right: pa.Table) -> np.ndarray:
        counts = count_overlaps(left["cells"], right["cells"], NEIGHBOUR_OFFSETS)
        return counts / sizes(left["cells"])[:, None]

    if not (len(paths) and len(models)):
        return np.zeros((len(paths), len(models)))
    similarities = np.minimum(
        compute_overlap_ratios(paths, models), compute_overlap_ratios(models, paths).T
    )
    is_duplicate_pair = count_overlaps(paths["earlier_tiles"], models["tiles"]) > 0
    similarities[is_duplicate_pair | (similarities < min_similarity)] = 0
    return similarities


def _cells_to_tiles(cells: Column | str) -> Column:
    return transform(cells, lambda cell: tile_origin_cell(cell, _TILE_BITS))


def _explode_model_tiles(models: DataFrame) -> DataFrame:
    """Explode each model into one row per ``tile`` containing its cells or their neighbours.

    Every row also carries the model's full list of ``tiles``.
    """
    tiles = array_distinct(_cells_to_tiles(flatten(transform("cells", neighbourhood))))
    return models.withColumn("tiles", tiles).withColumn("tile", explode_outer("tiles"))


def _explode_prefix_tiles(paths: DataFrame, min_similarity: float) -> DataFrame:
    """Explode each path into one row per tile that passes prefix filtering.

    Tiles are taken by descending cell count until the remaining fraction of the path's cells is
    below ``min_similarity``. Any model that reaches the threshold must touch one of these tiles.
    """

    def count_tile_cells(tile: Column) -> Column:
        cell_count = size(F.filter("cell_tiles", lambda cell_tile: cell_tile == tile))
        return struct(cell_count.alias("held"), tile.alias("tile"))

    ranked_tiles = sort_array(
        transform(array_distinct("cell_tiles"), count_tile_cells), asc=False
    )
    earlier_tiles = F.slice("ranked", 1, col("place"))
    earlier_cell_count = aggregate(
        earlier_tiles, lit(0), lambda acc, x: acc + x["held"]
    )
    return (
        paths.withColumn("cell_tiles", _cells_to_tiles("cells"))
        .withColumn("ranked", ranked_tiles)
        .select(
            *paths.columns, "ranked", posexplode_outer("ranked").alias("place", "main")
        )
        .where((size("cells") - earlier_cell_count) / size("cells") >= min_similarity)
        .select(
            *paths.columns, "main.tile", earlier_tiles["tile"].alias("earlier_tiles")
        )
    )

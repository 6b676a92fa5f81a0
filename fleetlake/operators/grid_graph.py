"""Connected components and shortest paths in graphs whose edges join adjacent grid cells.

Traversing one edge per Spark job would take as many jobs as the longest path has cells. A square
tile of the grid holds a bounded number of cells and edges regardless of the data, so each task
processes whole tiles locally, and further jobs are needed only for edges that cross tile borders.
"""

import heapq
import math
import sys
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, shiftright, when

from fleetlake.storage.scratch import drop_materialized, materialize

# Pickle the per-tile functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell ID packs both coordinates, offset to be positive, and sorts like (cell_y, cell_x).
_COORDINATE_BITS = 24
_ROW_STRIDE = 1 << _COORDINATE_BITS
_ORIGIN = _ROW_STRIDE // 3

# Cell ID offsets for a cell itself and its eight neighbours.
NEIGHBOUR_OFFSETS = tuple(
    dy * _ROW_STRIDE + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)
)

# Side lengths of the nested tiles as powers of two, from 256 cells up to the whole grid.
TILE_BITS = (8, 12, 16, 20, _COORDINATE_BITS)

_PASSES_PER_UNION = 16


def encode_cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Pack grid coordinates into a single bigint cell ID."""
    return (cell_y.cast("bigint") + _ORIGIN) * _ROW_STRIDE + cell_x + _ORIGIN


def decode_cell_id(
    cell: str, y_name: str = "cell_y", x_name: str = "cell_x"
) -> list[Column]:
    """Unpack a cell ID into its y and x columns. The inverse of ``encode_cell_id``."""
    return [
        (shiftright(cell, _COORDINATE_BITS) - _ORIGIN).cast("int").alias(y_name),
        (col(cell) % _ROW_STRIDE - _ORIGIN).cast("int").alias(x_name),
    ]


def neighbourhood(cell: Column) -> Column:
    """Return an array with the IDs of the cell and its eight neighbours."""
    return array(*(cell + offset for offset in NEIGHBOUR_OFFSETS))


def tile_origin_cell(cell: Column, bits: int) -> Column:
    """Return the origin cell of the tile, ``2 ** bits`` cells wide, that contains ``cell``."""
    return cell.bitwiseAND(~(((1 << bits) - 1) * (_ROW_STRIDE + 1)))


def _tile_id(cell: str, bits: int) -> Column:
    offset_mask = (1 << bits) - 1
    return col(cell).bitwiseAND(~(offset_mask * _ROW_STRIDE + offset_mask))


def find_connected_components(
    cells: DataFrame, tile_bits: tuple[int, ...] = TILE_BITS
) -> DataFrame:
    """Label distinct ``cell`` IDs with ``area``, the minimum ID in their connected component.

    Components are merged within the smallest tiles, then within tiles 16 times as wide, and so on.
    A larger tile only processes the few links that cross the borders of its subtiles.
    """
    cells = materialize(cells)
    shared_tile_bits = coalesce(
        *(
            when(_tile_id("cell", bits) == _tile_id("other", bits), bits)
            for bits in tile_bits
        )
    )
    links = materialize(
        cells.select("cell", explode(neighbourhood(col("cell"))).alias("other"))
        .where(col("other") > col("cell"))
        .join(cells.select(col("cell").alias("other")), "other", "left_semi")
        .withColumn("bits", shared_tile_bits)
    )
    labelled = cells.withColumn("area", col("cell"))
    links = links.withColumns({"area": col("cell"), "other_area": col("other")})
    for bits in sorted(row.bits for row in links.select("bits").distinct().collect()):
        label_mapping = materialize(
            links.where(col("bits") == bits)
            .select(_tile_id("cell", bits).alias("tile"), "area", "other_area")
            .groupBy("tile")
            .applyInPandas(_merge_components, "old bigint, new bigint")
        )
        labelled = _relabel_components(labelled, "area", label_mapping)
        links = links.where(col("bits") > bits)
        links = _relabel_components(
            _relabel_components(links, "area", label_mapping),
            "other_area",
            label_mapping,
        )
    return labelled


def _relabel_components(
    df: DataFrame, column: str, label_mapping: DataFrame
) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def _merge_components(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's links, mapping non-root labels to their component's minimum."""
    parent = {}

    def find_root(label: int) -> int:
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    for pair in zip(links["area"].tolist(), links["other_area"].tolist(), strict=True):
        min_root, max_root = sorted(map(find_root, pair))
        if min_root != max_root:
            parent[max_root] = min_root
    return pd.DataFrame(
        {"old": list(parent), "new": [find_root(label) for label in parent]}
    )


def shortest_paths(
    edges: DataFrame, sources: DataFrame, tile_bits: int = TILE_BITS[0]
) -> DataFrame:
    """Return the minimum ``distance`` from any source ``cell`` to every reachable ``cell``.

    Each edge leads from ``cell`` to an adjacent ``target`` and has a non-negative ``weight``.
    Each pass runs Dijkstra's algorithm in the tiles that received a shorter candidate distance,
    until no distance improves. A pass shuffles only those tiles and writes only the improved
    distances. The per-pass results are merged periodically to keep the query plan small.
    """
    tile = _tile_id("cell", tile_bits).alias("tile")
    edges = materialize(edges.select("cell", "target", "weight"))
    candidates = materialize(
        sources.select(
            "cell", lit(0).cast("bigint").alias("distance"), lit(True).alias("open")
        )
    )
    previous_passes: list[DataFrame] = []
    while not candidates.where("open").isEmpty():
        closed = (df.withColumn("open", lit(False)) for df in previous_passes)
        known = reduce(DataFrame.unionByName, closed, candidates)
        active_tiles = candidates.where("open").select(tile).distinct()
        tile_edges, tile_cells = (
            df.withColumn("tile", tile)
            .join(active_tiles, "tile", "left_semi")
            .groupBy("tile")
            for df in (edges, known)
        )
        updates = tile_edges.cogroup(tile_cells).applyInPandas(
            _relax_tile_edges, candidates.schema
        )
        previous_passes, candidates = [*previous_passes, candidates], materialize(
            updates
        )
        if len(previous_passes) >= _PASSES_PER_UNION:
            merged = materialize(_min_distance_per_cell(previous_passes))
            drop_materialized(*previous_passes)
            previous_passes = [merged]
    drop_materialized(edges)
    return _min_distance_per_cell([*previous_passes, candidates])


def _min_distance_per_cell(dfs: list[DataFrame]) -> DataFrame:
    distances = reduce(
        DataFrame.unionByName, (df.select("cell", "distance") for df in dfs)
    )
    return distances.groupBy("cell").agg(F.min("distance").alias("distance"))


def _relax_tile_edges(edges: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm in one tile, from open cells that improve on their known distance.

    A cell with no outgoing edges in this tile stays open for the next pass.
    """
    adjacency = defaultdict(list)
    for cell, target, weight in edges[["cell", "target", "weight"]].to_numpy().tolist():
        adjacency[cell].append((target, weight))
    known = known.sort_values(["distance", "open"]).drop_duplicates("cell")
    distances = dict(known[["cell", "distance"]].to_numpy().tolist())
    queue = sorted(
        (distances[cell], cell) for cell in known.loc[known["open"], "cell"].tolist()
    )
    improved = {}
    while queue:
        distance, cell = heapq.heappop(queue)
        if distance > distances[cell]:
            continue
        for target, weight in adjacency.get(cell, ()):
            if distance + weight < distances.get(target, math.inf):
                distances[target] = improved[target] = distance + weight
                heapq.heappush(queue, (distance + weight, target))
    rows = [
        (cell, distance, cell not in adjacency) for cell, distance in improved.items()
    ]
    return pd.DataFrame(rows, columns=["cell", "distance", "open"])

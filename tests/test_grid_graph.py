"""Compare the tiled graph algorithms with reference implementations on the whole graph."""

import math
import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from fleetlake.operators.grid_graph import (
    TILE_BITS,
    decode_cell_id,
    encode_cell_id,
    find_connected_components,
    shortest_paths,
)
from tests.rows import values


def get_adjacent_cells(cell):
    return {
        (cell[0] + dy, cell[1] + dx) for dy, dx in product((-1, 0, 1), repeat=2)
    } - {cell}


def cell_number_column(y, x, name):
    return encode_cell_id(col(y), col(x)).alias(name)


@pytest.mark.parametrize("tile_bits", [TILE_BITS, (1, 3, 5, 24)])
def test_connected_components_match_flood_fill(spark, tile_bits):
    rng = random.Random(8)
    cells = {cell for cell in product(range(-20, 20), repeat=2) if rng.random() < 0.38}
    cells |= {(100 + step, 5000 - step) for step in range(9000)}
    cells |= {(-90_000, -180_000), (90_000, 180_000), (90_000, -180_000)}

    expected = {}
    for root in sorted(cells):
        frontier = {root} - expected.keys()
        while frontier:
            expected.update(dict.fromkeys(frontier, root))
            reached = {
                neighbour for cell in frontier for neighbour in get_adjacent_cells(cell)
            } & cells
            frontier = {cell for cell in reached if cell not in expected}

    cells_df = spark.createDataFrame(sorted(cells), "y int, x int").select(
        cell_number_column("y", "x", "cell")
    )
    components_df = find_connected_components(cells_df, tile_bits)
    actual = values(
        components_df.select(*decode_cell_id("cell"), *decode_cell_id("area", "y", "x"))
    )
    assert actual == sorted(cell + component for cell, component in expected.items())


@pytest.mark.parametrize("tile_bits", [2, 8])
def test_shortest_paths_match_bellman_ford(spark, tile_bits):
    rng = random.Random(9)
    edges = [
        (cell, target, rng.choice((0, 1, 2, 50, 1000)))
        for cell in product(range(-6, 6), repeat=2)
        for target in sorted(get_adjacent_cells(cell))
        if rng.random() < 0.35
    ]
    sources = [(-5, -5), (4, 2), (500, 500)]

    expected = dict.fromkeys(sources, 0)
    for _ in edges:
        for cell, target, weight in edges:
            if expected.get(cell, math.inf) + weight < expected.get(target, math.inf):
                expected[target] = expected[cell] + weight

    edge_rows = [(*cell, *target, weight) for cell, target, weight in edges]
    distances_df = shortest_paths(
        spark.createDataFrame(
            edge_rows, "y int, x int, ty int, tx int, weight bigint"
        ).select(
            cell_number_column("y", "x", "cell"),
            cell_number_column("ty", "tx", "target"),
            "weight",
        ),
        spark.createDataFrame(sources, "y int, x int").select(
            cell_number_column("y", "x", "cell")
        ),
        tile_bits,
    )
    actual = values(distances_df.select(*decode_cell_id("cell"), "distance"))
    assert len(actual) > 100
    assert actual == sorted((*cell, distance) for cell, distance in expected.items())


def test_cheaper_detour_updates_distances_from_earlier_iterations(spark):
    length = 22
    detour = [(0, x) for x in range(length)] + [(1, x) for x in reversed(range(length))]
    edges = [(*cell, *target, 1) for cell, target in pairwise(detour)]
    edges += [(0, 0, 1, 0, 1000), (1, 0, 2, 0, 5)]
    distances_df = shortest_paths(
        spark.createDataFrame(
            edges, "y int, x int, ty int, tx int, weight bigint"
        ).select(
            cell_number_column("y", "x", "cell"),
            cell_number_column("ty", "tx", "target"),
            "weight",
        ),
        spark.createDataFrame([(0, 0)], "y int, x int").select(
            cell_number_column("y", "x", "cell")
        ),
        tile_bits=1,
    )
    expected = [(*cell, steps) for steps, cell in enumerate(detour)] + [
        (2, 0, len(detour) + 4)
    ]
    assert values(distances_df.select(*decode_cell_id("cell"), "distance")) == sorted(
        expected
    )

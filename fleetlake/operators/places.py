"""Locations derived from fleet movements: shared stop sites and travel times from hubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    min_by,
    negative,
    struct,
    when,
)

from fleetlake.functions.geo import grid_cell_columns, is_valid_position
from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import micros_between, is_within_duration
from fleetlake.operators.grid_graph import (
    decode_cell_id,
    encode_cell_id,
    find_connected_components,
    neighbourhood,
    shortest_paths,
)
from fleetlake.operators.joins import skew_safe_lookup_join
from fleetlake.operators.quality import REPORTING_GAP
from fleetlake.operators.quantiles import exact_percentiles
from fleetlake.operators.runs import find_runs
from fleetlake.operators.trips import TRAFFIC_CELLS_PER_DEGREE, position_points
from fleetlake.storage.scratch import materialize

STOP_CELLS_PER_DEGREE = 1000
HUB_BLOCK_CELLS = 100


def find_stop_sites(readings: DataFrame, min_vehicles: int) -> DataFrame:
    """Find the cells where at least ``min_vehicles`` stopped, and label each with its site.

    A site is a connected component of these cells, identified by its minimum cell.
    """
    cells = (
        readings.filter((col("speed_kph") == 0) & is_valid_position())
        .groupBy(
            encode_cell_id(*grid_cell_columns(STOP_CELLS_PER_DEGREE)).alias("cell")
        )
        .agg(count_distinct("vehicle_id").alias("vehicles"))
        .filter(col("vehicles") >= min_vehicles)
    )
    labelled = find_connected_components(cells)
    site_sizes = labelled.groupBy("area").agg(count("*").alias("site_cells"))
    return skew_safe_lookup_join(labelled, site_sizes, ["area"]).select(
        *decode_cell_id("cell"),
        "vehicles",
        *decode_cell_id("area", "site_y", "site_x"),
        "site_cells",
    )


def hub_travel_times(readings: DataFrame) -> DataFrame:
    """Compute the shortest travel time from any hub to each reachable cell.

    Edges are observed transitions between adjacent cells, weighted by median travel time. Each
    block of the grid has one hub: the cell visited by the most distinct vehicles.
    """
    visits = materialize(_cell_visits(readings))
    transitions = visits.filter(col("target").isNotNull())
    edges = exact_percentiles(transitions, ["cell", "target"], "micros", {"weight": 50})

    block_keys = [
        floor_div(coordinate, HUB_BLOCK_CELLS) for coordinate in decode_cell_id("cell")
    ]
    hubs = (
        visits.groupBy("cell")
        .agg(count_distinct("vehicle_id").alias("vehicles"))
        .groupBy(block_keys)
        .agg(min_by("cell", struct(negative("vehicles"), "cell")).alias("cell"))
    )
    return shortest_paths(edges, hubs).select(
        *decode_cell_id("cell"), col("distance").alias("travel_micros")
    )


def _cell_visits(readings: DataFrame) -> DataFrame:
    """Return continuous ``cell`` visits, with any adjacent ``target`` entered ``micros`` later."""

    def is_same_visit(point: Column, next_point: Column) -> Column:
        same_cell = point["cell"] == next_point["cell"]
        return same_cell & is_within_duration(
            REPORTING_GAP, point["time"], next_point["time"]
        )

    cell = encode_cell_id(*grid_cell_columns(TRAFFIC_CELLS_PER_DEGREE)).alias("cell")
    points = position_points(readings).select("vehicle_id", "time", cell)
    current_cell = col("last.cell")
    next_cell = col("next.cell")
    is_continuous = is_within_duration(REPORTING_GAP, "last.time", "next.time")
    return find_runs(points, is_same_visit).select(
        "vehicle_id",
        current_cell.alias("cell"),
        when(
            is_continuous & array_contains(neighbourhood(current_cell), next_cell),
            next_cell,
        ).alias("target"),
        micros_between("first.time", "next.time").alias("micros"),
    )

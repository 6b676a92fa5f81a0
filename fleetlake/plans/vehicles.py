"""Vehicle analytics jobs: incidents, trips, usage, locations and routes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.sensors import FUEL_JUMP_PCT, OVERHEAT_CELSIUS
from fleetlake.operators import incidents, places, trips
from fleetlake.operators.encounters import CLOSE_METRES, find_encounters
from fleetlake.operators.routes import RouteRules, match_routes
from fleetlake.operators.simplify import simplify_tracks
from fleetlake.sources.exports import read_table, read_telemetry


def overheat_episodes(
    spark: SparkSession, data_dir: str, *, above: float = OVERHEAT_CELSIUS
) -> DataFrame:
    """Group consecutive high engine temperatures into incidents with a start, end and peak."""
    return incidents.find_overheat_episodes(read_telemetry(spark, data_dir), above)


def fuel_level_jumps(
    spark: SparkSession, data_dir: str, *, at_least: float = FUEL_JUMP_PCT
) -> DataFrame:
    """Detect refuelling and sudden fuel losses, such as theft or leaks."""
    return incidents.find_fuel_jumps(read_telemetry(spark, data_dir), at_least)


def trip_summary(
    spark: SparkSession, data_dir: str, *, gap: timedelta = trips.TRIP_GAP
) -> DataFrame:
    """Return each vehicle's trips with their start, end and distance driven."""
    return trips.trips(read_telemetry(spark, data_dir), gap)


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and moving, idling and speeding time per vehicle and day."""
    return trips.daily_usage(read_telemetry(spark, data_dir))


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume and average speed by grid cell and hour of day."""
    return trips.aggregate_traffic(read_telemetry(spark, data_dir))


def track_simplification(
    spark: SparkSession, data_dir: str, *, tolerance_metres: float = 25.0
) -> DataFrame:
    """Simplify GPS tracks for maps and long-term storage."""
    return simplify_tracks(read_telemetry(spark, data_dir), tolerance_metres)


def stop_sites(
    spark: SparkSession, data_dir: str, *, min_vehicles: int = 3
) -> DataFrame:
    """Find depots and other shared stop sites as connected components of adjacent grid cells."""
    return places.find_stop_sites(read_telemetry(spark, data_dir), min_vehicles)


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel time from the nearest hub to each reachable grid cell."""
    return places.hub_travel_times(read_telemetry(spark, data_dir))


def recurring_routes(
    spark: SparkSession, data_dir: str, *, rules: RouteRules | None = None
) -> DataFrame:
    """Group trips into recurring routes and flag route deviations."""
    return match_routes(read_telemetry(spark, data_dir), rules or RouteRules())


def delivery_tours(
    spark: SparkSession, data_dir: str, *, rules: RouteRules | None = None
) -> DataFrame:
    """Group delivery van trips into recurring tours and flag route deviations."""
    return match_routes(
        read_table(spark, data_dir, "route_positions"), rules or RouteRules()
    )


def vehicle_encounters(
    spark: SparkSession, data_dir: str, *, metres: float = CLOSE_METRES
) -> DataFrame:
    """Find when two vehicles were in close proximity, to trace convoys, handovers and witnesses."""
    return find_encounters(read_telemetry(spark, data_dir), metres)

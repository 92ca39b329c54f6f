"""Exact nearest-neighbour search over stations, with no distance limit and no cross join.

The search traverses a hierarchical grid over the stations. At each level it prunes the cells that cannot contain
a location's nearest station, and it switches to brute force once a cell has only a few stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.geo import (
    OCTANT_EDGE,
    bounding_box,
    min_box_distance,
    chord_distance,
    distance_km,
    grid_cell,
    octants,
    point_box,
    to_unit_sphere,
)
from rainledger.operators.rows import dedupe_first, drop_incomplete, union_by_name
from rainledger.sources.storage import checkpoint_to_shared_storage

_GRID_REFINEMENT_FACTOR = 4
_INITIAL_CELL_SIZE = 0.25
_BRUTE_FORCE_MAX_STATIONS = 64
# Unit-sphere tolerance, about six micrometres on Earth. Smaller differences are rounding error.
_EPSILON = 1e-12
_KM_DECIMALS = 9


def get_training_stations(enriched: DataFrame) -> DataFrame:
    """Return the stations used for training, with the attributes from each station's first complete row."""
    station_groups = drop_incomplete(enriched).groupBy(
        "station_name", "latitude", "longitude", "state", "district"
    )
    return dedupe_first(
        station_groups.agg(F.min("row_no").alias("row_no")), ["station_name"]
    ).drop("row_no")


def find_nearest_station(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the name, state, district and distance of each location's nearest station, or nulls if there is none.

    Ties are broken by ascending station name.
    """
    position = to_unit_sphere("latitude", "longitude")
    station_points = stations.select(
        position.alias("point"),
        F.col("station_name").alias("nearest_name"),
        F.col("state").alias("nearest_state"),
        F.col("district").alias("nearest_district"),
    )
    unique_points = checkpoint_to_shared_storage(
        dedupe_first(station_points, ["point"], ["nearest_name"])
    )
    query_points = locations.dropna(subset=["latitude", "longitude"]).select(
        "station_name", position.alias("place")
    )
    candidates = (
        _find_candidate_pairs(query_points, unique_points)
        .withColumn("distance_km", distance_km(F.col("place"), F.col("point")))
        .withColumn("rounded_km", F.rint(F.col("distance_km") * 10**_KM_DECIMALS))
        .drop("place", "point", "cell")
    )
    nearest = dedupe_first(
        candidates, ["station_name"], ["rounded_km", "nearest_name"]
    ).drop("rounded_km")
    return locations.select("station_name").join(nearest, "station_name", "left")


def _find_candidate_pairs(
    query_points: DataFrame, station_points: DataFrame
) -> DataFrame:
    """Return candidate (query point, station) pairs that include all nearest stations of every query point."""
    query_point = F.col("place")
    station_point = F.col("point")
    distance_upper_bound = F.min(chord_distance(query_point, F.col("member"))).over(
        Window.partitionBy("station_name")
    )
    cell_size = _INITIAL_CELL_SIZE
    parent_cell = grid_cell(station_point, OCTANT_EDGE)
    frontier = query_points.withColumn("parent", F.explode(octants()))
    candidate_pairs = []
    while True:
        indexed_points = station_points.withColumn(
            "cell", grid_cell(station_point, cell_size)
        )
        cells = indexed_points.groupBy(parent_cell.alias("parent"), "cell").agg(
            bounding_box(station_point).alias("box"),
            F.min(station_point).alias("member"),
            (
                (F.count("*") <= _BRUTE_FORCE_MAX_STATIONS)
                | F.lit(cell_size < _EPSILON)
            ).alias("is_leaf"),
        )
        candidate_cells = checkpoint_to_shared_storage(
            frontier.join(cells, "parent")
            .withColumn("known_within", distance_upper_bound)
            .filter(
                min_box_distance(point_box(query_point), F.col("box"))
                <= F.col("known_within") + _EPSILON
            )
            .select("station_name", "place", "cell", "is_leaf")
        )
        candidate_pairs.append(
            candidate_cells.filter("is_leaf")
            .drop("is_leaf")
            .join(indexed_points, "cell")
        )
        frontier = candidate_cells.filter(~F.col("is_leaf")).select(
            "station_name", "place", F.col("cell").alias("parent")
        )
        if frontier.isEmpty():
            return union_by_name(candidate_pairs)
        cell_size, parent_cell = cell_size / _GRID_REFINEMENT_FACTOR, grid_cell(
            station_point, cell_size
        )

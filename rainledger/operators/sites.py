"""Cluster co-located stations, such as spelling variants and neighbouring gauges, into sites.

Stations are bucketed into a 3D grid whose cells are small enough that any two stations in a cell are connected.
Each cell (the `cube` column) is then a single graph node, however dense it is, with a bounded number of neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.geo import (
    AXES,
    bounding_box,
    min_box_distance,
    chord_distance,
    km_to_chord,
    grid_cell,
    is_valid_coordinate,
    to_unit_sphere,
)
from rainledger.operators.components import connected_components
from rainledger.operators.rows import join_skewed_lookup, union_by_name
from rainledger.sources.storage import checkpoint_to_shared_storage

SITE_RADIUS_KM = 0.5

# Edge length, in cells, of the blocks used as the join key for finding neighbouring cells.
_CELLS_PER_BLOCK_EDGE = 4
_CELL_PAIR_COLUMNS = ["cube", "other_cube"]


def find_colocated_stations(
    catalog: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Assign each station to a site: a connected component in which stations within `radius_km` are linked.

    A site is named after its lexicographically first station. Stations without valid coordinates are excluded.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    max_distance = km_to_chord(radius_km)
    cell_size = max_distance / math.sqrt(3)
    stations = checkpoint_to_shared_storage(
        catalog.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .select("station_name", to_unit_sphere("latitude", "longitude").alias("point"))
        .withColumn("cube", grid_cell(F.col("point"), cell_size))
    )
    roots = connected_components(
        _find_connected_cells(stations, cell_size, max_distance)
    ).toDF("cube", "root")
    members = join_skewed_lookup(stations, roots, ["cube"], "left").select(
        "station_name", F.coalesce("root", "cube").alias("site")
    )
    sites = members.groupBy("site").agg(
        F.min("station_name").alias("site_name"), F.count("*").alias("site_size")
    )
    return join_skewed_lookup(members, sites, ["site"]).drop("site")


def _find_connected_cells(
    stations: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Return the cell pairs that have a station in one cell within `max_distance` of a station in the other.

    Subcells are compared by bounding box and by one representative station each. Boxes that are too far apart are
    pruned, and representatives within range confirm the cell pair. Unresolved pairs are subdivided, down to single
    points if necessary, which avoids comparing every pair of stations in dense cells.
    """
    is_within_range = (
        chord_distance(F.col("point"), F.col("other_point")) <= max_distance
    )
    pairs = _join_neighbouring_cells(
        _parts(stations, cell_size), cell_size * _CELLS_PER_BLOCK_EDGE, max_distance
    )
    edges = []
    while True:
        pairs = checkpoint_to_shared_storage(
            pairs.filter(
                min_box_distance(F.col("box"), F.col("other_box")) <= max_distance
            )
        )
        edges.append(pairs.filter(is_within_range).select(*_CELL_PAIR_COLUMNS))
        unresolved = pairs.filter(~is_within_range)
        if unresolved.isEmpty():
            return union_by_name(edges)
        cell_size /= 2
        subcells = _parts(stations, cell_size)
        pairs = (
            unresolved.join(edges[-1], _CELL_PAIR_COLUMNS, "left_anti")
            .select(
                F.col("part").alias("parent"), F.col("other_part").alias("other_parent")
            )
            .join(subcells, "parent")
            .join(_add_other_prefix(subcells), "other_parent")
        )


def _parts(stations: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty grid cell with its top-level cell, parent cell, bounding box and representative point."""
    point = F.col("point")
    cells = stations.groupBy(
        "cube",
        grid_cell(point, cell_size * 2).alias("parent"),
        grid_cell(point, cell_size).alias("part"),
    )
    return cells.agg(bounding_box(point).alias("box"), F.min(point).alias("point"))


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _join_neighbouring_cells(
    cells: DataFrame, block_size: float, max_distance: float
) -> DataFrame:
    """Pair each cell with the cells in any block within `max_distance`, keeping pairs where `cube < other_cube`."""

    def explode_nearby_blocks(axis: str) -> Column:
        low = F.col("box.low")[axis] - max_distance
        high = F.col("box.high")[axis] + max_distance
        return F.explode(
            F.sequence(F.floor(low / block_size), F.floor(high / block_size))
        )

    exploded_cells = cells
    for axis in AXES:
        exploded_cells = exploded_cells.withColumn(axis, explode_nearby_blocks(axis))
    other_block = grid_cell(F.col("other_point"), block_size)
    other_cells = _add_other_prefix(cells).withColumns(
        {axis: other_block[axis] for axis in AXES}
    )
    return exploded_cells.join(other_cells, list(AXES)).filter(
        F.col("cube") < F.col("other_cube")
    )

"""Weather systems: spatiotemporal clusters of precipitation hours in nearby cities.

Space is divided into voxels small enough that any two cities in a voxel are adjacent. All cities
with precipitation in the same voxel and hour collapse into one node, and each node has a bounded
degree. The graph size is therefore linear in the wet hours, even where cities are densely packed.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import is_precipitation
from skyledger.functions.geo import AXES, great_circle_distance_m, cartesian_position
from skyledger.functions.times import epoch_hour, from_epoch_hour
from skyledger.operators.cleaning import readings
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import LookupTable
from skyledger.operators.ranking import add_global_row_number
from skyledger.sources.scratch import materialize

ADJACENCY_RADIUS_M = 25_000
VOXEL_SIZE_M = math.floor(ADJACENCY_RADIUS_M / math.sqrt(3))
VOXEL_SEARCH_RADIUS = math.ceil((ADJACENCY_RADIUS_M + 1) / VOXEL_SIZE_M)
SITES_PER_CHUNK = 128

# Earth is under 2**10 voxels wide and timestamps span under 2**33 hours, so node IDs fit in a long.
_VOXELS_PER_AXIS = 2**10
_HOURS_PER_VOXEL = 2**33


def rain_systems(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each system's first hour and city, last hour, city count and wet-hour count.

    Two wet hours are connected if they are equal or consecutive and their cities are at most
    25 km apart.
    """
    wet_hours_df = (
        readings(raw)
        .rows.where(is_precipitation())
        .select("city", epoch_hour("observed_at").alias("hour"))
    )
    members_df = wet_hours_df.distinct().join(_assign_voxels(locations), "city")
    members_df = materialize(
        members_df.withColumn("node", _node_id(F.col("cube"), F.col("hour")))
    )

    components = LookupTable(connected_components(_build_edges(members_df)), ["node"])
    systems_df = components.join(members_df, "left")
    per_city_df = systems_df.groupBy(
        F.coalesce("component", "node").alias("system"), "city"
    ).agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.count("*").alias("hours"),
    )
    return (
        per_city_df.groupBy("system")
        .agg(
            from_epoch_hour(F.min("first")).alias("first_hour"),
            F.min(F.struct("first", "city"))["city"].alias("first_city"),
            from_epoch_hour(F.max("last")).alias("last_hour"),
            F.count("*").alias("cities"),
            F.sum("hours").alias("wet_hours"),
        )
        .drop("system")
    )


def _voxel_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * _VOXELS_PER_AXIS + y) * _VOXELS_PER_AXIS + z


def _node_id(voxel: Column, hour: Column) -> Column:
    return voxel * _HOURS_PER_VOXEL + hour


def _assign_voxels(locations: DataFrame) -> DataFrame:
    """Return each city's position (``point``), voxel (``cube``) and candidate voxels (``cubes``).

    Candidates are the voxels with a higher ID that may contain an adjacent city.
    """
    point = F.col("point")
    voxel = _voxel_id(*(F.floor(point[axis] / VOXEL_SIZE_M) for axis in AXES))
    points_df = locations.select(
        "city", cartesian_position().alias("point")
    ).withColumn("cube", voxel)

    search_range = range(-VOXEL_SEARCH_RADIUS, VOXEL_SEARCH_RADIUS + 1)
    offsets = [
        _voxel_id(*offset) for offset in itertools.product(search_range, repeat=3)
    ]
    nearby_boxes_df = (
        points_df.groupBy("cube")
        .agg(F.struct("cube", *_bounding_box_aggs()).alias("box"))
        .withColumn(
            "step", F.explode(F.lit([offset for offset in offsets if offset > 0]))
        )
        .groupBy((F.col("cube") - F.col("step")).alias("cube"))
        .agg(F.collect_list("box").alias("boxes"))
    )
    candidate_voxels = F.filter("boxes", lambda box: _is_near_box(point, box))[
        "cube"
    ].alias("cubes")
    joined_df = LookupTable.of(nearby_boxes_df, ["cube"]).join(points_df, "left")
    return joined_df.select("city", "point", "cube", candidate_voxels)


def _bounding_box_aggs() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(*(agg_func(F.col("point")[axis]).alias(axis) for axis in AXES)).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _is_near_box(point: Column, box: Column) -> Column:
    low, high = box["low"], box["high"]
    axis_distances = [
        F.greatest(low[a] - point[a], point[a] - high[a], F.lit(0)) for a in AXES
    ]
    return sum(d * d for d in axis_distances) <= (ADJACENCY_RADIUS_M + 1) ** 2


def _build_site_chunks(members_df: DataFrame) -> LookupTable:
    """Split each ``target`` node's ``sites`` into size-limited chunks with a bounding ``box``."""
    sites_df, _ = add_global_row_number(
        members_df.select("node", "point").distinct(), ["node", "point"]
    )
    chunk_id = F.floor(F.col("position") / SITES_PER_CHUNK).alias("patch")
    chunks_df = sites_df.groupBy(F.col("node").alias("target"), chunk_id).agg(
        F.collect_list("point").alias("sites"),
        F.struct(*_bounding_box_aggs()).alias("box"),
    )
    return LookupTable.of(chunks_df, ["target"])


def _build_edges(members_df: DataFrame) -> DataFrame:
    """Build the temporal and spatial edges of the graph.

    Probe rows for a skewed node are salted across many tasks, and each scans only the node's
    chunks whose bounding box is within the adjacency radius.
    """
    nodes_df = members_df.select("node").distinct()
    next_hours_df = nodes_df.select(
        F.col("node").alias("source"), (F.col("node") + 1).alias("target")
    )
    temporal_edges_df = next_hours_df.join(
        nodes_df.toDF("target"), "target", "left_semi"
    )

    probes_df = (
        members_df.dropDuplicates(["node", "point"])
        .withColumn("other", F.explode("cubes"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .select(
            F.col("node").alias("source"),
            F.col("point").alias("origin"),
            _node_id(F.col("other"), F.col("hour") + F.col("shift")).alias("target"),
        )
    )
    has_nearby_site = F.exists(
        "sites",
        lambda site: great_circle_distance_m("origin", site) <= ADJACENCY_RADIUS_M,
    )
    is_adjacent = F.when(_is_near_box(F.col("origin"), F.col("box")), has_nearby_site)
    spatial_edges_df = (
        _build_site_chunks(members_df)
        .join(probes_df)
        .where(is_adjacent)
        .select("source", "target")
        .distinct()
    )
    return temporal_edges_df.unionByName(spatial_edges_df)

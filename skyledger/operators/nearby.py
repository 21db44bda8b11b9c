"""Exact k-nearest-neighbour search over cities, avoiding all-pairs comparisons in dense areas."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    z_order_index,
    grid_cell_id,
    great_circle_distance_m,
    cartesian_position,
)
from skyledger.operators.keyed import top_n_per_key
from skyledger.operators.series import KeyedSeries
from skyledger.sources.scratch import materialize

# Cities with identical coordinates form one site and have the same nearest neighbours.
SITE_KEY = ["latitude", "longitude"]


def find_nearest_cities(locations: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return each site's ``k`` nearest cities within ``radius_m``, including its own, with a ``rank``.

    Distances are rounded to metres and ties are broken by ascending city name.

    A site's neighbours on a Z-order curve are not necessarily the nearest cities, but they give an
    upper bound on the search radius. Each site then searches the finest grid that covers that
    bound, so sites in dense areas use fine grids and produce few candidates.
    """
    cities = top_n_per_key(locations, SITE_KEY, ["city"], k, "rank").select(
        "city",
        *SITE_KEY,
        cartesian_position().alias("point"),
        grid_cell_id().alias("square")
    )
    cities = materialize(cities.withColumn("curve", z_order_index()))

    # A cell of side 2**level is wider than the search sphere, so the sphere overlaps at most eight.
    search_radius = F.col("bound") + 1
    level = F.floor(F.log2(2 * search_radius)).cast("int") + 1
    queries = _sites_with_search_radius(cities, k, radius_m).withColumn("level", level)
    for axis in AXES:
        centre = F.col("centre")[axis]
        queries = queries.withColumn(
            axis,
            F.explode(
                F.sequence(
                    _grid_index(centre - search_radius),
                    _grid_index(centre + search_radius),
                )
            ),
        )

    levels = list(range(1, (2 * (radius_m + 1)).bit_length() + 1))
    indexed = cities.select("city", "point", F.explode(F.lit(levels)).alias("level"))
    indexed = indexed.withColumns(
        {axis: _grid_index(F.col("point")[axis]) for axis in AXES}
    )

    # Force a sort-merge join: the planner underestimates both exploded sides and must not broadcast them.
    candidates = (
        queries.join(indexed.hint("merge"), ["level", *AXES])
        .withColumn("distance", great_circle_distance_m("centre", "point"))
        .where(F.col("distance") <= F.col("bound"))
    )
    ranked = top_n_per_key(candidates, SITE_KEY, ["distance", "city"], k, "rank")
    return ranked.select(*SITE_KEY, "city", "rank")


def _grid_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, "level"))


def _sites_with_search_radius(cities: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return each site's ``centre`` and an upper ``bound`` on its search radius for ``k`` cities."""

    def add_bound(df: DataFrame, cell_window: WindowSpec) -> DataFrame:
        curve_window = cell_window.orderBy("curve", "city")
        neighbours = [
            F.lag("point", offset).over(curve_window) for offset in range(1 - k, k)
        ]
        distances = F.transform(
            "around", lambda neighbour: great_circle_distance_m("point", neighbour)
        )
        bound = F.get(F.array_sort(distances), k - 1)
        return df.withColumn("around", F.array(*neighbours)).withColumn("bound", bound)

    bounded = (
        KeyedSeries.of(cities, "square", "curve").with_neighbours(add_bound, k).rows
    )
    sites = bounded.groupBy(*SITE_KEY).agg(
        F.least(F.min("bound"), F.lit(radius_m)).alias("bound")
    )
    return sites.withColumn("centre", cartesian_position())

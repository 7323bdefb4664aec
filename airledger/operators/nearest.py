"""An exact nearest-neighbour join by great-circle distance."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.geo import great_circle_km, to_cartesian
from airledger.storage import checkpoint

_AXES = ("x", "y", "z")
_SPLITS_PER_LEVEL = 4
_MIN_CELL_KM = 1e-3
_TOLERANCE_KM = 1e-6
# Distances in kilometres are rounded to this many decimals to detect ties.
_TIE_DECIMALS = 9


def find_nearest_site(
    points: DataFrame, sites: DataFrame, radius_km: float, sites_per_cube: int = 32
) -> DataFrame:
    """Return the nearest `site` and its `distance_km` for each `point` with one within `radius_km`.

    Each input has a unique key (`point` or `site`), `latitude` and `longitude`. Ties are broken by
    the smallest `site`.

    Sites are indexed on a 3D grid of width `radius_km`, and each point starts with the 27
    surrounding cells as candidates. While any cell has more than `sites_per_cube` sites, the grid
    is subdivided and cells farther away than a known site are pruned. This keeps the number of
    candidate pairs small even in dense areas.
    """
    coordinates = to_cartesian(F.col("latitude"), F.col("longitude"))
    unique_sites = sites.groupBy("latitude", "longitude").agg(
        F.min("site").alias("site")
    )
    sites = checkpoint(unique_sites.withColumns(coordinates))
    width = float(radius_km)
    candidates = points.withColumns(coordinates).withColumn("cube", _grid_cell(width))
    for axis in _AXES:
        neighbours = (
            F.col("cube").withField(axis, F.col("cube")[axis] + offset)
            for offset in (-1, 0, 1)
        )
        candidates = candidates.withColumn("cube", F.explode(F.array(*neighbours)))
    while width > _MIN_CELL_KM and _has_dense_cell(sites, width, sites_per_cube):
        candidates = _refine_candidate_cells(candidates, sites, width, radius_km)
        width /= _SPLITS_PER_LEVEL

    indexed_sites = sites.select(
        _grid_cell(width).alias("cube"),
        "site",
        F.struct("latitude", "longitude").alias("at"),
    )
    endpoints = map(F.col, ("latitude", "longitude", "at.latitude", "at.longitude"))
    sort_key = F.struct(F.round("distance_km", _TIE_DECIMALS), "site", "distance_km")
    return (
        candidates.join(indexed_sites, "cube")
        .withColumn("distance_km", great_circle_km(*endpoints))
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("point")
        .agg(F.min(sort_key).alias("best"))
        .select("point", "best.site", "best.distance_km")
    )


def _grid_cell(width: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / width).alias(axis) for axis in _AXES))


def _has_dense_cell(sites: DataFrame, width: float, max_sites: int) -> bool:
    return (
        not sites.groupBy(_grid_cell(width))
        .count()
        .filter(F.col("count") > max_sites)
        .isEmpty()
    )


def _refine_candidate_cells(
    candidates: DataFrame, sites: DataFrame, width: float, radius_km: float
) -> DataFrame:
    """Replace each point's candidate cells with the subcells that may contain its nearest site."""
    subcells = sites.groupBy(
        _grid_cell(width).alias("cube"),
        _grid_cell(width / _SPLITS_PER_LEVEL).alias("part"),
    ).agg(
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct(*_AXES)).alias("member"),
    )
    bbox_distance = _euclidean_norm(
        [F.expr(f"greatest(low.{a} - {a}, {a} - high.{a}, 0D)") for a in _AXES]
    )
    site_distance = _euclidean_norm(
        [F.col(f"member.{axis}") - F.col(axis) for axis in _AXES]
    )
    upper_bound = F.least(
        F.min(site_distance).over(Window.partitionBy("point")), F.lit(radius_km)
    )
    return (
        candidates.join(subcells, "cube")
        .withColumn("promising", bbox_distance <= upper_bound + _TOLERANCE_KM)
        .filter("promising")
        .withColumn("cube", F.col("part"))
        .select(*candidates.columns)
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))

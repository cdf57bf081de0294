"""The nearest point on a sphere, without comparing all points.

Points are placed in the cells of a grid in space, so that poles and the date line are
nowhere special. Whatever lies within a cell's width of a point is in its own cell or one of the 26
around it. A point whose nearest neighbour there is no farther than that is done; the
others go on with wider cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.sources.sinks import shared_scratch

EARTH_RADIUS_KM = 6371.0
#: With the cells around them, so many points take some 10 MB. Up to that, they are sent to all tasks and the others are not shuffled.
FEW_POINTS = 3_000


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the surface between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cell(lat: str, lon: str, width: float) -> list[Column]:
    """The cell of a point on the sphere of radius 1, counted along each axis."""
    lat, lon = F.radians(lat), F.radians(lon)
    places = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(v / width).alias(f"_{axis}") for axis, v in places.items()]


def nearest_on_sphere(points: DataFrame, others: DataFrame, growth: float = 3.0) -> DataFrame:
    """For every row of ``points`` the nearest of ``others``: ``id``, ``nearest_id``, ``distance_km``.

    Both have ``id``, ``lat`` and ``lon``; rows without a place are left out. Of equally near
    ones, to a thousandth of a millimetre, the smallest id is taken. Many rows at one place are compared once.
    """
    shared_scratch(points.sparkSession)
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    others = others.where(placed).groupBy("lat", "lon").agg(F.min("id").alias("nearest_id")).checkpoint()
    places = points.where(placed).select("lat", "lon").distinct().checkpoint()
    found = places.limit(0).select("lat", "lon", F.lit(0).cast(others.schema["nearest_id"].dataType).alias("nearest_id"), F.lit(0.0).alias("distance_km"))
    n = others.count()
    # cells that hold about one point where a fiftieth of the sphere has all of them
    width = math.sqrt(4 * math.pi / 50 / max(n, 1))
    left = places
    while n and (unmet := left.count()):
        near = left.select("lat", "lon", *_cell("lat", "lon", width))
        for axis in ("_x", "_y", "_z"):
            near = near.withColumn(axis, F.explode(F.array(*(F.col(axis) + i for i in (-1, 0, 1)))))
        donors = others.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "nearest_id", *_cell("lat", "lon", width))
        # Spark takes the cells for as small as the points, and would send too many of them
        near = F.broadcast(near) if unmet <= FEW_POINTS else near.hint("merge")
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        met = near.join(donors, ["_x", "_y", "_z"]).select("lat", "lon", distance.alias("distance_km"), "nearest_id")
        met = met.select("lat", "lon", F.struct(F.round("distance_km", 9), "nearest_id", "distance_km").alias("best"))
        met = met.groupBy("lat", "lon").agg(F.min("best").alias("best")).select("lat", "lon", "best.nearest_id", "best.distance_km")
        # an arc is longer than its chord, so an arc within the width is a chord within it
        done = met.where((F.col("distance_km") < EARTH_RADIUS_KM * width * 0.999) | F.lit(width > 2)).checkpoint()
        found = found.unionByName(done)
        left = left.join(done, ["lat", "lon"], "left_anti").checkpoint()
        width *= growth
    return points.select("id", "lat", "lon").join(found, ["lat", "lon"]).select("id", "nearest_id", "distance_km")

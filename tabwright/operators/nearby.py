"""Counts and totals of all points within a radius of each place, on a sphere.

Points are added up per cell of ever finer grids. A cell that lies wholly inside a place's circle gives
its totals at once, one wholly outside nothing. Only where the circle's edge passes, the search goes on
in the next finer grid, or point by point where a cell holds few of them. A place's work so depends on
its circle's edge, and neither on how many points lie inside nor on how densely they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.session import fresh_dir

EARTH_KM = 6371.0
#: Cells of one grid that make up a cell of the coarser one, along each axis.
FINER = 4
#: Different coordinates that a cell may have to be searched point by point.
FEW_POINTS = 32
#: Kilometres by which rounding may falsify a distance to a cell at most; nearer decisions are left to the points.
SLACK_KM = 1e-6
#: Grid from which on cells are not divided further (about a millimetre wide).
FINEST = 13


def great_circle_km(cos_lat: Column, other_cos: Column, lat_gap: Column, lon_gap: Column) -> Column:
    """Distance for a gap in latitude and longitude (in degrees) between two points of the given cosines."""
    half = F.pow(F.sin(F.radians(lat_gap) / 2), 2) + cos_lat * other_cos * F.pow(F.sin(F.radians(lon_gap) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(lon: Column, lat: Column, level: int) -> list[Column]:
    """A point's cell; columns of cells are numbered eastwards from the prime meridian, all around."""
    scale = float(FINER**level)
    return [F.pmod(F.floor(lon * scale), F.lit(360 * FINER**level)).alias("cx"), F.floor(lat * scale).alias("cy")]


def _cell_distances(level: int) -> list[Column]:
    """A lower and an upper bound of the distances from a place to the points of a cell."""
    width = 1.0 / FINER**level
    gap = (F.col("cx") + 0.5) * width - F.col("lon")
    lon_gap = F.abs(gap - 360 * F.round(gap / 360))
    south = F.col("cy") * width
    lat_gap = F.abs(south + width / 2 - F.col("lat"))
    edges = F.least(F.abs(south), F.abs(south + width)), F.greatest(F.abs(south), F.abs(south + width))
    widest = F.when((south <= 0) & (south + width >= 0), F.lit(1.0)).otherwise(F.cos(F.radians(edges[0])))
    narrowest = F.greatest(F.cos(F.radians(edges[1])), F.lit(0.0))
    own = F.cos(F.radians("lat"))
    nothing, half_turn = F.lit(0.0), F.lit(180.0)
    near = great_circle_km(own, narrowest, F.greatest(lat_gap - width / 2, nothing), F.greatest(lon_gap - width / 2, nothing))
    far = great_circle_km(own, widest, lat_gap + width / 2, F.least(lon_gap + width / 2, half_turn))
    return [near.alias("near"), far.alias("far")]


def _first_cells(places: DataFrame, radius_km: float, level: int) -> DataFrame:
    """Every cell that a place's circle may reach; around a pole, those of all longitudes."""
    scale = float(FINER**level)
    reach = radius_km / EARTH_KM
    degrees = F.degrees(F.lit(reach))
    ratio = F.sin(F.lit(min(reach, 1.5))) / F.greatest(F.cos(F.radians("lat")), F.lit(1e-12))
    aside = F.when((F.abs("lat") + degrees < 90) & (ratio < 1), F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180.0) + 1e-9
    rows = F.sequence(F.floor((F.col("lat") - degrees - 1e-9) * scale), F.floor((F.col("lat") + degrees + 1e-9) * scale))
    columns = F.sequence(F.floor((F.col("lon") - aside) * scale), F.floor((F.col("lon") + aside) * scale))
    around = F.array_distinct(F.transform(columns, lambda x: F.pmod(x, F.lit(360 * FINER**level))))
    return places.withColumn("cy", F.explode(rows)).withColumn("cx", F.explode(around))


def totals_within(places: DataFrame, points: DataFrame, radius_km: float, value: str, lon: str = "longitude",
                  lat: str = "latitude") -> DataFrame:
    """``(lon, lat, n, total)``: how many points lie within the radius of each place, and their values' sum.

    Both tables have coordinates in degrees. One row per different place that has any point; places and
    points with a missing coordinate count nowhere. Points with a missing value count, but add nothing.
    """
    spark = places.sparkSession

    def located(df: DataFrame) -> DataFrame:
        df = df.withColumns({"lon": F.col(lon).cast("double"), "lat": F.col(lat).cast("double")})
        return df.where("lon is not null and lat is not null and not isnan(lon) and not isnan(lat)")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    same_place = located(points).groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(value), F.lit(0)).alias("total"))
    points = written(same_place, "points")
    level = 0
    while 1.0 / FINER ** (level + 1) > radius_km / EARTH_KM * 57.3 and level < FINEST:
        level += 1
    frontier = _first_cells(located(places).select("lon", "lat").distinct(), radius_km, level)
    found = []
    while True:
        placed = points.select("*", *_cell(F.col("lon"), F.col("lat"), level))
        cells = placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("different"), *sums)
        met = frontier.select("*", *_cell_distances(level)).where(F.col("near") <= radius_km + SLACK_KM)
        met = written(met.join(cells, ["cx", "cy"]), "cells")
        inside = F.col("far") <= radius_km - SLACK_KM
        found.append(met.where(inside).select("lon", "lat", "n", "total"))
        few = (F.col("different") <= FEW_POINTS) | F.lit(level == FINEST)
        single = met.where(~inside & few).select("lon", "lat", "cx", "cy").join(
            placed.select("cx", "cy", F.col("lon").alias("x"), F.col("lat").alias("y"), "n", "total"), ["cx", "cy"]
        )
        distance = great_circle_km(F.cos(F.radians("lat")), F.cos(F.radians("y")), F.col("y") - F.col("lat"), F.col("x") - F.col("lon"))
        found.append(single.where(distance <= radius_km).select("lon", "lat", "n", "total"))
        crossed = met.where(~inside & ~few)
        if crossed.isEmpty():
            return reduce(DataFrame.unionAll, found).groupBy("lon", "lat").agg(*sums)
        parts = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(FINER) for j in range(FINER)))
        finer = crossed.select("lon", "lat", "cx", "cy", F.inline(parts))
        frontier = finer.select("lon", "lat", (F.col("cx") * FINER + F.col("i")).alias("cx"), (F.col("cy") * FINER + F.col("j")).alias("cy"))
        level += 1

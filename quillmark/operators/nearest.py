"""The nearest location on the globe, by equi-joins on map cells.

Points lie on a sphere of radius 1 cut into cubes, so poles and the date line
need no care. Cubes come in sizes that grow four times from one to the next. A
place first finds the smallest size at which any location lies in its cube or one
beside it. That location is at most 3.5 edges away, and so are all nearer ones: they lie
in or beside the place's cube of the next size, where all locations are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Cube sizes; the largest has edge 2 and covers the sphere, the smallest is about 200 m wide.
SIZES = 9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cubes(around: bool) -> Column:
    """(size, x, y, z) of a point's cube at every size, with the cubes beside it if ``around``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)] if around else [(0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("xyz", step)]) for step in steps])

    def at(size: Column) -> Column:
        edge = 2 / F.pow(F.lit(4.0), size)
        return F.transform(offsets, lambda o: F.struct(size.alias("size"), *[(F.floor(p / edge) + o[n]).alias(n) for n, p in zip("xyz", point)]))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), at))


def nearest_location(places: DataFrame, locations: DataFrame) -> DataFrame:
    """(place_id, woeid, name, distance_km) of the nearest location; ties to the smaller woeid.

    Places and locations without coordinates take no part.
    """
    located = "latitude is not null and longitude is not null"
    near = locations.where(located).select(
        "woeid", "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.explode(_cubes(around=True)).alias("cube"))
    own = places.where(located).select("place_id", "latitude", "longitude", _cubes(around=False).alias("cubes"))
    smallest = (own.select("place_id", F.explode("cubes").alias("cube")).join(near.select("cube").distinct(), "cube")
                .groupBy("place_id").agg(F.max("cube.size").alias("size")))
    searched = own.join(smallest, "place_id").select(
        "place_id", "latitude", "longitude", F.get("cubes", F.greatest(F.col("size") - 1, F.lit(0))).alias("cube"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    best = F.min(F.struct(distance.alias("distance_km"), F.col("woeid").cast("bigint").alias("woeid"), "name"))
    return searched.join(near, "cube").groupBy("place_id").agg(best.alias("best")).select(
        "place_id", "best.woeid", "best.name", "best.distance_km")

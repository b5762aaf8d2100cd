"""Clusters of neighbouring places whose posts are happier or unhappier than elsewhere.

Places are put on the sphere in space and sorted into cubes as wide as the search radius.  All
neighbours of a place lie in its own cube or one beside it, so they meet in a plain join by
cube, also near the poles and the date line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import NEUTRAL, POSITIVE
from moodmap.operators.regions import weighted_score

EARTH_KM = 6371.0


def neighbours_within(points: DataFrame, km: float) -> DataFrame:
    """Pairs ``id, other`` of points at most ``km`` apart along the sphere, each with itself too.

    ``points`` has ``id``, ``lat`` and ``lon`` in degrees.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    # a straight line is never longer than the way along the sphere; the margin covers rounding
    side = km * 1.000001
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cubes = points.select("id", "lat", "lon", *[F.floor(c * EARTH_KM / side).alias(n) for c, n in zip(place, "xyz", strict=True)])
    near = cubes.select(F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z")
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    half = (F.pow(F.sin(F.radians(F.col("lat2") - F.col("lat")) / 2), 2)
            + F.cos(lat) * F.cos(F.radians("lat2")) * F.pow(F.sin(F.radians(F.col("lon2") - F.col("lon")) / 2), 2))
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return cubes.join(near, ["x", "y", "z"]).where(distance <= km).select("id", "other")


def mood_hot_spots(timeline: DataFrame, points: DataFrame, km: float = 15.0) -> DataFrame:
    """Score of each municipality with labelled posts and a map point, and how its surroundings stand out.

    ``z`` is the Getis-Ord statistic of the scores within ``km``, the municipality included: high in
    a happy cluster, low in an unhappy one, null where there is nothing to compare with.
    """
    label = F.col("label")
    counts = (timeline.where(label.isNotNull() & F.col("commune_id").isNotNull()).groupBy("commune_id")
              .agg(F.count(F.lit(1)).alias("posts"), F.count_if(label == POSITIVE).alias("happy"),
                   F.count_if(label == NEUTRAL).alias("neutral")))
    places = counts.join(points.select("commune_id", "lat", "lon"), "commune_id").select(
        F.col("commune_id").alias("id"), "lat", "lon", "posts",
        weighted_score(F.col("happy"), F.col("neutral"), F.col("posts")).alias("score")).checkpoint()
    n, mean, spread, least, most = places.agg(
        F.count(F.lit(1)), F.avg("score"), F.stddev_pop("score"), F.min("score"), F.max("score")).first()
    around = (neighbours_within(places, km).join(places.select(F.col("id").alias("other"), "score"), "other")
              .groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.sum("score").alias("sum")))
    z = F.lit(None).cast("double")
    if n > 1 and most > least:
        k = F.col("k")
        z = F.when(k < n, (F.col("sum") - k * mean) / (F.lit(spread) * F.sqrt(k * (n - k) / (n - 1))))
    return places.join(around, "id").select(F.col("id").alias("commune_id"), "posts", "score",
                                            F.col("k").alias("neighbours"), z.alias("z"))

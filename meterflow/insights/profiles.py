"""Clusters of meters by the shape of their daily load profile.

Each meter's profile is its mean power per local hour of day, divided by
its overall mean so that only the shape counts, not the size of the
household.  Profiles (24 numbers per meter) are clustered with Spark ML's
distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import local_time
from meterflow.operators.readings import dedupe_readings, filter_sensors
from meterflow.schemas import POWER


def hourly_shape(readings: DataFrame, tz: str = "Europe/Amsterdam") -> DataFrame:
    """One row per meter: ``h00..h23`` mean power per local hour over the meter's mean absolute power."""
    power = dedupe_readings(filter_sensors(readings, POWER)).withColumn(
        "hour", F.hour(local_time("created_at", tz))
    )
    hourly = power.groupBy("meter_id", "hour").agg(F.avg(F.col("value").cast("double")).alias("w"))
    wide = hourly.groupBy("meter_id").pivot("hour", list(range(24))).agg(F.first("w"))
    cols = [str(h) for h in range(24)]
    mean = sum(F.abs(F.coalesce(F.col(c), F.lit(0.0))) for c in cols) / F.lit(24.0)
    shaped = wide.withColumn("_mean", mean)
    return shaped.select(
        "meter_id",
        *[
            F.coalesce(
                F.when(F.col("_mean") > 0, F.col(c) / F.col("_mean")), F.lit(1.0)
            ).alias(f"h{int(c):02d}")
            for c in cols
        ],
    )


def load_profile_clusters(readings: DataFrame, k: int = 4, tz: str = "Europe/Amsterdam", seed: int = 7) -> DataFrame:
    """``meter_id, cluster, peak_hour, peak_ratio``: k-means cluster of each meter's load shape."""
    shapes = hourly_shape(readings, tz)
    hours = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=hours, outputCol="features").transform(shapes)
    if vectors.isEmpty():
        clustered = vectors.withColumn("prediction", F.lit(0))
    else:
        # The row solver also copes with fewer different shapes than clusters.
        clustered = KMeans(k=k, seed=seed, featuresCol="features", solver="row").fit(vectors).transform(vectors)
    peak = F.greatest(*[F.col(h) for h in hours])
    peak_hour = F.array_position(F.array(*[F.col(h) for h in hours]), peak) - 1
    return clustered.select(
        "meter_id",
        F.col("prediction").cast("int").alias("cluster"),
        peak_hour.cast("int").alias("peak_hour"),
        peak.alias("peak_ratio"),
    )

"""Per-series operators: latest, newest-n, deltas, resets and continuous registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.readings import (
    SERIES,
    deduped_series,
    running_total,
    with_lagged_value,
    with_previous_value,
)
from meterflow.schemas import CONTINUOUS_TYPE, DELTA_TYPE


def at_or_before(df: DataFrame, as_of) -> DataFrame:
    """Readings with ``created_at <= as_of`` (inclusive)."""
    if as_of is None:
        return df
    return df.filter(F.col("created_at") <= F.lit(as_of).cast("timestamp"))


def latest_reading(df: DataFrame, as_of=None) -> DataFrame:
    """The newest reading per series by ``(created_at, seq)`` at ``as_of``.

    A per-series top-1: Spark keeps the best row per series on each map task
    before the shuffle, so a hot series sends one row per task.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.col("created_at").desc(), F.col("seq").desc())
    return (
        at_or_before(df, as_of)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("meter_id", "sensor", "created_at", "seq", "value")
    )


def last_n_readings(df: DataFrame, as_of=None, n: int = 30) -> DataFrame:
    """The newest ``n`` readings per series at ``as_of``, ``rn`` 1 the newest.

    Keys repeated by replayed writes count once (lowest seq).  Ranking
    distinct ``created_at`` values with ``dense_rank`` lets Spark cut each
    series to ``n`` instants per map task before the shuffle; the repeats
    that survive are then dropped inside the already clustered partitions.
    """
    by_time = Window.partitionBy(*SERIES).orderBy(F.col("created_at").desc())
    ranked = at_or_before(df, as_of).withColumn("rn", F.dense_rank().over(by_time)).filter(F.col("rn") <= n)
    one = Window.partitionBy(*SERIES, "created_at").orderBy(F.col("seq").asc(), F.col("value").asc())
    return (
        ranked.withColumn("_dup", F.row_number().over(one))
        .filter(F.col("_dup") == 1)
        .select("meter_id", "sensor", F.col("rn").cast("int").alias("rn"), "created_at", "seq", "value")
    )


def last_n_delta(df: DataFrame, as_of=None, n: int = 30) -> DataFrame:
    """Newest minus ``n``-th newest value per series; series with fewer rows give none."""
    last = last_n_readings(df, as_of, n)
    return (
        last.groupBy(*SERIES)
        .agg(
            F.max(F.when(F.col("rn") == 1, F.col("value"))).alias("_newest"),
            F.max(F.when(F.col("rn") == n, F.col("value"))).alias("_oldest"),
        )
        .filter(F.col("_oldest").isNotNull() & F.col("_newest").isNotNull())
        .select(*SERIES, (F.col("_newest") - F.col("_oldest")).cast(DELTA_TYPE).alias("usage"))
    )


def rolling_delta(df: DataFrame, n: int = 30) -> DataFrame:
    """After each reading, its value minus the value ``n - 1`` readings earlier.

    Readings with fewer than ``n - 1`` predecessors give no row.  The earlier
    reading comes from a window inside the reading's day, or for a day's
    first readings from a join on series position, so no task ever holds a
    whole series.
    """
    d = with_lagged_value(deduped_series(df), n - 1)
    return d.filter(F.col("prev_value").isNotNull()).select(
        "meter_id",
        "sensor",
        "created_at",
        "seq",
        "value",
        (F.col("value") - F.col("prev_value")).cast(DELTA_TYPE).alias("usage"),
    )


def register_resets(df: DataFrame) -> DataFrame:
    """Readings strictly below the previous reading of their series."""
    d = with_previous_value(deduped_series(df))
    return d.filter(F.col("value") < F.col("prev_value")).select(
        "meter_id", "sensor", "created_at", F.col("prev_value").alias("previous_value"), "value"
    )


def continuous_registers(df: DataFrame) -> DataFrame:
    """Register values made continuous across resets.

    Every drop (previous minus value, where the value falls) is added back
    to the reading and to all later readings of the series, so continuous
    values never decrease and deltas over any span stay meaningful.
    """
    d = with_previous_value(deduped_series(df))
    drop = F.when(F.col("value") < F.col("prev_value"), F.col("prev_value") - F.col("value")).otherwise(
        F.lit(0).cast(DELTA_TYPE)
    )
    d = running_total(d, drop, "_drops", cast="decimal(21,3)")
    return d.select(
        "meter_id",
        "sensor",
        "created_at",
        "value",
        (F.col("value") + F.col("_drops")).cast(CONTINUOUS_TYPE).alias("continuous_value"),
    )

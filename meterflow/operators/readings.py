"""Readings-level building blocks: key dedupe and per-series positions.

A *series* is ``(meter_id, sensor)`` and *time order* is ``(created_at, seq)``.
Stored readings may repeat a key through replayed writes, so most questions
count a ``(meter_id, created_at, sensor)`` key once, keeping the lowest seq
(then the lowest value).

Because ``created_at`` is cut to whole seconds, a deduplicated series holds
at most 86,400 readings per day however fast a reader polls.  Operators that
need a reading's rank inside its whole series therefore number readings
within ``(series, day)`` windows -- groups with that hard bound -- and add
the count of the series' earlier days taken from a small per-day roll-up.
No window ever spans a whole (possibly very hot) series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.schemas import DEFAULT_SENSORS

SERIES = ("meter_id", "sensor")
KEY = ("meter_id", "created_at", "sensor")


def filter_sensors(df: DataFrame, sensors: Sequence[str] | str) -> DataFrame:
    """Rows of the given sensor(s); names compare exactly, case included."""
    if isinstance(sensors, str):
        return df.filter(F.col("sensor") == sensors)
    return df.filter(F.col("sensor").isin(list(sensors)))


DAY = "_pday"


def with_day(df: DataFrame) -> DataFrame:
    """Add ``_pday``, the UTC day of ``created_at`` that bounds per-series windows."""
    return df if DAY in df.columns else df.withColumn(DAY, F.to_date("created_at"))


def dedupe_readings(df: DataFrame, *co_keys: str) -> DataFrame:
    """One row per ``(meter_id, created_at, sensor)``: lowest seq, then lowest value.

    ``co_keys`` are extra columns that are functions of ``created_at`` (a
    quarter hour, a day).  Rows are then hash-partitioned by ``(meter_id,
    sensor, *co_keys)`` once, which also serves the dedupe window and any
    following ``groupBy`` or window on those keys, so they add no shuffle.
    A hot series is spread over its many buckets.
    """
    if co_keys:
        df = df.repartition(*[F.col(c) for c in ("meter_id", "sensor", *co_keys)])
    w = Window.partitionBy("meter_id", "sensor", *co_keys, "created_at").orderBy(
        F.col("seq").asc_nulls_last(), F.col("value").asc_nulls_last()
    )
    return df.withColumn("_dup", F.row_number().over(w)).filter(F.col("_dup") == 1).drop("_dup")


def sensor_rank(sensor_col: Column, sensors: Sequence[str] = DEFAULT_SENSORS) -> Column:
    """Position of a sensor in the configured order; unknown sensors rank after."""
    expr = F.lit(len(sensors))
    for i, name in reversed(list(enumerate(sensors))):
        expr = F.when(sensor_col == name, F.lit(i)).otherwise(expr)
    return expr


def dedupe_readings_value_key(df: DataFrame, sensors: Sequence[str] = DEFAULT_SENSORS) -> DataFrame:
    """Keep one row per ``(meter_id, created_at, value)``, the legacy store key.

    The original store keyed readings by time and value without the sensor,
    so a second sensor with an equal value in one poll was refused.  The
    survivor is the lowest seq, then the sensor earliest in ``sensors``, then
    any other sensor by code-point order.
    """
    w = Window.partitionBy("meter_id", "created_at", "value").orderBy(
        F.col("seq").asc_nulls_last(), sensor_rank(F.col("sensor"), sensors), F.col("sensor")
    )
    return df.withColumn("_dup", F.row_number().over(w)).filter(F.col("_dup") == 1).drop("_dup")


def running_total(
    df: DataFrame,
    value: Column,
    name: str,
    partition: Sequence[str] = SERIES,
    cast: str = "long",
) -> DataFrame:
    """Add the running sum of ``value`` over each partition in time order.

    The sum is taken inside ``(*partition, UTC day)`` windows and shifted by
    the totals of the partition's earlier days, taken from a per-day roll-up,
    so no window spans more than one day of a partition.
    """
    part = list(partition)
    d = with_day(df).withColumn("_v", value)
    in_day = (
        Window.partitionBy(*part, "_pday")
        .orderBy("created_at", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_run", F.sum("_v").over(in_day))
    per_day = d.groupBy(*part, "_pday").agg(F.sum("_v").alias("_n"))
    before = Window.partitionBy(*part).orderBy("_pday").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_off", F.sum("_n").over(before)).drop("_n")
    total = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_run")
    keep_day = DAY in df.columns
    out = d.join(per_day, [*part, "_pday"]).withColumn(name, total.cast(cast)).drop("_v", "_run", "_off")
    return out if keep_day else out.drop(DAY)


def with_series_position(df: DataFrame, name: str = "pos", partition: Sequence[str] = SERIES) -> DataFrame:
    """Add the 1-based position of each row in its partition, in time order.

    Rows must already be unique per ``(*partition, created_at)``.
    """
    return running_total(df, F.lit(1), name, partition)


def with_previous(df: DataFrame, cols: Sequence[str], lag: int = 1, partition: Sequence[str] = SERIES) -> DataFrame:
    """Attach ``prev_<col>`` from the row ``lag`` positions earlier in the partition.

    ``df`` must carry a ``pos`` column (see ``with_series_position``).  The
    earlier row is found by an equi-join on the position, whose keys are
    spread evenly however skewed the partitions are.
    """
    part = list(partition)
    prev = df.select(
        *part,
        (F.col("pos") + F.lit(lag)).alias("pos"),
        *[F.col(c).alias(f"prev_{c}") for c in cols],
    )
    return df.join(prev, [*part, "pos"], "left")


def deduped_series(df: DataFrame) -> DataFrame:
    """Readings deduplicated and partitioned by (series, UTC day), ready for positions."""
    return dedupe_readings(with_day(df), DAY)


def with_previous_value(df: DataFrame, cols=("value",), partition: Sequence[str] = SERIES) -> DataFrame:
    """Attach ``prev_<col>`` from the previous row of the partition in time order.

    Inside a day the previous row comes from a window over ``(partition,
    day)``; the first row of a day takes the last row of the partition's
    latest earlier day, from a per-day roll-up.  Nothing spans a whole series.
    """
    part = list(partition)
    d = with_day(df)
    in_day = Window.partitionBy(*part, DAY).orderBy("created_at", "seq")
    d = d.withColumn("_first", F.lag(F.lit(1)).over(in_day).isNull())
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(in_day))
    last = d.groupBy(*part, DAY).agg(F.max(F.struct("created_at", "seq", *cols)).alias("_last"))
    by_day = Window.partitionBy(*part).orderBy(DAY)
    last = last.withColumn("_prev_day", F.lag("_last").over(by_day)).drop("_last")
    d = d.join(last, [*part, DAY], "left")
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_prev_day")[c]).otherwise(F.col(f"_lag_{c}")))
    keep_day = DAY in df.columns
    d = d.drop("_first", "_prev_day", *[f"_lag_{c}" for c in cols])
    return d if keep_day else d.drop(DAY)


def with_lagged_value(df: DataFrame, lag: int, partition: Sequence[str] = SERIES) -> DataFrame:
    """Attach ``prev_value``, the value ``lag`` rows earlier in the partition (null if none).

    Rows at least ``lag`` places into their day use a window over ``(partition,
    day)``.  Only the first ``lag`` rows of each day need earlier days: they
    are matched by series position against the last ``lag`` rows of each day,
    so the join moves at most ``2 * lag`` rows per series and day however
    many readings a day holds.
    """
    part = list(partition)
    d = with_day(df)
    in_day = Window.partitionBy(*part, DAY).orderBy("created_at", "seq")
    day_all = Window.partitionBy(*part, DAY)
    d = d.withColumn("_rn", F.row_number().over(in_day)).withColumn("_dn", F.count(F.lit(1)).over(day_all))
    d = d.withColumn("_in_day", F.lag("value", lag).over(in_day))
    d = running_total(d, F.lit(1), "pos", part)
    head = d.filter(F.col("_rn") <= lag)
    tail = d.filter(F.col("_rn") > F.col("_dn") - lag).select(
        *part, (F.col("pos") + F.lit(lag)).alias("pos"), F.col("value").alias("_earlier")
    )
    head = head.join(tail, [*part, "pos"], "left").withColumn("prev_value", F.col("_earlier")).drop("_earlier")
    body = d.filter(F.col("_rn") > lag).withColumn("prev_value", F.col("_in_day"))
    out = body.unionByName(head).drop("_rn", "_dn", "_in_day")
    return out if DAY in df.columns else out.drop(DAY)

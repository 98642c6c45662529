"""Outbox messages: power warnings, quarter-hour usage reports, daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import calendar_tariff, day_end, local_day, quarter_end_boundary
from meterflow.functions.power import (
    CHANNEL_DAILY_STATS,
    CHANNEL_POWER_CONSUMED,
    CHANNEL_WARN_GAS,
    CHANNEL_WARN_POWER,
    DEFAULT_THRESHOLD_KW,
    TEMPLATE_POWER_CONSUMED,
    TEMPLATE_WARN_GAS,
    TEMPLATE_WARN_POWER,
    format_message,
    number_text,
    watts_to_kw,
    watts_to_kw_decimal,
)
from meterflow.operators import ranges, series
from meterflow.operators.readings import deduped_series, filter_sensors, with_series_position
from meterflow.schemas import GAS, OUTBOX_COLUMNS, POWER, REGISTERS


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def power_kw(df: DataFrame) -> DataFrame:
    """Power readings with ``kw``: watts truncated to whole watts, over 1000."""
    return filter_sensors(df, POWER).withColumn("kw", watts_to_kw("value"))


def above_threshold(df: DataFrame, threshold_kw: float = DEFAULT_THRESHOLD_KW) -> DataFrame:
    """Rows whose ``kw`` is strictly above the threshold."""
    return df.filter(F.col("kw") > F.lit(float(threshold_kw)))


def power_message(df: DataFrame, reported_at: Column) -> DataFrame:
    """Outbox rows for power readings (``value`` in watts)."""
    return df.select(
        "meter_id",
        reported_at.alias("reported_at"),
        F.lit(CHANNEL_POWER_CONSUMED).alias("channel"),
        format_message(TEMPLATE_POWER_CONSUMED, number_text(watts_to_kw_decimal("value"))).alias("content"),
    )


def power_warning(df: DataFrame, as_of, tz: str = "UTC", threshold_kw: float = DEFAULT_THRESHOLD_KW) -> DataFrame:
    """Warn per meter when its latest power reading of the current local day exceeds the threshold."""
    at = _ts(as_of)
    today = series.at_or_before(filter_sensors(df, POWER), as_of).filter(
        local_day("created_at", tz) == local_day(at, tz)
    )
    latest = series.latest_reading(today).withColumn("kw", watts_to_kw("value"))
    return power_message(above_threshold(latest, threshold_kw), at)


def usage_messages(power_usage: DataFrame, gas_usage: DataFrame, reported_at: Column) -> DataFrame:
    """Quarter-hour report rows: power whatever its sign, gas only when positive."""
    power = power_usage.select(
        "meter_id",
        reported_at.alias("reported_at"),
        F.lit(CHANNEL_WARN_POWER).alias("channel"),
        format_message(TEMPLATE_WARN_POWER, number_text("usage")).alias("content"),
    )
    gas = gas_usage.filter(F.col("usage") > 0).select(
        "meter_id",
        reported_at.alias("reported_at"),
        F.lit(CHANNEL_WARN_GAS).alias("channel"),
        format_message(TEMPLATE_WARN_GAS, number_text("usage")).alias("content"),
    )
    return power.unionByName(gas)


def gas_usage(df: DataFrame, as_of, n: int = 30) -> DataFrame:
    """Per meter, newest minus ``n``-th newest gas reading at ``as_of``."""
    return series.last_n_delta(filter_sensors(df, GAS), as_of, n).select("meter_id", "usage")


def register_usage(df: DataFrame, register: Column, as_of, n: int = 30) -> DataFrame:
    """Per meter, newest minus ``n``-th newest reading of ``register`` at ``as_of``."""
    return series.last_n_delta(df.filter(F.col("sensor") == register), as_of, n).select(
        "meter_id", "sensor", "usage"
    )


def daily_report(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """One ``daily_stats`` message per meter and local day: a JSON map of sensor ranges."""
    per_sensor = ranges.range_per_day(df, tz)
    summary = ranges.range_summary(per_sensor, ("meter_id", "day"))
    return summary.select(
        "meter_id",
        day_end("day", tz).alias("reported_at"),
        F.lit(CHANNEL_DAILY_STATS).alias("channel"),
        "content",
    )


def outbox(df: DataFrame) -> DataFrame:
    return df.select(*OUTBOX_COLUMNS)


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key, the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


def warnings_per_reading(df: DataFrame, threshold_kw: float = DEFAULT_THRESHOLD_KW) -> DataFrame:
    """A warning for every power reading above the threshold, at its own time; repeated rows count once."""
    high = above_threshold(power_kw(df), threshold_kw)
    return power_message(first_per_key(high, ["meter_id", "created_at"], [F.col("seq"), F.col("value")]), F.col("created_at"))


def usage_reports_backfill(
    readings: DataFrame, tz: str = "UTC", n: int = 30, boundaries: DataFrame | None = None
) -> DataFrame:
    """The quarter-hour usage report of every meter at every past quarter-hour boundary.

    A boundary ``b`` (:00, :15, :30, :45 UTC) reports a meter when the meter
    has any reading in ``(b - 15 min, b]``; the report is what
    ``usage_messages`` gives at ``as_of = b``.  The newest reading of a
    register at or before ``b`` is found by an as-of lookup over per-boundary
    roll-ups (one row per series and boundary), and the ``n``-th newest by
    an equi-join on series position ``p - n + 1``.  ``boundaries`` (distinct
    ``meter_id``, ``b``) limits the reports to those given.
    """
    if boundaries is None:
        boundaries = readings.select("meter_id", quarter_end_boundary("created_at").alias("b")).distinct()
    return usage_reports_at(register_positions(readings), boundaries, tz, n)


def register_positions(readings: DataFrame) -> DataFrame:
    """The registers' readings, each key once, with their position ``pos`` in the series."""
    return with_series_position(deduped_series(filter_sensors(readings, list(REGISTERS))))


def usage_reports_at(regs: DataFrame, boundaries: DataFrame, tz: str = "UTC", n: int = 30) -> DataFrame:
    """``usage_reports_backfill`` at given boundaries, from ``register_positions``, which are read several times."""
    wanted = boundaries.select(
        "meter_id", "b", F.explode(F.array(calendar_tariff("b", tz), F.lit(GAS))).alias("sensor")
    )
    per_boundary = regs.groupBy("meter_id", "sensor", quarter_end_boundary("created_at").alias("b")).agg(
        F.max("pos").alias("p")
    )
    both = per_boundary.withColumn("_q", F.lit(1)).unionByName(
        wanted.withColumn("p", F.lit(None).cast("long")).withColumn("_q", F.lit(2))
    )
    asof = Window.partitionBy("meter_id", "sensor").orderBy("b", "_q").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    looked = (
        both.withColumn("p_at", F.last("p", ignorenulls=True).over(asof))
        .filter((F.col("_q") == 2) & (F.col("p_at") >= n))
        .select("meter_id", "sensor", "b", "p_at")
    )
    values = regs.select("meter_id", "sensor", "pos", "value")
    newest = values.withColumnRenamed("pos", "p_at").withColumnRenamed("value", "v_new")
    oldest = values.withColumn("p_at", F.col("pos") + F.lit(n - 1)).select(
        "meter_id", "sensor", "p_at", F.col("value").alias("v_old")
    )
    usage = (
        looked.join(newest, ["meter_id", "sensor", "p_at"])
        .join(oldest, ["meter_id", "sensor", "p_at"])
        .withColumn("usage", (F.col("v_new") - F.col("v_old")).cast("decimal(11,3)"))
    )
    power = usage.filter(F.col("sensor") != GAS)
    gas = usage.filter(F.col("sensor") == GAS).filter(F.col("usage") > 0)
    power_rows = power.select(
        "meter_id",
        F.col("b").alias("reported_at"),
        F.lit(CHANNEL_WARN_POWER).alias("channel"),
        format_message(TEMPLATE_WARN_POWER, number_text("usage")).alias("content"),
    )
    gas_rows = gas.select(
        "meter_id",
        F.col("b").alias("reported_at"),
        F.lit(CHANNEL_WARN_GAS).alias("channel"),
        format_message(TEMPLATE_WARN_GAS, number_text("usage")).alias("content"),
    )
    return power_rows.unionByName(gas_rows)

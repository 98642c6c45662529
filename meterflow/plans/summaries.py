"""Day summaries of every series, which outlive the raw readings and answer for them.

A summary holds what can be merged over days: count, extremes, sum, and a sketch of the
values for quantiles.  Only days whose files changed since the last run are summarised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import calendar_tariff, month_start
from meterflow.operators import reports, series
from meterflow.operators.lookback import recent_readings
from meterflow.operators.readings import SERIES, dedupe_readings
from meterflow.plans.maintenance import expire_days
from meterflow.schemas import DELTA_TYPE, READING_COLUMNS
from meterflow.sources import store

# Size of the quantile sketches: ranks are off by about half a percent, and exact up to this many readings.
SKETCH_SIZE = 600


def _day_sources(readings: DataFrame) -> DataFrame:
    """``day`` and ``source``, a hash of the names and times of the files that hold the day."""
    files = readings.select("day", "_metadata.file_path", "_metadata.file_modification_time").distinct()
    return files.groupBy("day").agg(F.bit_xor(F.xxhash64("file_path", "file_modification_time")).alias("source"))


def update_day_summaries(spark: SparkSession, readings_table: str, summaries_table: str) -> list[dt.date]:
    """Summarise the days of the readings table that are new or changed; return those days.

    Readings with the same meter, time and sensor count once.  Summaries of days that are no
    longer in the readings table stay.
    """
    store.create_sensor_days_table(spark, summaries_table)
    spark.catalog.refreshTable(readings_table)
    readings = spark.table(readings_table)
    known = spark.table(summaries_table).select("day", "source").distinct()
    sources = _day_sources(readings)
    changed = {row.day: row.source for row in sources.join(known, ["day", "source"], "left_anti").collect()}
    if not changed:
        return []
    rows = dedupe_readings(readings.where(F.col("day").isin(list(changed))), "day")
    summaries = rows.groupBy(*SERIES, "day").agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").cast("decimal(21,3)").alias("total"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH_SIZE).alias("sketch"),
    )
    marks = spark.createDataFrame(list(changed.items()), "day date, source long")
    summaries = store.stage(summaries.join(marks, "day"), "summaries")
    store.overwrite_partitions(summaries, summaries_table)
    store.discard(summaries)
    return sorted(changed)


def expire_summarised_days(
    spark: SparkSession, readings_table: str, summaries_table: str, today: str, keep_days: int = 1
) -> DataFrame:
    """Drop raw readings older than the retention once their days are summarised; return the monthly statistics."""
    update_day_summaries(spark, readings_table, summaries_table)
    expire_days(spark, readings_table, today, keep_days)
    return monthly_statistics(spark, summaries_table)


def monthly_statistics(spark: SparkSession, summaries_table: str) -> DataFrame:
    """Count, extremes, mean, median and 95th percentile of every series and UTC month, from the summaries alone."""
    months = spark.table(summaries_table).groupBy(*SERIES, month_start(F.col("day").cast("timestamp")).cast("date").alias("month")).agg(
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    return months.select(
        *SERIES,
        "month",
        "readings",
        "min_value",
        "max_value",
        (F.col("total").cast("double") / F.col("readings")).alias("avg_value"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_value"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95_value"),
    )


def sensor_range(spark: SparkSession, summaries_table: str) -> DataFrame:
    """Max minus min of every series over all summarised days."""
    extremes = spark.table(summaries_table).groupBy(*SERIES).agg(F.max("max_value").alias("_hi"), F.min("min_value").alias("_lo"))
    return extremes.select(*SERIES, (F.col("_hi") - F.col("_lo")).cast(DELTA_TYPE).alias("value_range"))


def _newest(spark: SparkSession, readings_table: str, summaries_table: str, as_of: str, n: int) -> DataFrame:
    """Readings at ``as_of`` with the newest ``n`` of each summarised series, from as few days as hold them."""
    before = F.date_add(F.lit(as_of).cast("timestamp").cast("date"), 1).alias("before")
    wanted = spark.table(summaries_table).select(*SERIES, before).distinct()
    stored = series.at_or_before(spark.table(readings_table).select(*READING_COLUMNS), as_of)
    return recent_readings(stored, store.list_days(spark, readings_table), wanted, n)


def latest_readings(spark: SparkSession, readings_table: str, summaries_table: str, as_of: str) -> DataFrame:
    """The newest reading of every series at ``as_of``; live meters cost the last day, silent ones a search."""
    return series.latest_reading(_newest(spark, readings_table, summaries_table, as_of, 1), as_of)


def last_n_readings(spark: SparkSession, readings_table: str, summaries_table: str, as_of: str, n: int = 30) -> DataFrame:
    """The newest ``n`` readings of every series at ``as_of``."""
    return series.last_n_readings(_newest(spark, readings_table, summaries_table, as_of, n), as_of, n)


def usage_report(
    spark: SparkSession, readings_table: str, summaries_table: str, as_of: str, tz: str = "UTC", n: int = 30
) -> DataFrame:
    """The quarter-hour usage report at ``as_of`` from a stored table."""
    recent, at = _newest(spark, readings_table, summaries_table, as_of, n), F.lit(as_of).cast("timestamp")
    return reports.usage_messages(reports.register_usage(recent, calendar_tariff(at, tz), as_of, n), reports.gas_usage(recent, as_of, n), at)

"""Jobs over the stored readings history: current state, series and calendar fields.

Each job takes the Spark session and the folder holding the tables
(``meter_readings.parquet`` and friends) plus its parameters, and returns
a lazy DataFrame.  Defaults are the report instant and zones used for the
bundled history; pass your own for live runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import (
    calendar_tariff_code,
    day_end,
    day_key,
    day_start,
    local_time,
)
from meterflow.operators import ranges, series
from meterflow.operators.readings import dedupe_readings_value_key as _value_key
from meterflow.schemas import REGISTERS
from meterflow.sources.tables import read_readings

# Report instant used by the point-in-time jobs on the bundled history.
DEFAULT_AS_OF = "2026-03-25 18:00:00"


def latest_readings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest stored reading of every meter and sensor at ``as_of`` (inclusive)."""
    return series.latest_reading(read_readings(spark, data_dir), as_of)


def last_n_readings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, n: int = 30) -> DataFrame:
    """Newest ``n`` readings of every meter and sensor at ``as_of``, ``rn`` 1 the newest."""
    return series.last_n_readings(read_readings(spark, data_dir), as_of, n)


def rolling_usage(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """After every reading, the change over its series' last ``n`` readings."""
    return series.rolling_delta(read_readings(spark, data_dir), n)


def register_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point where a cumulative register goes down (meter exchange, reset)."""
    readings = read_readings(spark, data_dir).filter(F.col("sensor").isin(list(REGISTERS)))
    return series.register_resets(readings)


def continuous_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register values made continuous across resets and exchanges."""
    readings = read_readings(spark, data_dir).filter(F.col("sensor").isin(list(REGISTERS)))
    return series.continuous_registers(readings)


def sensor_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max minus min of every stored sensor per meter over all stored readings."""
    return ranges.sensor_range(read_readings(spark, data_dir))


def daily_range(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Max minus min per meter, sensor and local day: how much each meter used each day."""
    return ranges.range_per_day(read_readings(spark, data_dir), tz).select(
        "meter_id", "sensor", "day", "value_range"
    )


def calendar_tariff_readings(spark: SparkSession, data_dir: str, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Tariff register the calendar puts in force at every stored poll instant."""
    polls = read_readings(spark, data_dir).select("meter_id", "created_at").distinct()
    return polls.select("meter_id", "created_at", calendar_tariff_code("created_at", tz).alias("tariff"))


def reading_day_fields(spark: SparkSession, data_dir: str, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Local calendar fields of every stored reading: wall time, day, day keys, day bounds."""
    df = read_readings(spark, data_dir).select("meter_id", "created_at", "sensor")
    df = df.withColumn("local_time", local_time("created_at", tz)).withColumn("day", F.to_date("local_time"))
    return df.select(
        "meter_id",
        "created_at",
        "sensor",
        "local_time",
        "day",
        day_key("day").alias("day_key"),
        day_key(F.date_sub("day", 1)).alias("previous_day_key"),
        day_start("day", tz).alias("day_start"),
        day_end("day", tz).alias("day_end"),
    )


def dedupe_readings_value_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings under the legacy key (time, value) without the sensor."""
    return _value_key(read_readings(spark, data_dir)).select(
        "meter_id", "created_at", "value", "seq", "sensor", "day"
    )


def stale_meters(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, max_age_hours: int = 24
) -> DataFrame:
    """Registered meters without a stored reading in the ``max_age_hours`` before ``as_of``.

    Meters never heard from are included with a null ``last_seen``.
    """
    from meterflow.sources.tables import read_table

    meters = read_table(spark, data_dir, "meters").select("meter_id").distinct()
    seen = (
        series.at_or_before(read_readings(spark, data_dir), as_of)
        .groupBy("meter_id")
        .agg(F.max("created_at").alias("last_seen"))
    )
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    return (
        meters.join(seen, "meter_id", "left")
        .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
        .select("meter_id", "last_seen")
    )


# Reference SQL (DuckDB) stating what the jobs above return on the bundled history.

_DEDUPED = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, created_at, sensor ORDER BY seq, value) AS dup
    FROM meter_readings
  ) WHERE dup = 1
)
"""

LATEST_READINGS_SQL = """
SELECT meter_id, sensor, created_at, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, sensor ORDER BY created_at DESC, seq DESC) AS rn
  FROM meter_readings WHERE created_at <= TIMESTAMPTZ '2026-03-25 18:00:00+00'
) WHERE rn = 1
"""

LAST_N_READINGS_SQL = _DEDUPED + """
SELECT meter_id, sensor, CAST(rn AS INTEGER) AS rn, created_at, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, sensor ORDER BY created_at DESC, seq DESC) AS rn
  FROM r WHERE created_at <= TIMESTAMPTZ '2026-03-25 18:00:00+00'
) WHERE rn <= 30
"""

ROLLING_USAGE_SQL = _DEDUPED + """
SELECT * FROM (
  SELECT meter_id, sensor, created_at, seq, value,
         CAST(value - lag(value, 29) OVER (PARTITION BY meter_id, sensor ORDER BY created_at, seq) AS DECIMAL(11,3)) AS usage
  FROM r
) WHERE usage IS NOT NULL
"""

REGISTER_RESETS_SQL = _DEDUPED + """
SELECT meter_id, sensor, created_at, previous_value, value FROM (
  SELECT *, lag(value) OVER (PARTITION BY meter_id, sensor ORDER BY created_at, seq) AS previous_value
  FROM r WHERE sensor IN ('total_power_import_t1_kwh', 'total_power_import_t2_kwh', 'total_gas_m3')
) WHERE value < previous_value
"""

CONTINUOUS_REGISTERS_SQL = _DEDUPED + """
SELECT meter_id, sensor, created_at, value,
       CAST(value + sum(dropped) OVER (PARTITION BY meter_id, sensor ORDER BY created_at, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,3)) AS continuous_value
FROM (
  SELECT *, CASE WHEN value < lag(value) OVER w THEN lag(value) OVER w - value ELSE 0 END AS dropped
  FROM r WHERE sensor IN ('total_power_import_t1_kwh', 'total_power_import_t2_kwh', 'total_gas_m3')
  WINDOW w AS (PARTITION BY meter_id, sensor ORDER BY created_at, seq)
)
"""

SENSOR_RANGE_SQL = """
SELECT meter_id, sensor, CAST(max(value) - min(value) AS DECIMAL(11,3)) AS value_range
FROM meter_readings GROUP BY meter_id, sensor
"""

DAILY_RANGE_SQL = """
SELECT meter_id, sensor, CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(max(value) - min(value) AS DECIMAL(11,3)) AS value_range
FROM meter_readings GROUP BY ALL
"""

CALENDAR_TARIFF_READINGS_SQL = """
SELECT meter_id, created_at,
       CASE WHEN isodow(timezone('Europe/Amsterdam', created_at)) <= 5
             AND hour(timezone('Europe/Amsterdam', created_at)) BETWEEN 7 AND 22 THEN 't2' ELSE 't1' END AS tariff
FROM (SELECT DISTINCT meter_id, created_at FROM meter_readings)
"""

READING_DAY_FIELDS_SQL = """
SELECT meter_id, created_at, sensor, local_time, day,
       strftime(day, '%Y%m%d') AS day_key,
       strftime(day - INTERVAL 1 DAY, '%Y%m%d') AS previous_day_key,
       timezone('Europe/Amsterdam', CAST(day AS TIMESTAMP)) AS day_start,
       timezone('Europe/Amsterdam', CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) AS day_end
FROM (
  SELECT meter_id, created_at, sensor, timezone('Europe/Amsterdam', created_at) AS local_time,
         CAST(timezone('Europe/Amsterdam', created_at) AS DATE) AS day
  FROM meter_readings
)
"""

DEDUPE_READINGS_VALUE_KEY_SQL = """
SELECT meter_id, created_at, value, seq, sensor, day FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, created_at, value
    ORDER BY seq,
             CASE sensor WHEN 'active_power_w' THEN 0 WHEN 'total_power_import_t1_kwh' THEN 1
                         WHEN 'total_power_import_t2_kwh' THEN 2 WHEN 'total_gas_m3' THEN 3 ELSE 4 END,
             sensor) AS k
  FROM meter_readings
) WHERE k = 1
"""

STALE_METERS_SQL = """
SELECT m.meter_id, s.last_seen
FROM (SELECT DISTINCT meter_id FROM meters) m
LEFT JOIN (
  SELECT meter_id, max(created_at) AS last_seen FROM meter_readings
  WHERE created_at <= TIMESTAMPTZ '2026-03-25 18:00:00+00' GROUP BY meter_id
) s USING (meter_id)
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMPTZ '2026-03-24 18:00:00+00'
"""

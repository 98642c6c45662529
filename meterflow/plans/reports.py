"""Notification jobs: power warnings, quarter-hour usage reports, daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import calendar_tariff, local_day
from meterflow.functions.power import DEFAULT_THRESHOLD_KW
from meterflow.operators import episodes, reports
from meterflow.operators.readings import dedupe_readings
from meterflow.schemas import POWER, T1
from meterflow.sources.tables import read_readings, read_table

# Report instants used on the bundled history.
DEFAULT_AS_OF = "2026-03-25 18:00:00"
HOLIDAY_REPORT_AS_OF = "2026-03-20 12:00:00"


def power_warning(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    tz: str = "UTC",
    threshold_kw: float = DEFAULT_THRESHOLD_KW,
) -> DataFrame:
    """Warn per meter when its latest power reading of the day of ``as_of`` exceeds the threshold."""
    readings = read_readings(spark, data_dir)
    # The local day of as_of lies within one UTC day either side: prune the day partitions.
    day = F.to_date(F.lit(as_of))
    readings = readings.filter(F.col("day").between(F.date_sub(day, 1), F.date_add(day, 1)))
    return reports.power_warning(readings, as_of, tz, threshold_kw)


def gas_usage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, n: int = 30) -> DataFrame:
    """Per meter, gas used over its last ``n`` gas readings."""
    return reports.gas_usage(read_readings(spark, data_dir), as_of, n)


def power_usage(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = "UTC", n: int = 30
) -> DataFrame:
    """Per meter, electricity used over the last ``n`` readings of the register in force at ``as_of``."""
    register = calendar_tariff(F.lit(as_of).cast("timestamp"), tz)
    return reports.register_usage(read_readings(spark, data_dir), register, as_of, n)


def usage_report(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, tz: str = "UTC", n: int = 30
) -> DataFrame:
    """Quarter-hour usage report per meter as outbox messages (power always, gas when positive)."""
    readings = read_readings(spark, data_dir)
    at = F.lit(as_of).cast("timestamp")
    power = reports.register_usage(readings, calendar_tariff(at, tz), as_of, n)
    gas = reports.gas_usage(readings, as_of, n)
    return reports.usage_messages(power, gas, at)


def usage_report_with_holidays(
    spark: SparkSession, data_dir: str, as_of: str = HOLIDAY_REPORT_AS_OF, tz: str = "UTC", n: int = 30
) -> DataFrame:
    """The usage report with public holidays off-peak all day when choosing the power register.

    The holiday calendar is a short fixed list; it is reduced to one row (is
    the report day a holiday?) and broadcast to pick the register.
    """
    readings = read_readings(spark, data_dir)
    at = F.lit(as_of).cast("timestamp")
    holiday_hit = (
        read_table(spark, data_dir, "holidays")
        .filter(F.col("holiday_date") == local_day(at, tz))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    register = holiday_hit.select(
        F.when(F.col("hits") > 0, F.lit(T1)).otherwise(calendar_tariff(at, tz)).alias("register")
    )
    chosen = readings.join(F.broadcast(register), F.col("sensor") == F.col("register"), "left_semi")
    power = reports.register_usage(chosen, F.col("sensor"), as_of, n)
    gas = reports.gas_usage(readings, as_of, n)
    return reports.usage_messages(power, gas, at)


def daily_report(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Per meter and local day, the range of every stored sensor as one JSON message."""
    return reports.daily_report(read_readings(spark, data_dir), tz)


def high_power_readings(
    spark: SparkSession, data_dir: str, threshold_kw: float = DEFAULT_THRESHOLD_KW
) -> DataFrame:
    """Every stored power reading above the threshold after truncation to whole watts."""
    power = dedupe_readings(read_readings(spark, data_dir).filter(F.col("sensor") == POWER))
    return reports.above_threshold(reports.power_kw(power), threshold_kw).select("meter_id", "created_at", "kw")


def _high_power(spark: SparkSession, data_dir: str, threshold_kw: float) -> DataFrame:
    power = dedupe_readings(read_readings(spark, data_dir).filter(F.col("sensor") == POWER))
    return reports.power_kw(power).withColumn("high", F.col("kw") > F.lit(float(threshold_kw)))


def high_power_episodes(
    spark: SparkSession, data_dir: str, threshold_kw: float = DEFAULT_THRESHOLD_KW
) -> DataFrame:
    """Unbroken runs of consecutive power readings above the threshold, per meter."""
    power = _high_power(spark, data_dir, threshold_kw).select("meter_id", "created_at", "seq", "kw", "high")
    return episodes.high_power_episodes(power).select("meter_id", "start_at", "end_at", "readings", "max_kw")


def warning_cooldown(
    spark: SparkSession,
    data_dir: str,
    threshold_kw: float = DEFAULT_THRESHOLD_KW,
    cooldown_minutes: int = 15,
) -> DataFrame:
    """Power warnings over all history with a cooldown: none within ``cooldown`` of the last one sent."""
    from meterflow.sources.store import discard, stage

    high = _high_power(spark, data_dir, threshold_kw).filter(F.col("high"))
    sent = episodes.warning_cooldown(
        high.select("meter_id", "created_at", "seq", "kw"),
        cooldown_minutes,
        lambda df: stage(df, "cooldown"),
        discard,
    )
    return sent.select("meter_id", F.col("created_at").alias("reported_at"), "kw")


def usage_reports_backfill(spark: SparkSession, data_dir: str, tz: str = "UTC", n: int = 30) -> DataFrame:
    """The quarter-hour usage report for every meter at every past quarter hour it reported in."""
    return reports.usage_reports_backfill(read_readings(spark, data_dir), tz, n)


# Reference SQL (DuckDB) stating what the jobs above return on the bundled history.

_DEDUPED = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, created_at, sensor ORDER BY seq, value) AS dup
    FROM meter_readings
  ) WHERE dup = 1
)
"""

POWER_WARNING_SQL = """
SELECT meter_id, TIMESTAMPTZ '2026-03-25 18:00:00+00' AS reported_at, 'power_consumed' AS channel,
       'Geregistreerd actief verbruik: ' || CAST(trunc(value) / 1000.0 AS DOUBLE) || ' KWh' AS content
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY created_at DESC, seq DESC) AS rn
  FROM meter_readings
  WHERE sensor = 'active_power_w' AND created_at <= TIMESTAMPTZ '2026-03-25 18:00:00+00'
    AND CAST(timezone('UTC', created_at) AS DATE) = DATE '2026-03-25'
) WHERE rn = 1 AND CAST(trunc(value) AS DOUBLE) / 1000.0 > 1.0
"""

_LAST30 = _DEDUPED + """
, ranked AS (
  SELECT meter_id, sensor, value,
         row_number() OVER (PARTITION BY meter_id, sensor ORDER BY created_at DESC, seq DESC) AS rn
  FROM r WHERE created_at <= TIMESTAMPTZ '{as_of}+00'
), usage AS (
  SELECT meter_id, sensor,
         CAST(max(CASE WHEN rn = 1 THEN value END) - max(CASE WHEN rn = 30 THEN value END) AS DECIMAL(11,3)) AS usage
  FROM ranked GROUP BY meter_id, sensor HAVING max(CASE WHEN rn = 30 THEN value END) IS NOT NULL
)
"""

GAS_USAGE_SQL = _LAST30.format(as_of="2026-03-25 18:00:00") + """
SELECT meter_id, usage FROM usage WHERE sensor = 'total_gas_m3'
"""

# 2026-03-25 18:00 UTC is a Wednesday at 18:00: the peak register is in force.
POWER_USAGE_SQL = _LAST30.format(as_of="2026-03-25 18:00:00") + """
SELECT meter_id, sensor, usage FROM usage WHERE sensor = 'total_power_import_t2_kwh'
"""

_USAGE_MESSAGES = """
SELECT meter_id, TIMESTAMPTZ '{as_of}+00' AS reported_at, 'warn_power' AS channel,
       CAST(usage AS DOUBLE) || ' KWh verbruikt in 15 minuten' AS content
FROM usage WHERE sensor = '{register}'
UNION ALL
SELECT meter_id, TIMESTAMPTZ '{as_of}+00', 'warn_gas', CAST(usage AS DOUBLE) || ' m3 verbruikt in 15 minuten'
FROM usage WHERE sensor = 'total_gas_m3' AND usage > 0
"""

USAGE_REPORT_SQL = _LAST30.format(as_of="2026-03-25 18:00:00") + _USAGE_MESSAGES.format(
    as_of="2026-03-25 18:00:00", register="total_power_import_t2_kwh"
)

USAGE_REPORT_WITH_HOLIDAYS_SQL = (
    _LAST30.format(as_of="2026-03-20 12:00:00")
    + """
, chosen AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM holidays WHERE holiday_date = DATE '2026-03-20')
              THEN 'total_power_import_t1_kwh' ELSE 'total_power_import_t2_kwh' END AS register
)
SELECT meter_id, TIMESTAMPTZ '2026-03-20 12:00:00+00' AS reported_at, 'warn_power' AS channel,
       CAST(usage AS DOUBLE) || ' KWh verbruikt in 15 minuten' AS content
FROM usage WHERE sensor = (SELECT register FROM chosen)
UNION ALL
SELECT meter_id, TIMESTAMPTZ '2026-03-20 12:00:00+00', 'warn_gas', CAST(usage AS DOUBLE) || ' m3 verbruikt in 15 minuten'
FROM usage WHERE sensor = 'total_gas_m3' AND usage > 0
"""
)

DAILY_REPORT_SQL = """
SELECT meter_id, timezone('UTC', CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) AS reported_at, 'daily_stats' AS channel,
       '{' || string_agg('"' || sensor || '":' || CAST(value_range AS VARCHAR), ',' ORDER BY sensor) || '}' AS content
FROM (
  SELECT meter_id, sensor, CAST(timezone('UTC', created_at) AS DATE) AS day,
         CAST(max(value) - min(value) AS DECIMAL(11,3)) AS value_range
  FROM meter_readings GROUP BY ALL
) GROUP BY meter_id, day
"""

HIGH_POWER_READINGS_SQL = _DEDUPED + """
SELECT meter_id, created_at, CAST(trunc(value) AS DOUBLE) / 1000.0 AS kw
FROM r
WHERE sensor = 'active_power_w' AND CAST(trunc(value) AS DOUBLE) / 1000.0 > 1.0
"""

HIGH_POWER_EPISODES_SQL = _DEDUPED + """
, p AS (
  SELECT meter_id, created_at, CAST(trunc(value) AS DOUBLE) / 1000.0 AS kw,
         row_number() OVER (PARTITION BY meter_id ORDER BY created_at, seq) AS pos
  FROM r WHERE sensor = 'active_power_w'
), h AS (
  SELECT *, pos - row_number() OVER (PARTITION BY meter_id ORDER BY created_at) AS run FROM p WHERE kw > 1.0
)
SELECT meter_id, min(created_at) AS start_at, max(created_at) AS end_at, count(*) AS readings, max(kw) AS max_kw
FROM h GROUP BY meter_id, run
"""

WARNING_COOLDOWN_SQL = """
WITH RECURSIVE r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, created_at, sensor ORDER BY seq, value) AS dup
    FROM meter_readings
  ) WHERE dup = 1
), c AS (
  SELECT meter_id, created_at, CAST(trunc(value) AS DOUBLE) / 1000.0 AS kw,
         row_number() OVER (PARTITION BY meter_id ORDER BY created_at) AS idx
  FROM r WHERE sensor = 'active_power_w' AND CAST(trunc(value) AS DOUBLE) / 1000.0 > 1.0
), nxt AS (
  SELECT a.meter_id, a.idx, min(b.idx) AS nxt
  FROM c a LEFT JOIN c b ON a.meter_id = b.meter_id AND b.created_at >= a.created_at + INTERVAL 15 MINUTE
  GROUP BY a.meter_id, a.idx
), sent AS (
  SELECT meter_id, idx FROM c WHERE idx = 1
  UNION ALL
  SELECT n.meter_id, n.nxt FROM sent s JOIN nxt n ON n.meter_id = s.meter_id AND n.idx = s.idx
  WHERE n.nxt IS NOT NULL
)
SELECT c.meter_id, c.created_at AS reported_at, c.kw FROM c JOIN sent USING (meter_id, idx)
"""

USAGE_REPORTS_BACKFILL_SQL = _DEDUPED + """
, q AS (
  SELECT DISTINCT meter_id, to_timestamp(ceil(epoch(created_at) / 900) * 900) AS b FROM meter_readings
), want AS (
  SELECT meter_id, b, CASE WHEN isodow(timezone('UTC', b)) <= 5 AND hour(timezone('UTC', b)) BETWEEN 7 AND 22
                           THEN 'total_power_import_t2_kwh' ELSE 'total_power_import_t1_kwh' END AS sensor FROM q
  UNION ALL
  SELECT meter_id, b, 'total_gas_m3' FROM q
), s AS (
  SELECT meter_id, sensor, created_at, value,
         row_number() OVER (PARTITION BY meter_id, sensor ORDER BY created_at, seq) AS pos
  FROM r WHERE sensor IN ('total_power_import_t1_kwh', 'total_power_import_t2_kwh', 'total_gas_m3')
), looked AS (
  SELECT w.meter_id, w.b, w.sensor, s.pos, s.value AS v_new
  FROM want w ASOF JOIN s ON w.meter_id = s.meter_id AND w.sensor = s.sensor AND w.b >= s.created_at
), usage AS (
  SELECT l.meter_id, l.b, l.sensor, CAST(l.v_new - o.value AS DECIMAL(11,3)) AS usage
  FROM looked l JOIN s o ON o.meter_id = l.meter_id AND o.sensor = l.sensor AND o.pos = l.pos - 29
)
SELECT meter_id, b AS reported_at, 'warn_power' AS channel,
       CAST(usage AS DOUBLE) || ' KWh verbruikt in 15 minuten' AS content
FROM usage WHERE sensor <> 'total_gas_m3'
UNION ALL
SELECT meter_id, b, 'warn_gas', CAST(usage AS DOUBLE) || ' m3 verbruikt in 15 minuten'
FROM usage WHERE sensor = 'total_gas_m3' AND usage > 0
"""

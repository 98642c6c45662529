"""Delivery quality of the landed snapshots: copies, lateness, gaps, refusals.

These jobs read ``meter_snapshots`` (one row per delivery, in landing order)
and report on the feed itself rather than on energy use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import calendar_tariff_code, local_day, reading_time
from meterflow.functions.payload import reported_tariff, with_tariff_code
from meterflow.operators import ingest
from meterflow.sources.tables import read_readings, read_snapshots, read_table, table_path


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.spread(read_snapshots(spark, table_path(data_dir, "meter_snapshots")))


def _seconds_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots delivered more than once, with delivery count, distinct payloads and landing span."""
    raw = _snapshots(spark, data_dir)
    return (
        raw.groupBy("meter_id", "seq", "polled_at")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.countDistinct(F.sha2("payload", 256)) + F.max(F.col("payload").isNull().cast("int"))).alias("payloads"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Per meter and UTC day of polling, deliveries that landed more than ``max_delay`` late."""
    raw = _snapshots(spark, data_dir).filter(F.col("polled_at").isNotNull())
    delay = _seconds_between(F.col("polled_at"), F.col("landed_at"))
    return (
        raw.withColumn("_delay", delay)
        .filter(F.col("_delay") > F.lit(float(max_delay_seconds)))
        .groupBy("meter_id", F.to_date("polled_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("late"), F.max("_delay").alias("max_delay_seconds"))
    )


def polling_gaps(spark: SparkSession, data_dir: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Silences of at least ``min_gap_hours`` between consecutive polls of a meter.

    Consecutive polls are paired inside each (meter, UTC day) window, and
    across days from a per-day roll-up of first and last polls, so no window
    spans a meter's whole history.
    """
    polls = (
        _snapshots(spark, data_dir)
        .filter(F.col("polled_at").isNotNull())
        .select("meter_id", "polled_at")
        .distinct()
        .withColumn("_day", F.to_date("polled_at"))
    )
    in_day = Window.partitionBy("meter_id", "_day").orderBy("polled_at")
    within = polls.select(
        "meter_id", F.lag("polled_at").over(in_day).alias("gap_start"), F.col("polled_at").alias("gap_end")
    )
    days = polls.groupBy("meter_id", "_day").agg(F.min("polled_at").alias("_first"), F.max("polled_at").alias("_last"))
    by_day = Window.partitionBy("meter_id").orderBy("_day")
    across = days.select(
        "meter_id", F.lag("_last").over(by_day).alias("gap_start"), F.col("_first").alias("gap_end")
    )
    gaps = within.unionByName(across).filter(F.col("gap_start").isNotNull())
    seconds = _seconds_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.withColumn("gap_seconds", seconds).filter(F.col("gap_seconds") >= F.lit(min_gap_hours * 3600.0))


def unknown_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters delivering snapshots that are missing from the registry."""
    per_meter = (
        _snapshots(spark, data_dir)
        .groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    registry = read_table(spark, data_dir, "meters").select("meter_id")
    return per_meter.join(registry, "meter_id", "left_anti")


def distinct_meters_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters delivering per UTC day (HyperLogLog++), with exact delivery counts."""
    raw = _snapshots(spark, data_dir).filter(F.col("polled_at").isNotNull())
    return raw.groupBy(F.to_date("polled_at").alias("day")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters"), F.count(F.lit(1)).alias("deliveries")
    )


def daily_ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC day, distinct polls delivered versus distinct poll instants stored."""
    delivered = (
        _snapshots(spark, data_dir)
        .filter(F.col("polled_at").isNotNull())
        .select("meter_id", F.to_date("polled_at").alias("day"), "seq", "polled_at")
        .distinct()
        .groupBy("meter_id", "day")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    stored = (
        read_readings(spark, data_dir)
        .select("meter_id", "day", "created_at")
        .distinct()
        .groupBy("meter_id", "day")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    return delivered.join(stored, ["meter_id", "day"], "full").select(
        "meter_id",
        "day",
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    )


def _tariff_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``landed_at`` and ``code`` of each ``(meter_id, seq, polled_at)``, from the first landed delivery with a usable code.

    Only a snapshot without any code of 1 or 2 takes another delivery's.  The code is read
    before the shuffle, so payloads don't travel.
    """
    codes = with_tariff_code(_snapshots(spark, data_dir), name="code")
    useless = ~F.coalesce(F.col("code").isin(1.0, 2.0), F.lit(False))
    first = codes.groupBy("meter_id", "seq", "polled_at").agg(F.min(F.struct(useless.alias("useless"), "landed_at", "code")).alias("first"))
    return first.select("meter_id", "seq", "polled_at", "first.landed_at", "first.code")


def reported_tariff_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tariff each snapshot reports, read as off-peak ``t1`` or peak ``t2``."""
    snaps = _tariff_codes(spark, data_dir)
    return snaps.select("meter_id", "seq", "polled_at", reported_tariff("code").alias("reported_tariff"))


def tariff_mismatch(spark: SparkSession, data_dir: str, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Per meter and local day, snapshots whose reported tariff disagrees with the calendar."""
    reported = F.when(F.col("code") == 1.0, F.lit("t1")).when(F.col("code") == 2.0, F.lit("t2"))
    return (
        _tariff_codes(spark, data_dir)
        .withColumn("_at", reading_time("polled_at", "landed_at"))
        .withColumn("_reported", reported)
        .withColumn("_mismatch", (F.col("_reported") != calendar_tariff_code("_at", tz)).cast("long"))
        .groupBy("meter_id", local_day("_at", tz).alias("day"))
        .agg(F.count("_reported").alias("snapshots"), F.sum("_mismatch").alias("mismatches"))
        .filter(F.col("snapshots") > 0)
    )


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused snapshot and refused value among landed snapshots, with its reason."""
    rejects = ingest.snapshot_rejects(_snapshots(spark, data_dir))
    return rejects.select("meter_id", "seq", "polled_at", "sensor", "raw_value", "reason")


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused snapshots and values per UTC day of first landing and reason."""
    rejects = ingest.snapshot_rejects(_snapshots(spark, data_dir))
    return rejects.groupBy(F.to_date("landed_at").alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects"))


# Reference SQL (DuckDB) stating what the jobs above return.

DUPLICATE_SNAPSHOTS_SQL = """
SELECT meter_id, seq, polled_at, count(*) AS deliveries,
       count(DISTINCT payload) + max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS payloads,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM meter_snapshots GROUP BY meter_id, seq, polled_at HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT meter_id, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS late,
       max(epoch_us(landed_at) - epoch_us(polled_at)) / 1e6 AS max_delay_seconds
FROM meter_snapshots
WHERE polled_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(polled_at) > CAST(3600000000 AS BIGINT)
GROUP BY ALL
"""

POLLING_GAPS_SQL = """
SELECT meter_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM (
  SELECT meter_id, lag(polled_at) OVER (PARTITION BY meter_id ORDER BY polled_at) AS gap_start, polled_at AS gap_end
  FROM (SELECT DISTINCT meter_id, polled_at FROM meter_snapshots WHERE polled_at IS NOT NULL)
) WHERE epoch_us(gap_end) - epoch_us(gap_start) >= CAST(21600000000 AS BIGINT)
"""

UNKNOWN_METERS_SQL = """
SELECT meter_id, count(*) AS deliveries, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM meter_snapshots WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY meter_id
"""

DAILY_INGEST_COMPLETENESS_SQL = """
WITH d AS (
  SELECT meter_id, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS delivered
  FROM (SELECT DISTINCT meter_id, seq, polled_at FROM meter_snapshots WHERE polled_at IS NOT NULL) GROUP BY ALL
), s AS (
  SELECT meter_id, day, count(DISTINCT created_at) AS stored FROM meter_readings GROUP BY ALL
)
SELECT coalesce(d.meter_id, s.meter_id) AS meter_id, coalesce(d.day, s.day) AS day,
       coalesce(d.delivered, 0) AS delivered, coalesce(s.stored, 0) AS stored
FROM d FULL OUTER JOIN s ON d.meter_id = s.meter_id AND d.day = s.day
"""

# Validation of each configured sensor value, stated in DuckDB's JSON functions.
_CHECKED_VALUES = """
WITH d AS (
  SELECT meter_id, seq, polled_at, payload, min(landed_at) AS landed_at FROM meter_snapshots GROUP BY ALL
), p AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS ok FROM d
), k AS (
  SELECT *, CASE WHEN NOT ok THEN NULL
                 WHEN json_type(payload, '$.active_power_w') IS NULL THEN 'active_power_w'
                 WHEN json_type(payload, '$.total_power_import_t1_kwh') IS NULL THEN 'total_power_import_t1_kwh'
                 WHEN json_type(payload, '$.total_power_import_t2_kwh') IS NULL THEN 'total_power_import_t2_kwh'
                 WHEN json_type(payload, '$.total_gas_m3') IS NULL THEN 'total_gas_m3' END AS missing
  FROM p
), v AS (
  SELECT k.meter_id, k.seq, k.polled_at, k.landed_at, s.sensor,
         CASE WHEN k.ok THEN json_type(k.payload, '$.' || s.sensor) END AS t,
         CASE WHEN k.ok THEN json_extract_string(k.payload, '$.' || s.sensor) END AS raw
  FROM k, (VALUES ('active_power_w'), ('total_power_import_t1_kwh'), ('total_power_import_t2_kwh'), ('total_gas_m3')) s(sensor)
  WHERE k.ok AND k.missing IS NULL
), rejects AS (
  SELECT meter_id, seq, polled_at, CAST(NULL AS VARCHAR) AS sensor, payload AS raw_value, 'malformed_json' AS reason, landed_at
  FROM k WHERE NOT ok
  UNION ALL
  SELECT meter_id, seq, polled_at, missing, NULL, 'missing_key', landed_at FROM k WHERE ok AND missing IS NOT NULL
  UNION ALL
  SELECT meter_id, seq, polled_at, sensor, raw, reason, landed_at FROM (
    SELECT *, CASE
      WHEN t = 'NULL' THEN 'null_value'
      WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE') THEN
        CASE WHEN try_cast(raw AS DECIMAL(10,3)) IS NULL THEN 'out_of_range' END
      WHEN t = 'VARCHAR' THEN
        CASE WHEN NOT regexp_full_match(raw, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'not_numeric'
             WHEN try_cast(raw AS DECIMAL(10,3)) IS NULL THEN 'out_of_range' END
      ELSE 'not_numeric' END AS reason
    FROM v
  ) WHERE reason IS NOT NULL
)
"""

SNAPSHOT_REJECTS_SQL = _CHECKED_VALUES + """
SELECT meter_id, seq, polled_at, sensor, raw_value, reason FROM rejects
"""

TARIFF_MISMATCH_SQL = """
WITH p AS (
  SELECT meter_id, seq, polled_at, landed_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM meter_snapshots
), v AS (
  SELECT *, json_type(payload, '$.active_tariff') AS t, json_extract_string(payload, '$.active_tariff') AS raw FROM p
), c AS (
  SELECT *, CASE WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                   OR (t = 'VARCHAR' AND regexp_full_match(raw, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
                 THEN try_cast(raw AS DOUBLE) END AS code
  FROM v
), one AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, seq, polled_at ORDER BY landed_at, code) AS n FROM c WHERE code IN (1, 2)
), l AS (
  SELECT meter_id, code, timezone('Europe/Amsterdam', coalesce(polled_at, landed_at)) AS t FROM one WHERE n = 1
)
SELECT meter_id, CAST(t AS DATE) AS day, count(*) AS snapshots,
       count(*) FILTER (WHERE code <> CASE WHEN isodow(t) <= 5 AND hour(t) BETWEEN 7 AND 22 THEN 2 ELSE 1 END) AS mismatches
FROM l GROUP BY ALL
"""

REJECT_COUNTS_BY_REASON_SQL = _CHECKED_VALUES + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, reason, count(*) AS rejects FROM rejects GROUP BY ALL
"""

"""Audit of the stored readings against the snapshots they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import reading_time
from meterflow.functions.payload import with_entries, with_payload, with_value_check
from meterflow.operators.ingest import keep_where
from meterflow.sources.tables import read_readings, read_snapshots, table_path

SOURCE = ("meter_id", "seq", "created_at", "sensor")


def source_values(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every usable value of the ``sensors`` in the payloads, once per snapshot and sensor.

    The outer explode keeps Spark from filtering on the payload's keys first, which would parse it again.
    """
    raw = raw.select("meter_id", "seq", reading_time("polled_at", "landed_at").alias("created_at"), "payload")
    entries = with_entries(with_payload(raw)).select("meter_id", "seq", "created_at", F.explode_outer("_entries").alias("sensor", "v"))
    values = with_value_check(entries.join(F.broadcast(sensors), "sensor", "left_semi"), "v")
    return keep_where(values, F.col("value").isNotNull()).select(*SOURCE, F.col("value").alias("source")).distinct()


def audit_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings whose snapshot holds another value (``value_differs``) or no usable one (``no_source``).

    Copies of a stored reading are listed once, with their number.  Snapshots
    are reduced to their values before they are matched, so no payload is shuffled.
    """
    readings = read_readings(spark, data_dir)
    stored = readings.groupBy(*SOURCE, "value").agg(F.count("*").alias("copies"))
    sources = source_values(read_snapshots(spark, table_path(data_dir, "meter_snapshots")), readings.select("sensor").distinct())
    matched = stored.join(sources, list(SOURCE), "left")
    judged = matched.groupBy(*SOURCE, "value", "copies").agg(
        F.min("source").alias("source_value"), F.coalesce(F.bool_or(F.col("source") == F.col("value")), F.lit(False)).alias("found")
    )
    reason = F.when(F.col("source_value").isNull(), "no_source").otherwise("value_differs")
    return judged.where("not found").select(*SOURCE, "value", reason.alias("reason"), "source_value", "copies")


# Reference SQL (DuckDB) stating what the job above returns.

AUDIT_STORED_READINGS_SQL = """
WITH stored AS (
  SELECT meter_id, seq, created_at, sensor, value, count(*) AS copies FROM meter_readings GROUP BY ALL
), objects AS (
  SELECT meter_id, seq, date_trunc('second', coalesce(polled_at, landed_at)) AS created_at, payload FROM meter_snapshots
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
), found AS (
  SELECT s.*, json_type(o.payload, '$.' || s.sensor) AS t, json_extract_string(o.payload, '$.' || s.sensor) AS text
  FROM stored s LEFT JOIN objects o USING (meter_id, seq, created_at)
), sources AS (
  SELECT *, CASE
      WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE') THEN try_cast(text AS DECIMAL(10,3))
      WHEN t = 'VARCHAR' AND regexp_full_match(text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN try_cast(text AS DECIMAL(10,3))
    END AS source
  FROM found
)
SELECT meter_id, seq, created_at, sensor, value,
       CASE WHEN min(source) IS NULL THEN 'no_source' ELSE 'value_differs' END AS reason, min(source) AS source_value, copies
FROM sources GROUP BY meter_id, seq, created_at, sensor, value, copies
HAVING NOT coalesce(bool_or(source = value), false)
"""

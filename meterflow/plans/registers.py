"""Register use across meter exchanges: per day, net of feed-in, and as a regular quarter-hour series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import local_day
from meterflow.operators.exchanges import exchange_steps, over_quarters
from meterflow.operators.ingest import separate_readings
from meterflow.operators.readings import SERIES
from meterflow.schemas import EXPORT_REGISTERS, GAS, POWER_REGISTERS, SUM_TYPE
from meterflow.sources.store import stage
from meterflow.sources.tables import read_readings, read_snapshots, table_path


def register_exchange_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use per meter, register and UTC day, with exchanged meters counted from zero, and the exchanges of the day."""
    steps = exchange_steps(read_readings(spark, data_dir))
    return steps.groupBy(*SERIES, F.to_date("created_at").alias("day")).agg(
        F.sum("step").cast(SUM_TYPE).alias("usage"), F.count_if("exchanged").alias("exchanges")
    )


def regular_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity and gas per meter and quarter hour without gaps, whatever the meter's read rate.

    A quarter hour without a reading gets its share of the step that spans it.
    """
    shares = over_quarters(exchange_steps(read_readings(spark, data_dir)))
    gas = F.col("sensor") == GAS
    return shares.groupBy("meter_id", "window_start").agg(
        F.sum(F.when(~gas, F.col("share"))).alias("import_kwh"), F.sum(F.when(gas, F.col("share"))).alias("gas_m3")
    )


def daily_energy_balance(spark: SparkSession, data_dir: str, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Electricity taken from and fed back to the grid per meter and local day, and the net of both.

    The feed-in registers aren't stored as readings, so all registers are read from the landed
    snapshots, each for itself: a meter without feed-in registers still has its import.  Exchanged
    meters count from zero.  A sum without any step is null, and so is its net.
    """
    raw = read_snapshots(spark, table_path(data_dir, "meter_snapshots"))
    registers = [*POWER_REGISTERS, *EXPORT_REGISTERS]
    # The steps need the readings twice; the payloads are parsed once.
    steps = exchange_steps(stage(separate_readings(raw, registers), "registers"), registers)
    fed_back = F.col("sensor").isin(*EXPORT_REGISTERS)
    return steps.groupBy("meter_id", local_day("created_at", tz).alias("day")).agg(
        F.sum(F.when(~fed_back, F.col("step"))).cast(SUM_TYPE).alias("import_kwh"),
        F.sum(F.when(fed_back, F.col("step"))).cast(SUM_TYPE).alias("export_kwh"),
    ).withColumn("net_kwh", F.col("import_kwh") - F.col("export_kwh"))


# Reference SQL (DuckDB) stating what the jobs above return.

_STEPS = """
, p AS (
  SELECT *, lag(value) OVER w AS before, lag(created_at) OVER w AS previous_at
  FROM r WINDOW w AS (PARTITION BY meter_id, sensor ORDER BY created_at)
), steps AS (
  SELECT *, before > 0 AND value * 2 < before AS exchanged,
         CASE WHEN before > 0 AND value * 2 < before THEN value ELSE value - before END AS step
  FROM p WHERE before IS NOT NULL
)
"""

_EXCHANGE_STEPS = """
WITH r AS (
  SELECT * FROM meter_readings
  WHERE sensor IN ('total_power_import_t1_kwh', 'total_power_import_t2_kwh', 'total_gas_m3')
  QUALIFY row_number() OVER (PARTITION BY meter_id, created_at, sensor ORDER BY seq, value) = 1
)
""" + _STEPS

REGISTER_EXCHANGE_USAGE_SQL = _EXCHANGE_STEPS + """
SELECT meter_id, sensor, CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(sum(step) AS DECIMAL(21,3)) AS usage, count(*) FILTER (exchanged) AS exchanges
FROM steps GROUP BY ALL
"""

REGULAR_LOAD_SERIES_SQL = _EXCHANGE_STEPS + """
, spans AS (
  SELECT meter_id, sensor, CAST(step AS DOUBLE) AS step, epoch(previous_at) AS a, epoch(created_at) AS b,
         unnest(range(CAST(floor(epoch(previous_at) / 900) AS BIGINT), CAST(ceil(epoch(created_at) / 900) AS BIGINT))) * 900 AS q
  FROM steps
), shares AS (
  SELECT *, step * (least(b, q + 900) - greatest(a, q)) / (b - a) AS share FROM spans
)
SELECT meter_id, to_timestamp(q) AS window_start, sum(share) FILTER (sensor <> 'total_gas_m3') AS import_kwh,
       sum(share) FILTER (sensor = 'total_gas_m3') AS gas_m3
FROM shares GROUP BY ALL
"""

# DuckDB takes the first value of a key that a payload repeats, the job the last.
DAILY_ENERGY_BALANCE_SQL = """
WITH snapshots AS (
  SELECT *, date_trunc('second', coalesce(polled_at, landed_at)) AS created_at FROM meter_snapshots
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
), found AS (
  SELECT meter_id, seq, created_at, sensor, json_type(payload, '$.' || sensor) AS kind,
         json_extract_string(payload, '$.' || sensor) AS raw
  FROM snapshots, (VALUES ('total_power_import_t1_kwh'), ('total_power_import_t2_kwh'),
                          ('total_power_export_t1_kwh'), ('total_power_export_t2_kwh')) registers(sensor)
), r AS (
  SELECT meter_id, seq, created_at, sensor, try_cast(raw AS DECIMAL(10,3)) AS value FROM found
  WHERE (kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')
         OR kind = 'VARCHAR' AND regexp_full_match(raw, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    AND try_cast(raw AS DECIMAL(10,3)) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meter_id, created_at, sensor ORDER BY seq, value) = 1
)
""" + _STEPS + """
SELECT *, import_kwh - export_kwh AS net_kwh FROM (
  SELECT meter_id, CAST(timezone('Europe/Amsterdam', created_at) AS DATE) AS day,
         CAST(sum(step) FILTER (sensor LIKE '%import%') AS DECIMAL(21,3)) AS import_kwh,
         CAST(sum(step) FILTER (sensor LIKE '%export%') AS DECIMAL(21,3)) AS export_kwh
  FROM steps GROUP BY ALL
)
"""

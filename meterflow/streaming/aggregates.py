"""Stateful streaming aggregates over the readings stream.

* ``daily_range_stream``: watermarked one-day windows, emitted once closed.
* ``latest_readings``: newest reading per series, merged into a table.
* ``quarter_hour_usage_stream``: steps between consecutive readings per
  series, summed per UTC quarter hour once the watermark closes it.
* ``usage_reports_stream``: the quarter-hour usage report per meter at each
  boundary the watermark has passed.

The last two keep per-key state in ``applyInPandasWithState``: only the
last settled reading (or the last ``n`` per register) plus those readings not
yet settled that count at the end of their quarter hour.  State is bounded by
the time not yet settled, not by the history or by how often a meter is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import lru_cache
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterflow.functions.calendar import QUARTER_SECONDS
from meterflow.functions.power import (
    CHANNEL_WARN_GAS,
    CHANNEL_WARN_POWER,
    TEMPLATE_WARN_GAS,
    TEMPLATE_WARN_POWER,
    decimal_text,
)
from meterflow.operators.readings import SERIES
from meterflow.plans.maintenance import write_notifications
from meterflow.schemas import DELTA_TYPE, GAS, REGISTERS, SUM_TYPE, T1, T2
from meterflow.session import ship_package
from meterflow.sources import store
from meterflow.streaming import state_codec
from meterflow.streaming.sources import readings_stream, trigger_kwargs

DEFAULT_TRIGGER = "30 seconds"
QUARTER_US = QUARTER_SECONDS * 1_000_000
# New readings of a key held in memory before those without effect are dropped.
GATHERED_ROWS = 100_000


def _sink(df: DataFrame, sink_path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_kwargs(trigger))
        .start()
    )


# ---------------------------------------------------------------- daily range


def daily_range_stream(readings: DataFrame, tz: str = "UTC", lateness: str = "1 hour") -> DataFrame:
    """Max minus min per series and local day, emitted once event time closes the day.

    For a zone other than UTC the window runs on the local wall clock
    (shifted instants), so local midnights cut the days; add an hour to
    ``lateness`` for zones that switch daylight saving.
    """
    t = F.col("created_at") if tz.upper() == "UTC" else F.from_utc_timestamp("created_at", tz)
    return (
        readings.withColumn("_t", t)
        .withWatermark("_t", lateness)
        .groupBy(*SERIES, F.window("_t", "1 day"))
        .agg((F.max("value") - F.min("value")).cast(DELTA_TYPE).alias("value_range"))
        .select(*SERIES, F.to_date(F.col("window.start")).alias("day"), "value_range")
    )


def stream_daily_range(
    spark: SparkSession,
    readings_path: str,
    sink_path: str,
    checkpoint: str,
    tz: str = "UTC",
    lateness: str = "1 hour",
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    source = readings_stream(spark, readings_path, max_files_per_trigger)
    return _sink(daily_range_stream(source, tz, lateness), sink_path, checkpoint, trigger)


# ------------------------------------------------------------ latest readings

LATEST_BUCKETS = 64


def latest_table_ddl() -> str:
    return (
        "meter_id BIGINT, sensor STRING, created_at TIMESTAMP, seq BIGINT, value DECIMAL(10,3), bucket INT"
    )


def latest_updates(readings: DataFrame) -> DataFrame:
    """Running newest reading per series (update mode: only changed series per batch)."""
    best = F.max(F.struct("created_at", "seq", "value"))
    return readings.groupBy(*SERIES).agg(best.alias("_b")).select(
        *SERIES, F.col("_b.created_at").alias("created_at"), F.col("_b.seq").alias("seq"), F.col("_b.value").alias("value")
    )


def merge_latest(batch: DataFrame, table: str, buckets: int = LATEST_BUCKETS) -> None:
    """Merge changed series into the latest table, rewriting only the touched hash buckets."""
    spark = batch.sparkSession
    changed = batch.withColumn("bucket", F.pmod(F.xxhash64("meter_id"), F.lit(buckets)).cast("int"))
    stored = spark.table(table)
    touched = changed.select("bucket").distinct()
    # Stored rows of changed series compete too: a replayed batch may carry an older version of a series.
    kept = stored.join(touched, "bucket", "left_semi")
    merged = changed.unionByName(kept.select(*changed.columns))
    newest = merged.groupBy(*SERIES, "bucket").agg(F.max(F.struct("created_at", "seq", "value")).alias("_b"))
    rows = newest.select(
        *SERIES, "_b.created_at", "_b.seq", "_b.value", "bucket"
    )
    fixed = store.stage(rows, "latest")
    (
        fixed.select(*spark.table(table).columns)
        .write.option("partitionOverwriteMode", "dynamic")
        .insertInto(table, overwrite=True)
    )
    store.discard(fixed)


def stream_latest_readings(
    spark: SparkSession,
    readings_path: str,
    table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` holding the newest reading per series as readings stream in.

    The newest row per series lives in the checkpointed aggregation state;
    each micro-batch's changed series are merged into the table, which is
    partitioned by a hash bucket of the meter so a merge rewrites only the
    buckets it touches.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({latest_table_ddl()}) USING parquet PARTITIONED BY (bucket)")
    source = readings_stream(spark, readings_path, max_files_per_trigger)
    return (
        latest_updates(source)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: merge_latest(df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )


# --------------------------------------------------------- quarter-hour usage

QUARTER_OUTPUT = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("sensor", StringType()),
        StructField("window_start", TimestampType()),
        StructField("usage", SUM_TYPE),
    ]
)
# Per series: the last settled reading, the settled horizon and the first and last
# pending reading of each quarter hour as JSON [epoch micros, seq, value text].
QUARTER_STATE = StructType(
    [
        StructField("last_at", LongType()),
        StructField("last_value", StringType()),
        StructField("settled_to", LongType()),
        StructField("pending", StringType()),
    ]
)


def _units(value: str) -> int:
    return int(Decimal(value).scaleb(3))


def _decimal(units: int) -> Decimal:
    return Decimal(units).scaleb(-3)


def _with_units(readings: DataFrame) -> DataFrame:
    """Add the value in thousandths, which pandas holds as integers."""
    return readings.withColumn("units", (F.col("value") * 1000).cast("long"))


def _one_per_time(rows: np.ndarray) -> np.ndarray:
    """Rows ``(register, time, seq, units)`` in order; a repeated register and time keeps the lowest (seq, units)."""
    rows = rows[np.lexsort(rows.T[::-1])]
    repeated = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    return rows[np.append(True, ~repeated)[: len(rows)]]


def _pending_rows(
    pending: list, frames: Iterator[pd.DataFrame], settled_to: int | None, needed: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Pending and new rows that are still ``needed``; others are dropped each time many have gathered."""
    held = [np.array(pending, dtype=np.int64).reshape(-1, 4)]
    count, limit = len(pending), GATHERED_ROWS
    for pdf in frames:
        at = pdf["created_at"].to_numpy("datetime64[us]").astype(np.int64)
        register = pdf["register"].astype("int64") if "register" in pdf else np.zeros_like(at)
        rows = np.column_stack([register, at, pdf["seq"].astype("int64"), pdf["units"].astype("int64")])
        held.append(rows if settled_to is None else rows[rows[:, 1] > settled_to])
        count += len(held[-1])
        if count > limit:
            held = [needed(np.concatenate(held))]
            count = len(held[0])
            limit = max(GATHERED_ROWS, 2 * count)
    return needed(np.concatenate(held))


def quarter_ends(rows: np.ndarray) -> np.ndarray:
    """The first and last reading of each quarter hour: the steps between them add up to their difference."""
    rows = _one_per_time(rows)
    quarter = rows[:, 1] // QUARTER_US
    change = quarter[1:] != quarter[:-1]
    return rows[np.append(True, change)[: len(rows)] | np.append(change, True)[: len(rows)]]


def quarter_state_fn(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    meter_id, sensor = key
    if state.exists:
        last_at, last_value, settled_to, pending_json = state.get
        last_value = _units(last_value) if last_value is not None else None
        stored = [(0, t, s, _units(v)) for t, s, v in state_codec.loads(pending_json, [])]
    else:
        last_at, last_value, settled_to, stored = None, None, None, []
    pending = _pending_rows(stored, frames, settled_to, quarter_ends)
    wm = state_codec.watermark_micros(state)
    sums: dict[int, int] = {}
    if wm is not None:
        horizon = (wm // QUARTER_US) * QUARTER_US  # quarters ending at or before the watermark
        closed = pending[:, 1] < horizon
        for _, t, _, value in pending[closed].tolist():
            if last_value is not None:
                q = (t // QUARTER_US) * QUARTER_US
                sums[q] = sums.get(q, 0) + (value - last_value)
            last_at, last_value = t, value
        pending = pending[~closed]
        settled_to = horizon - 1 if settled_to is None else max(settled_to, horizon - 1)
    state.update(
        (
            last_at,
            None if last_value is None else str(_decimal(last_value)),
            settled_to,
            state_codec.dumps([[t, s, str(_decimal(v))] for _, t, s, v in pending.tolist()]),
        )
    )
    if len(pending):
        first = int(pending[0, 1])
        state_codec.set_timeout(state, (first // QUARTER_US + 1) * QUARTER_US)
    if sums:
        qs = sorted(sums)
        yield pd.DataFrame(
            {
                "meter_id": [meter_id] * len(qs),
                "sensor": [sensor] * len(qs),
                "window_start": state_codec.timestamps(qs),
                "usage": [_decimal(sums[q]) for q in qs],
            }
        )


def quarter_hour_usage_stream(readings: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Register steps per series summed per UTC quarter hour, emitted once the quarter is closed."""
    regs = readings.filter(F.col("sensor").isin(list(REGISTERS)))
    regs = _with_units(regs).select(*SERIES, "created_at", "seq", "units")
    return (
        regs.withWatermark("created_at", lateness)
        .groupBy(*SERIES)
        .applyInPandasWithState(
            quarter_state_fn, QUARTER_OUTPUT, QUARTER_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def stream_quarter_hour_usage(
    spark: SparkSession,
    readings_path: str,
    sink_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    ship_package(spark)
    source = readings_stream(spark, readings_path, max_files_per_trigger)
    return _sink(quarter_hour_usage_stream(source, lateness), sink_path, checkpoint, trigger)


# ------------------------------------------------------------ usage reports

REPORT_OUTPUT = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("reported_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("content", StringType()),
    ]
)
# Per meter: the newest n settled values of each register, the settled horizon
# and, for each boundary, the newest n pending readings of each register and one
# of any other sensor, all as JSON.
REPORT_STATE = StructType(
    [
        StructField("history", StringType()),
        StructField("settled_to", LongType()),
        StructField("pending", StringType()),
    ]
)


@lru_cache(maxsize=100_000)
def _is_peak(t_us: int, zone: ZoneInfo) -> bool:
    local = dt.datetime.fromtimestamp(t_us / 1_000_000, tz=dt.timezone.utc).astimezone(zone)
    return local.weekday() < 5 and 7 <= local.hour <= 22


def boundaries(times: np.ndarray) -> np.ndarray:
    """The quarter-hour boundary b of each time t in (b - 15 min, b]."""
    return -(-times // QUARTER_US) * QUARTER_US


def newest_due(rows: np.ndarray, n: int) -> np.ndarray:
    """The newest ``n`` readings of each register up to each boundary, and one of the other sensors (register 0)."""
    rows = _one_per_time(rows)
    due = boundaries(rows[:, 1])
    change = (due[1:] != due[:-1]) | (rows[1:, 0] != rows[:-1, 0])
    ends = np.flatnonzero(np.append(change, True)[: len(rows)])
    place = np.arange(len(rows))
    newer = ends[np.searchsorted(ends, place)] - place
    return rows[newer < np.where(rows[:, 0] > 0, n, 1)]


def report_state_fn(n: int, tz: str):
    zone = ZoneInfo(tz)
    names = ("", *REGISTERS)
    numbers = {name: i for i, name in enumerate(names)}

    def fn(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (meter_id,) = key
        if state.exists:
            history_json, settled_to, pending_json = state.get
            history = {s: [_units(v) for v in vals] for s, vals in state_codec.loads(history_json, {}).items()}
            stored = [(numbers.get(s, 0), t, q, _units(v)) for s, t, q, v in state_codec.loads(pending_json, [])]
        else:
            history, settled_to, stored = {}, None, []
        pending = _pending_rows(stored, frames, settled_to, lambda rows: newest_due(rows, n))
        wm = state_codec.watermark_micros(state)
        rows = []
        if wm is not None:
            horizon = (wm // QUARTER_US) * QUARTER_US  # boundaries b <= watermark
            passed = boundaries(pending[:, 1]) <= horizon
            due: dict[int, list] = {}
            for (register, _, _, value), b in zip(pending[passed].tolist(), boundaries(pending[passed, 1]).tolist()):
                due.setdefault(b, []).append((register, value))
            pending = pending[~passed]
            for b in sorted(due):
                for register, value in due[b]:
                    if register:
                        hist = history.setdefault(names[register], [])
                        hist.append(value)
                        del hist[:-n]
                power = history.get(T2 if _is_peak(b, zone) else T1, [])
                if len(power) >= n:
                    usage = _decimal(power[-1] - power[-n])
                    rows.append((b, CHANNEL_WARN_POWER, TEMPLATE_WARN_POWER % decimal_text(usage)))
                gas = history.get(GAS, [])
                if len(gas) >= n and gas[-1] - gas[-n] > 0:
                    rows.append((b, CHANNEL_WARN_GAS, TEMPLATE_WARN_GAS % decimal_text(_decimal(gas[-1] - gas[-n]))))
            settled_to = horizon if settled_to is None else max(settled_to, horizon)
        state.update(
            (
                state_codec.dumps({s: [str(_decimal(v)) for v in vals] for s, vals in history.items()}),
                settled_to,
                state_codec.dumps([[names[r], t, q, str(_decimal(v))] for r, t, q, v in pending.tolist()]),
            )
        )
        if len(pending):
            first = int(pending[:, 1].min())
            state_codec.set_timeout(state, -(-first // QUARTER_US) * QUARTER_US)
        if rows:
            yield pd.DataFrame(
                {
                    "meter_id": [meter_id] * len(rows),
                    "reported_at": state_codec.timestamps([r[0] for r in rows]),
                    "channel": [r[1] for r in rows],
                    "content": [r[2] for r in rows],
                }
            )

    return fn


def usage_reports_stream(readings: DataFrame, tz: str = "UTC", n: int = 30, lateness: str = "1 hour") -> DataFrame:
    """The quarter-hour usage report per meter at every boundary the watermark has passed."""
    register = F.coalesce(F.array_position(F.array(*map(F.lit, REGISTERS)), F.col("sensor")), F.lit(0))
    return (
        _with_units(readings)
        .select("meter_id", register.alias("register"), "created_at", "seq", "units")
        .withWatermark("created_at", lateness)
        .groupBy("meter_id")
        .applyInPandasWithState(
            report_state_fn(n, tz), REPORT_OUTPUT, REPORT_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def stream_usage_reports(
    spark: SparkSession,
    readings_path: str,
    outbox_table: str,
    checkpoint: str,
    tz: str = "UTC",
    n: int = 30,
    lateness: str = "1 hour",
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every meter's usage reports to the outbox as event time passes each quarter hour.

    Messages already in the outbox are skipped, so a micro-batch that is
    repeated after a restart sends nothing twice.
    """
    ship_package(spark)
    store.create_outbox_table(spark, outbox_table)
    source = readings_stream(spark, readings_path, max_files_per_trigger)
    return (
        usage_reports_stream(source, tz, n, lateness)
        .writeStream.foreachBatch(lambda df, _id: store.discard(write_notifications(df.sparkSession, df, outbox_table)))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )

"""Snapshot ingest: landed JSON snapshots to validated narrow readings and rejects.

The payload is parsed once per delivery; the configured sensors are
exploded into one row each and validated by a single set of expressions.
All of it stays in JVM expressions, without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import reading_time
from meterflow.functions.payload import (
    MALFORMED_JSON,
    MISSING_KEY,
    value_of,
    with_entries,
    with_payload,
    with_sensor_entries,
    with_value_check,
)
from meterflow.operators.readings import dedupe_readings
from meterflow.schemas import DEFAULT_SENSORS, READING_COLUMNS
from meterflow.sources.store import stage

READING_KEY = ("meter_id", "created_at", "sensor")


def checked_snapshots(raw: DataFrame, sensors: Sequence[str] = DEFAULT_SENSORS) -> DataFrame:
    """Deliveries exploded into one row per configured sensor plus one for the snapshot itself.

    Each row carries ``created_at`` and ``_x``, a struct ``(part, sensor, v,
    refusal)``: ``part`` is ``value`` for a sensor (``v`` its variant value)
    or ``snapshot``; ``refusal`` is ``malformed_json`` or ``missing_key``
    when the snapshot is refused whole (``sensor`` then names the first
    missing key).  Later filters test fields of ``_x``, produced by the
    explode, so Spark cannot push them below it and re-parse the payload.
    """
    d = with_sensor_entries(with_payload(raw), sensors)
    refusal = F.when(F.col("_v").isNull(), F.lit(MALFORMED_JSON)).when(
        F.col("missing_sensor").isNotNull(), F.lit(MISSING_KEY)
    )
    d = d.withColumn("_refusal", refusal)
    parts = [
        F.struct(
            F.lit("value").alias("part"),
            F.lit(k).alias("sensor"),
            F.col("_vals")[i].alias("v"),
            F.col("_refusal").alias("refusal"),
        )
        for i, k in enumerate(sensors)
    ]
    parts = [p.withField("raw", F.lit(None).cast("string")) for p in parts]
    parts.append(
        F.struct(
            F.lit("snapshot").alias("part"),
            F.col("missing_sensor").alias("sensor"),
            F.lit(None).cast("variant").alias("v"),
            F.col("_refusal").alias("refusal"),
            # The payload travels only with a malformed snapshot's own row.
            F.when(F.col("_refusal") == MALFORMED_JSON, F.col("payload")).alias("raw"),
        )
    )
    return (
        d.withColumn("created_at", reading_time("polled_at", "landed_at"))
        .withColumn("_x", F.explode(F.array(*parts)))
        .drop("_v", "_vals", "_refusal", "missing_sensor", "payload")
    )


def configured_snapshots(raw: DataFrame, sensors: str) -> DataFrame:
    """``checked_snapshots`` where every delivery has its own list of sensor names, in column ``sensors``."""
    d = with_entries(with_payload(raw))
    values = F.transform(sensors, lambda k: F.struct(k.alias("sensor"), value_of(F.col("_entries"), k).alias("v")))
    d = d.withColumn("_vals", values)
    missing = F.get(F.filter("_vals", lambda e: e["v"].isNull()), F.lit(0))["sensor"]
    d = d.withColumn("missing_sensor", missing).withColumn(
        "_refusal",
        F.when(F.col("_v").isNull(), F.lit(MALFORMED_JSON)).when(F.col("missing_sensor").isNotNull(), F.lit(MISSING_KEY)),
    )

    def part(kind: str, sensor: Column, v: Column, text: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("part"), sensor.alias("sensor"), v.alias("v"), F.col("_refusal").alias("refusal"), text.alias("raw")
        )

    none = F.lit(None).cast("string")
    whole = part("snapshot", F.col("missing_sensor"), F.lit(None).cast("variant"), F.when(F.col("_refusal") == MALFORMED_JSON, F.col("payload")))
    parts = F.concat(F.transform("_vals", lambda e: part("value", e["sensor"], e["v"], none)), F.array(whole))
    return (
        d.withColumn("created_at", reading_time("polled_at", "landed_at"))
        .withColumn("_x", F.explode(parts))
        .drop("_v", "_entries", "_vals", "_refusal", "missing_sensor", "payload", sensors)
    )


def sensor_rows(checked: DataFrame) -> DataFrame:
    """One validated row per configured sensor of every snapshot not refused whole."""
    rows = checked.filter((F.col("_x.part") == "value") & F.col("_x.refusal").isNull())
    rows = rows.withColumn("sensor", F.col("_x.sensor")).withColumn("v", F.col("_x.v")).drop("_x")
    return with_value_check(rows, "v")


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, tested on the output of an explode.

    A plain ``filter`` on a column computed from the payload would be pushed
    below the projections that compute it, inlining the expressions (and
    the JSON parse) once per reference; a generator output cannot be pushed.
    The array always has one element: for one that may be empty Spark adds a
    filter on its size, which is pushed down in the same way.
    """
    return df.withColumn("_keep", F.explode(F.array(cond))).where("_keep").drop("_keep")


def snapshot_readings(checked: DataFrame) -> DataFrame:
    """Narrow readings of the accepted values (not yet deduplicated)."""
    return keep_where(sensor_rows(checked), F.col("value").isNotNull()).select(
        "meter_id", "seq", "created_at", "sensor", "value", F.to_date("created_at").alias("day")
    )


def snapshot_rejects(raw: DataFrame, sensors: Sequence[str] = DEFAULT_SENSORS) -> DataFrame:
    """Refused snapshots and values of landed snapshots; see ``refused_input``."""
    return refused_input(checked_snapshots(with_payload_hash(raw), sensors))


def with_payload_hash(raw: DataFrame) -> DataFrame:
    return raw.withColumn("payload_hash", F.xxhash64("payload"))


def refused_input(checked: DataFrame) -> DataFrame:
    """Refused snapshots (one row each) and refused values (one row per value); see ``refusals``."""
    return refusals(checked_values(checked))


def checked_values(checked: DataFrame) -> DataFrame:
    """One row for each accepted value, with ``value``, and for each refused value or snapshot, with ``raw_value`` and ``reason``."""
    rows = checked.withColumn("sensor", F.col("_x.sensor")).withColumn("v", F.col("_x.v"))
    rows = with_value_check(rows, "v")
    is_snapshot = F.col("_x.part") == "snapshot"
    refusal = F.col("_x.refusal")
    reason = F.when(is_snapshot, refusal).when(refusal.isNull(), F.col("reason"))
    raw_value = F.when(is_snapshot, F.col("_x.raw")).when(reason.isNotNull(), F.col("raw_value"))
    sensor = F.when(is_snapshot & (refusal == MALFORMED_JSON), F.lit(None).cast("string")).otherwise(F.col("sensor"))
    rows = rows.select(
        "meter_id",
        "seq",
        "polled_at",
        "landed_at",
        "created_at",
        "payload_hash",
        sensor.alias("sensor"),
        F.when(~is_snapshot & refusal.isNull(), F.col("value")).alias("value"),
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )
    return keep_where(rows, F.col("value").isNotNull() | F.col("reason").isNotNull())


def refusals(values: DataFrame) -> DataFrame:
    """Refused snapshots and values, from ``checked_values``.

    ``day`` is the UTC date of ``polled_at`` (of ``landed_at`` when null),
    the partition of the quarantine table; ``landed_at`` is kept for dating.
    Deliveries equal in meter, seq, poll time and payload count once, with their
    first ``landed_at``; only refused input is shuffled for that, and a hash
    stands for the payload.
    """
    key = ["meter_id", "seq", "polled_at", "sensor", "raw_value", "reason"]
    refused = keep_where(values, F.col("reason").isNotNull())
    once = refused.groupBy(*key, "payload_hash").agg(F.min("landed_at").alias("landed_at"))
    return once.select(*key, "landed_at", F.to_date(F.coalesce("polled_at", "landed_at")).alias("day"))


def accepted(values: DataFrame) -> DataFrame:
    """Validated readings from ``checked_values``, one per ``(meter_id, created_at, sensor)``, lowest seq."""
    found = keep_where(values, F.col("value").isNotNull()).withColumn("day", F.to_date("created_at"))
    return dedupe_readings(found.select(*READING_COLUMNS), "day").select(*READING_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan with fewer files than the cluster has cores evenly over tasks.

    Parsing is CPU-bound, and a file's rows may all be in one row group, which
    one task reads however many parts the scan has.  The number of tasks grows
    with the rows.  A scan of many files is left as it is.
    """
    if len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism:
        return df.hint("rebalance")
    return df


def parse_once(raw: DataFrame, sensors: Sequence[str] = DEFAULT_SENSORS) -> DataFrame:
    """Landed snapshots parsed once and written under the checkpoint folder, as ``checked_values``.

    Take the readings from it with ``accepted`` and the rejects with ``refusals``,
    and ``discard`` it after.
    """
    return stage(checked_values(checked_snapshots(with_payload_hash(spread(raw)), sensors)), "checked", dictionary=False)


def ingest(raw: DataFrame, sensors: Sequence[str] = DEFAULT_SENSORS) -> tuple[DataFrame, DataFrame]:
    """Validated readings (one per ``(meter_id, created_at, sensor)``, lowest seq) and rejects."""
    checked = parse_once(raw, sensors)
    return accepted(checked), refusals(checked)


def separate_readings(raw: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Readings of each sensor for itself: a missing key or a refused value loses only that sensor's reading.

    Repeated deliveries are still in it.
    """
    rows = checked_snapshots(spread(raw), sensors).where(F.col("_x.part") == "value")
    rows = with_value_check(rows.select("meter_id", "seq", "created_at", "_x.sensor", "_x.v"), "v")
    return keep_where(rows, F.col("value").isNotNull()).withColumn("day", F.to_date("created_at")).select(*READING_COLUMNS)


def ahead_of_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows that go before all stored ones of their key, by seq, then by value; also those whose key isn't stored."""
    i, s = incoming.alias("i"), stored.alias("s")
    same_key = [F.col(f"i.{k}") == F.col(f"s.{k}") for k in (*READING_KEY, "day")]
    not_after = F.struct("s.seq", "s.value") <= F.struct("i.seq", "i.value")
    return i.join(s, [*same_key, not_after], "left_anti")


def new_rows(incoming: DataFrame, stored: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Incoming rows whose key is not stored yet.

    The stored side is limited to the incoming days, a short list, so only their
    partitions are read.  ``incoming`` is read twice: stage it if it is costly.
    """
    days = [row["day"] for row in incoming.select("day").distinct().collect()]
    stored = stored.where(F.col("day").isin(days))
    keys = [*key, "day"] if "day" not in key else list(key)
    return incoming.join(stored.select(*keys), keys, "left_anti")

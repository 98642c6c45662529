"""Reported against calendar tariff on the stream of landed snapshots.

Of a snapshot's deliveries the first landed one with a usable code counts, and it may
arrive after the others.  The choice for every snapshot is therefore kept as state, and an
earlier delivery takes back what the old choice counted.  Snapshots are never too late, so
the state only grows; it lies in RocksDB.  Each access costs far more than the few bytes of
a choice, so the choices of a meter's snapshots polled within six hours share one entry, and
a micro-batch reads and writes just the entries of its own snapshots.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from meterflow.functions.calendar import calendar_tariff_code, local_day, reading_time
from meterflow.functions.payload import with_tariff_code
from meterflow.operators.ingest import keep_where
from meterflow.session import ship_package
from meterflow.sources import store
from meterflow.streaming.sources import snapshot_stream, trigger_kwargs

DEFAULT_TRIGGER = "30 seconds"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COUNTS_DDL = "meter_id BIGINT, polled_day INT, snapshots BIGINT, mismatches BIGINT, day DATE"

# Stands for a missing poll time or day in keys, which hold no nulls.
NEVER = -(2**31)

# Snapshots that share a state entry: polled in the same six hours or, without a poll time, next in seq.
ENTRY_MICROS = 6 * 3600 * 1_000_000
ENTRY_SEQS = 256
# A choice in an entry: seq, polled, landed, code, day, mismatch.
CHOICE = struct.Struct("<qqqbib")


def entry_of(seq: int, polled: int) -> int:
    return seq // ENTRY_SEQS if polled == NEVER else polled // ENTRY_MICROS


def coded_deliveries(snapshots: DataFrame, tz: str) -> DataFrame:
    """Deliveries that report tariff 1 or 2, with their local ``day`` and whether the calendar disagrees.

    Days are numbers of days and times microseconds since 1970.
    """
    coded = keep_where(with_tariff_code(snapshots, name="code"), F.coalesce(F.col("code").isin(1.0, 2.0), F.lit(False)))
    at = reading_time("polled_at", "landed_at")
    reported = F.when(F.col("code") == 1, "t1").otherwise("t2")
    return coded.select(
        "meter_id",
        F.coalesce(F.unix_date(local_day("polled_at", tz)), F.lit(NEVER)).alias("polled_day"),
        "seq",
        F.coalesce(F.unix_micros("polled_at"), F.lit(NEVER).cast("long")).alias("polled"),
        F.unix_micros("landed_at").alias("landed"),
        F.col("code").cast("int").alias("code"),
        F.unix_date(local_day(at, tz)).alias("day"),
        (reported != calendar_tariff_code(at, tz)).cast("int").alias("mismatch"),
    )


class FirstDeliveries(StatefulProcessor):
    """Counts of a meter's snapshots polled on one day, from the first usable delivery of each."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chosen = handle.getMapState("chosen", "entry long", "choices binary")
        self.counts = handle.getMapState("counts", "day int", "snapshots long, mismatches long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        entries: dict[int, dict[tuple, tuple]] = {}
        for frame in rows:
            columns = (frame[c].tolist() for c in ("seq", "polled", "landed", "code", "day", "mismatch"))
            for seq, polled, *delivery in zip(*columns):
                first = entries.setdefault(entry_of(seq, polled), {})
                first[seq, polled] = min(first.get((seq, polled), tuple(delivery)), tuple(delivery))
        changes: dict[int, list[int]] = {}
        for entry, first in entries.items():
            stored = self.chosen.getValue((entry,)) if self.chosen.containsKey((entry,)) else None
            chosen = {choice[:2]: choice[2:] for choice in CHOICE.iter_unpack(stored[0])} if stored else {}
            for snapshot, delivery in first.items():
                before = chosen.get(snapshot)
                if before is not None:
                    if before <= delivery:
                        continue
                    change = changes.setdefault(before[2], [0, 0])
                    change[0] -= 1
                    change[1] -= before[3]
                chosen[snapshot] = delivery
                change = changes.setdefault(delivery[2], [0, 0])
                change[0] += 1
                change[1] += delivery[3]
            self.chosen.updateValue((entry,), (b"".join(CHOICE.pack(*s, *d) for s, d in chosen.items()),))
        out = []
        for day, change in changes.items():
            before = self.counts.getValue((day,)) if self.counts.containsKey((day,)) else (0, 0)
            now = before[0] + change[0], before[1] + change[1]
            self.counts.updateValue((day,), now)
            out.append((*key, *now, day))
        yield pd.DataFrame(out, columns=["meter_id", "polled_day", "snapshots", "mismatches", "day"])

    def close(self) -> None:
        pass


def merge_counts(batch: DataFrame, table: str) -> None:
    """Replace the stored counts of the batch's keys, rewriting only the days they are in."""
    counts = store.stage(batch.withColumn("day", F.date_from_unix_date("day")), "tariff-counts")
    days = [row[0] for row in counts.select("day").distinct().collect()]
    key = ["meter_id", "polled_day", "day"]
    kept = batch.sparkSession.table(table).where(F.col("day").isin(days)).join(counts.select(*key), key, "left_anti")
    merged = store.stage(counts.unionByName(kept), "tariff-merged")
    store.overwrite_partitions(merged, table)
    store.discard(merged)
    store.discard(counts)


def stream_tariff_mismatch(
    spark: SparkSession,
    snapshots_path: str,
    table: str,
    checkpoint: str,
    tz: str = "Europe/Amsterdam",
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` counting snapshots and tariff mismatches per meter and local day; see ``tariff_mismatches``.

    The counts hold whatever the arrival order and the split into micro-batches.  A repeated
    micro-batch writes the same counts again.
    """
    ship_package(spark)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COUNTS_DDL}) USING parquet PARTITIONED BY (day)")
    deliveries = coded_deliveries(snapshot_stream(spark, snapshots_path, max_files_per_trigger), tz)
    counted = deliveries.groupBy("meter_id", "polled_day").transformWithStateInPandas(
        statefulProcessor=FirstDeliveries(),
        outputStructType="meter_id long, polled_day int, snapshots long, mismatches long, day int",
        outputMode="Update",
        timeMode="None",
    )
    # A query keeps the provider it started with; other queries of the session keep theirs.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)
    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: merge_counts(df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )
    spark.conf.set(setting, before)
    return query


def tariff_mismatches(spark: SparkSession, table: str) -> DataFrame:
    """Per meter and local day, the snapshots counted so far and those whose tariffs differ.

    Snapshots without a poll time are counted apart, as their day can still change.
    """
    totals = spark.table(table).groupBy("meter_id", "day").agg(F.sum("snapshots").alias("snapshots"), F.sum("mismatches").alias("mismatches"))
    return totals.where("snapshots > 0")

"""Streaming ingest: landed snapshots into the readings table every 30 seconds.

Each micro-batch applies the batch ingest rules and appends readings whose
key is not stored yet -- including keys appended by earlier micro-batches --
so a micro-batch replayed after a failure or restart appends nothing twice.
No watermark is used: a late snapshot is still stored.  Of readings that share
a key the lowest seq is kept, also when it lands in a later micro-batch: the
table doesn't depend on the order in which snapshots land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators import ingest
from meterflow.plans.ingest import append_new, append_rejects
from meterflow.schemas import DEFAULT_SENSORS
from meterflow.sources import store
from meterflow.streaming.sources import snapshot_stream, trigger_kwargs

DEFAULT_TRIGGER = "30 seconds"


def ingest_batch(batch: DataFrame, readings_table: str, rejects_table: str | None, sensors: Sequence[str]) -> None:
    """Ingest one micro-batch of snapshots, idempotently."""
    store.discard(append_new(ingest.parse_once(batch, sensors), readings_table, rejects_table, revise=True))


def stream_ingest(
    spark: SparkSession,
    snapshots_path: str,
    readings_table: str,
    rejects_table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    sensors: Sequence[str] = DEFAULT_SENSORS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; returns the running query."""
    store.create_readings_table(spark, readings_table)
    store.create_rejects_table(spark, rejects_table)
    source = snapshot_stream(spark, snapshots_path, max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, readings_table, rejects_table, sensors))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )


def rejects_batch(batch: DataFrame, rejects_table: str, sensors: Sequence[str]) -> None:
    """Quarantine the refused input of one micro-batch, skipping rejects already stored."""
    append_rejects(ingest.snapshot_rejects(batch, sensors), batch.sparkSession.table(rejects_table), rejects_table)


def stream_rejects(
    spark: SparkSession,
    snapshots_path: str,
    rejects_table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    sensors: Sequence[str] = DEFAULT_SENSORS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that quarantines refused snapshots and values as they land."""
    store.create_rejects_table(spark, rejects_table)
    source = snapshot_stream(spark, snapshots_path, max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(lambda df, _id: rejects_batch(df, rejects_table, sensors))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
        .start()
    )

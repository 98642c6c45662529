"""Table-writing jobs on small catalog tables: idempotence and partition scope."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest
from meterflow.schemas import DEFAULT_SENSORS, READINGS_SCHEMA, SNAPSHOT_SCHEMA
from meterflow.sources import store
from meterflow.streaming.ingest import ingest_batch

UTC = dt.timezone.utc


@pytest.fixture()
def db(spark, scratch_dir):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}.db'")
    return name


# Snapshots, readings and messages below are made up for the test.


def payload(power, t1=1.0, t2=2.0, gas=3.0):
    return json.dumps(
        {"active_power_w": power, "total_power_import_t1_kwh": t1, "total_power_import_t2_kwh": t2, "total_gas_m3": gas}
    )


def reading(meter, seq, ts, sensor, value):
    return (meter, seq, ts, sensor, Decimal(value), ts.date())


def readings_table(spark, db, rows):
    table = f"{db}.readings"
    store.create_readings_table(spark, table)
    if rows:
        store.append(spark.createDataFrame(rows, READINGS_SCHEMA), table)
    return table


def snapshot_files(spark, scratch_dir, rows):
    path = f"{scratch_dir}/snapshots"
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(path)
    return path


def test_copy_without_poll_time_is_refused_once(spark, db):
    landed = dt.datetime(2026, 3, 1, 23, 0, tzinfo=UTC)
    readings_table(spark, db, [])
    store.create_rejects_table(spark, f"{db}.rejects")
    for late in (0, 5, 30):
        rows = [(1, 1, None, landed + dt.timedelta(hours=late), "{bad"), (1, 2, landed, landed + dt.timedelta(hours=late), "{bad")]
        ingest_batch(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), f"{db}.readings", f"{db}.rejects", DEFAULT_SENSORS)
    assert sorted(r["seq"] for r in spark.table(f"{db}.rejects").collect()) == [1, 2]


def test_discard_deletes_only_what_was_staged_for_that_frame(spark):
    from meterflow.sources import store

    live = store.stage(spark.range(5), "live")
    for _ in range(300):
        store.discard(spark.range(1))
    assert live.count() == 5
    path = live.inputFiles()[0].removeprefix("file:")
    store.discard(live)
    assert not os.path.exists(path)
    store.discard(live)

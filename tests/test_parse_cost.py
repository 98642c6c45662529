"""Payloads are parsed once, and state and stage rows are used sparingly; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pandas as pd
import pytest

from meterflow.operators import ingest
from meterflow.plans import audit, corrections
from meterflow.schemas import READINGS_SCHEMA, SNAPSHOT_SCHEMA
from meterflow.sources import store
from meterflow.streaming import tariffs

AT = dt.datetime(2026, 3, 4, 12)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", ["audit", "tariffs"])
def test_payload_is_parsed_once(spark, scratch_dir, job):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, 1, AT, AT, '{"a": 1, "active_tariff": 1}')], SNAPSHOT_SCHEMA).write.parquet(path)
    raw = spark.read.parquet(path)
    if job == "audit":
        found = audit.source_values(raw, spark.createDataFrame([("a",)], "sensor string"))
    elif job == "tariffs":
        found = tariffs.coded_deliveries(raw, "UTC")
    assert optimized(found).count("end of payload\"]") == 1
    assert found.count() == 1


class CountedMap(dict):
    """Map state that counts how often it is asked."""

    calls = 0

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_snapshots_of_some_hours_share_a_state_entry():
    counter = tariffs.FirstDeliveries()
    counter.chosen, counter.counts = CountedMap(), CountedMap()
    polled = [tariffs.ENTRY_MICROS * 10 + i for i in range(500)]
    rows = pd.DataFrame({"seq": range(500), "polled": polled, "landed": polled, "code": 1, "day": 2, "mismatch": 1})
    (out,) = counter.handleInputRows((7, 2), iter([rows]), None)
    assert out.values.tolist() == [[7, 2, 500, 500, 2]]
    (out,) = counter.handleInputRows((7, 2), iter([rows.assign(landed=0, mismatch=0)]), None)
    assert out.values.tolist() == [[7, 2, 500, 0, 2]]
    assert counter.chosen.calls <= 6


def test_corrections_number_the_readings_once(spark, scratch_dir):
    def readings(minutes):
        times = [AT + dt.timedelta(minutes=m) for m in minutes]
        rows = [(1, i, t, "total_gas_m3", Decimal(i), t.date()) for i, t in enumerate(times)]
        return spark.createDataFrame(rows, READINGS_SCHEMA)

    changed = corrections.changed_messages(store.stage(readings([5])), store.stage(readings(range(10, 60, 10))), [AT.date()], n=3)
    assert "_run" not in optimized(changed)


def test_stored_readings_are_compared_without_grouping(spark):
    def readings(*rows):
        rows = [(meter, seq, AT, "total_gas_m3", Decimal(value), AT.date()) for meter, seq, value in rows]
        return spark.createDataFrame(rows, READINGS_SCHEMA)

    stored = readings((1, 5, 1), (1, 3, 1), (2, 5, 1), (2, 6, 1), (3, 5, 2), (4, 5, 2), (5, None, 1))
    ahead = ingest.ahead_of_stored(readings((1, 4, 1), (2, 4, 1), (3, 5, 1), (4, 5, 2), (5, 1, 1), (6, 9, 9)), stored)
    assert sorted(row["meter_id"] for row in ahead.collect()) == [2, 3, 6]
    assert "Aggregate" not in optimized(ahead)

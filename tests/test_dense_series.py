"""State and tasks stay small for meters read very often; all rows are made up for the test."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

import pandas as pd

from meterflow.operators import ingest
from meterflow.schemas import T1
from meterflow.streaming import aggregates

START = 1_772_582_400_000_000  # 2026-03-04 00:00 UTC
SECOND = 1_000_000


class State:
    """A group's state without a query."""

    exists = False
    watermark = 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        pass

    def update(self, values):
        self.get, self.exists = values, True


def frames(seconds, **columns):
    rows = pd.DataFrame({"created_at": pd.to_datetime([START + s * SECOND for s in seconds], unit="us"), "seq": 1, "units": seconds})
    rows = rows.assign(**columns)
    return iter([rows[i::3] for i in range(3)])


def settled(fn, key, state, hours):
    state.watermark = (START + hours * 3600 * SECOND) // 1000
    return pd.concat(fn(key, iter([]), state))


def test_quarter_hours_keep_two_pending_readings(monkeypatch):
    monkeypatch.setattr(aggregates, "GATHERED_ROWS", 50)
    state = State()
    assert not list(aggregates.quarter_state_fn((7, T1), frames(range(3600)), state))
    assert len(json.loads(state.get[-1])) == 8
    out = settled(aggregates.quarter_state_fn, (7, T1), state, 1)
    assert out["usage"].tolist() == [Decimal("0.899"), Decimal("0.900"), Decimal("0.900"), Decimal("0.900")]


def test_reports_keep_the_newest_pending_readings(monkeypatch):
    monkeypatch.setattr(aggregates, "GATHERED_ROWS", 50)
    fn, state = aggregates.report_state_fn(3, "UTC"), State()
    assert not list(fn((7,), frames(range(1, 3601), register=1), state))
    assert not list(fn((7,), frames(range(1, 3601), register=0), state))
    assert len(json.loads(state.get[-1])) == 4 * (3 + 1)
    out = settled(fn, (7,), state, 1)
    assert out["content"].tolist() == ["0.002 KWh verbruikt in 15 minuten"] * 4


def test_rows_of_one_file_are_dealt_over_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.range(10_000).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        scan = spark.read.parquet(path)
        assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert "RebalancePartitions" in ingest.spread(scan)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

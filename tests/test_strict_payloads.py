"""Payloads that aren't exactly one JSON object, and numbers that aren't plain.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from meterflow.operators.ingest import ingest, new_rows
from meterflow.schemas import SNAPSHOT_SCHEMA

GOOD = '{"active_power_w": 5, "active_tariff": 1}'


def test_number_with_a_line_break_is_refused(spark):
    at = dt.datetime(2026, 1, 5, 12)
    rows = [(1, 1, at, at, '{"active_power_w": "12.5\\n"}'), (1, 2, at + dt.timedelta(minutes=1), at, '{"active_power_w": "12.5"}')]
    readings, rejects = ingest(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), ["active_power_w"])
    assert [r.seq for r in readings.collect()] == [2]
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(1, "not_numeric")]


def test_only_incoming_days_are_read(spark, scratch_dir):
    days = "select 1L meter_id, timestamp'2026-01-05' + make_interval(0,0,0,n) created_at, 'x' sensor, date'2026-01-05' + n day from (select explode(sequence(0, 5)) n)"
    spark.sql(days).write.partitionBy("day").parquet(f"{scratch_dir}/stored")
    stored = spark.read.parquet(f"{scratch_dir}/stored")
    incoming = spark.sql(days).where("day = date'2026-01-07'")
    found = new_rows(incoming, stored)
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "2026-01-07" in plan.split("PartitionFilters")[1][:120] or "20460" in plan.split("PartitionFilters")[1][:120]

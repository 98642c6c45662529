"""Reported tariffs where copies of a snapshot differ; all payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from pathlib import Path

import pytest

from meterflow.plans import deliveries
from meterflow.schemas import SNAPSHOT_SCHEMA
from meterflow.streaming import tariffs
from tests.compare import assert_same, duckdb_rows


def test_a_readable_copy_counts_whatever_landed_with_it(spark, scratch_dir):
    at = dt.datetime(2026, 3, 4, 12)
    later = at + dt.timedelta(hours=1)
    rows = [
        (1, 1, at, at, None),
        (1, 1, at, at, '{"active_tariff": 1}'),
        (1, 2, at, at, ""),
        (1, 2, at, later, '{"active_tariff": "2"}'),
        (1, 3, at, at, '{"active_tariff": 0}'),
        (1, 4, at, later, '{"active_tariff": 1}'),
        (1, 4, at, at, '{"active_tariff": 2}'),
    ]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{scratch_dir}/meter_snapshots.parquet")
    found = {row.seq: row.reported_tariff for row in deliveries.reported_tariff_codes(spark, scratch_dir).collect()}
    assert found == {1: "t1", 2: "t2", 3: "t2", 4: "t2"}
    assert [(row.snapshots, row.mismatches) for row in deliveries.tariff_mismatch(spark, scratch_dir).collect()] == [(3, 1)]


def test_streamed_counts_do_not_depend_on_arrival_order(spark, scratch_dir):
    """Deliveries in any order, with differing copies and missing poll times, in six micro-batches and two runs."""
    rng = random.Random(3)
    start, rows = dt.datetime(2026, 3, 27, 5), []
    for meter in range(3):
        for seq in range(40):
            at = start + dt.timedelta(hours=seq * 2)
            polled = None if seq % 7 == 0 else at
            for _ in range(rng.choice([1, 1, 3])):
                code = rng.choice(["1", "2", '"2"', "1.0", "0", "null"])
                rows.append((meter, seq, polled, at + dt.timedelta(hours=rng.randrange(30)), f'{{"active_tariff": {code}}}'))
    rng.shuffle(rows)
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    table = f"tariffs_{uuid.uuid4().hex[:8]}"

    def run(part):
        for at in range(0, len(part), 30):
            spark.createDataFrame(part[at : at + 30], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        query = tariffs.stream_tariff_mismatch(spark, f"{root}/landed", table, f"{root}/checkpoint", trigger="available-now", max_files_per_trigger=1)
        query.awaitTermination()

    run(rows[: len(rows) // 2])
    run(rows[len(rows) // 2 :])
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{root}/meter_snapshots.parquet")
    expected = sorted(map(tuple, deliveries.tariff_mismatch(spark, root).collect()))
    assert sorted(map(tuple, tariffs.tariff_mismatches(spark, table).select("meter_id", "day", "snapshots", "mismatches").collect())) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_same_as_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not Path(data_dir).exists():
        pytest.skip("no such table folder")
    assert_same(deliveries.tariff_mismatch(spark, data_dir), *duckdb_rows(data_dir, deliveries.TARIFF_MISMATCH_SQL))

"""Stateful streams with rows arriving out of order (within the lateness) and a restart.

The readings are made up for the test.  They are written as several files;
some rows are held back and land in a later file, behind newer rows but
within the one-hour lateness.  Results on the settled horizon must equal
the batch operators over all rows.
"""

from __future__ import annotations

import datetime as dt
import random
import time
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.operators import reports
from meterflow.schemas import GAS, POWER, READINGS_SCHEMA, T1, T2
from meterflow.streaming import aggregates
from tests.compare import canon_rows

START = dt.datetime(2026, 3, 20, 5, 0, 0)


def made_up_readings(seed=1, hours=8):
    rnd = random.Random(seed)
    rows = []
    for meter in (1, 2):
        t, seq = START, 0
        regs = {T1: Decimal("100"), T2: Decimal("200"), GAS: Decimal("50")}
        while t < START + dt.timedelta(hours=hours):
            t += dt.timedelta(seconds=rnd.choice([30, 60, 90, 400]))
            seq += 1
            for s in regs:
                regs[s] += Decimal(rnd.randint(0, 30)) / 1000
            power = Decimal(rnd.choice([300, 900, 1200, 2500]))
            for s, v in [(POWER, power), *regs.items()]:
                rows.append((meter, seq, t, s, v, t.date()))
    return rows


def files_out_of_order(rows, parts=4, seed=2):
    """Split by time into ``parts`` files; move 5% of rows up to 40 minutes later."""
    rnd = random.Random(seed)
    lo = min(r[2] for r in rows)
    span = (max(r[2] for r in rows) - lo) / parts
    chunks = [[] for _ in range(parts)]
    for r in rows:
        i = min(int((r[2] - lo) / span), parts - 1)
        if rnd.random() < 0.05:
            late_to = min(int((r[2] + dt.timedelta(minutes=40) - lo) / span), parts - 1)
            i = late_to
        chunks[i].append(r)
    return chunks


def run(spark, chunks, src, start):
    half = len(chunks) // 2
    for c in chunks[:half]:
        spark.createDataFrame(c, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    q = start()
    q.processAllAvailable()
    q.stop()
    for c in chunks[half:]:
        spark.createDataFrame(c, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    q = start()
    q.processAllAvailable()
    time.sleep(6)
    q.processAllAvailable()
    q.stop()


@pytest.fixture(scope="module")
def rows():
    return made_up_readings()


@pytest.fixture(scope="module")
def horizon(rows):
    return max(r[2] for r in rows) - dt.timedelta(hours=1)


def test_usage_reports_stream_out_of_order(spark, rows, horizon, scratch_dir):
    src, ck = f"{scratch_dir}/src", f"{scratch_dir}/ck"
    outbox = f"outbox_{uuid.uuid4().hex[:8]}"
    run(spark, files_out_of_order(rows, seed=5), src,
        lambda: aggregates.stream_usage_reports(spark, src, outbox, ck, trigger="1 second"))
    due = F.col("reported_at") <= F.lit(horizon)
    batch = reports.usage_reports_backfill(spark.createDataFrame(rows, READINGS_SCHEMA))
    got = spark.table(outbox).select(*batch.columns)
    assert canon_rows(got.filter(due).collect()) == canon_rows(batch.filter(due).collect())
    assert batch.filter(due).count() > 0

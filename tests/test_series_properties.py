"""Distributed series operators against brute-force Python on generated readings.

The generated rows are made up for the test: a few meters with many readings
a day (so day boundaries and in-day windows both matter), repeated keys,
shuffled input and uneven gaps.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.operators import episodes, series
from meterflow.operators.readings import deduped_series, running_total, with_lagged_value, with_previous_value
from meterflow.schemas import POWER, READINGS_SCHEMA, T1

START = dt.datetime(2026, 3, 27, 20, 0, 0)


def generated(seed=3, meters=3, readings=400):
    rnd = random.Random(seed)
    rows = []
    for m in range(1, meters + 1):
        t = START
        value = Decimal(1000 * m)
        for i in range(readings):
            t += dt.timedelta(seconds=rnd.choice([1, 7, 60, 300, 900, 2000, 7200]))
            value += Decimal(rnd.randint(-50, 400)) / 1000
            if rnd.random() < 0.02:
                value = Decimal(rnd.randint(0, 5))  # a register reset
            rows.append((m, i + 1, t, T1, value, t.date()))
            if rnd.random() < 0.1:
                rows.append((m, i + 1, t, T1, value, t.date()))  # replayed write
    rnd.shuffle(rows)
    return rows


def brute_series(rows):
    by_meter = {}
    for m, seq, t, _s, v, _d in sorted(set(rows), key=lambda r: (r[0], r[2], r[1])):
        by_meter.setdefault(m, []).append((t, seq, v))
    return by_meter


@pytest.fixture(scope="module")
def readings(spark):
    rows = generated()
    return rows, spark.createDataFrame(rows, READINGS_SCHEMA).repartition(5)


def test_rolling_delta_matches_brute_force(readings):
    rows, df = readings
    expected = set()
    for m, s in brute_series(rows).items():
        for i in range(29, len(s)):
            expected.add((m, s[i][0], s[i][2] - s[i - 29][2]))
    got = {(r["meter_id"], r["created_at"], r["usage"]) for r in series.rolling_delta(df, 30).collect()}
    assert got == expected


def test_lag_of_one_and_running_positions(readings):
    rows, df = readings
    d = running_total(with_previous_value(deduped_series(df)), F.lit(1), "pos")
    got = {(r["meter_id"], r["created_at"]): (r["pos"], r["prev_value"]) for r in d.collect()}
    for m, s in brute_series(rows).items():
        for i, (t, _seq, _v) in enumerate(s):
            assert got[(m, t)] == (i + 1, s[i - 1][2] if i else None)


def test_lagged_value_small_lag(readings):
    rows, df = readings
    got = {(r["meter_id"], r["created_at"]): r["prev_value"] for r in with_lagged_value(deduped_series(df), 3).collect()}
    for m, s in brute_series(rows).items():
        for i, (t, _seq, _v) in enumerate(s):
            assert got[(m, t)] == (s[i - 3][2] if i >= 3 else None)


def test_continuous_registers_never_decrease(readings):
    _rows, df = readings
    out = series.continuous_registers(df).collect()
    by_meter = {}
    for r in sorted(out, key=lambda r: (r["meter_id"], r["created_at"])):
        by_meter.setdefault(r["meter_id"], []).append(r["continuous_value"])
    for values in by_meter.values():
        assert all(b >= a for a, b in zip(values, values[1:]))


def power_rows(seed=5, meters=2, readings=600):
    rnd = random.Random(seed)
    rows = []
    for m in range(1, meters + 1):
        t = START
        for i in range(readings):
            t += dt.timedelta(seconds=rnd.choice([5, 30, 120, 400, 1000, 3600]))
            w = Decimal(rnd.choice([500, 999, 1000, 1000.9, 1001, 1500, 3000, -1500.7]))
            rows.append((m, i + 1, t, POWER, w.quantize(Decimal("0.001")), t.date()))
    return rows


def test_episodes_match_brute_force(spark):
    rows = power_rows()
    df = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(3)
    power = df.withColumn("kw", F.col("value").cast("long") / 1000.0).withColumn("high", F.col("kw") > 1.0)
    got = {(r["meter_id"], r["start_at"], r["end_at"], r["readings"]) for r in episodes.high_power_episodes(power).collect()}
    expected = set()
    for m in {r[0] for r in rows}:
        run = []
        for _m, _seq, t, _s, v, _d in sorted(r for r in rows if r[0] == m):
            if int(v) / 1000 > 1.0:
                run.append(t)
            elif run:
                expected.add((m, run[0], run[-1], len(run)))
                run = []
        if run:
            expected.add((m, run[0], run[-1], len(run)))
    assert got == expected


@pytest.mark.parametrize("staged", [False, True])
def test_cooldown_matches_brute_force(spark, staged):
    rows = power_rows(seed=11, readings=900)
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    cands = (
        df.withColumn("kw", F.col("value").cast("long") / 1000.0)
        .filter(F.col("kw") > 1.0)
        .select("meter_id", "created_at", "seq", "kw")
        .repartition(4)
    )
    if staged:
        from meterflow.sources.store import discard, stage

        sent = episodes.warning_cooldown(cands, 15, lambda df: stage(df, "cooldown-test"), discard)
    else:
        sent = episodes.warning_cooldown(cands, 15)
    got = {(r["meter_id"], r["created_at"]) for r in sent.collect()}
    expected = set()
    for m in {r[0] for r in rows}:
        last = None
        for _m, _seq, t, _s, v, _d in sorted(r for r in rows if r[0] == m):
            if int(v) / 1000 > 1.0 and (last is None or t - last >= dt.timedelta(minutes=15)):
                expected.add((m, t))
                last = t
    assert got == expected
    assert len(expected) < sum(1 for r in rows if int(r[4]) / 1000 > 1.0)  # the cooldown did skip some

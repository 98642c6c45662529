"""Fleet insights on made-up meters: anomalies are flagged, shapes cluster, forecasts beat a naive guess.

All meters and readings here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meterflow.insights import anomalies, forecast, profiles
from meterflow.schemas import GAS, POWER, READINGS_SCHEMA, T1, T2

START = dt.datetime(2026, 1, 5, 0, 0, 0)


def fleet(days=28, meters=6, seed=4, spike=None, evening=(1, 2, 3)):
    """Hourly readings; ``spike`` = (meter, day) uses five times the usual energy."""
    rnd = random.Random(seed)
    rows = []
    for m in range(1, meters + 1):
        regs = {T1: Decimal("1000"), T2: Decimal("2000"), GAS: Decimal("500")}
        seq = 0
        for d in range(days):
            weekday_factor = 1.3 if (START + dt.timedelta(days=d)).weekday() >= 5 else 1.0
            for h in range(24):
                t = START + dt.timedelta(days=d, hours=h)
                seq += 1
                peak_hour = 19 if m in evening else 8
                shape = 1.0 + 2.0 * math.exp(-((h - peak_hour) ** 2) / 4.0)
                kwh = 0.2 * shape * weekday_factor * (1 + 0.05 * rnd.random())
                if spike == (m, d):
                    kwh *= 5
                reg = T2 if 7 <= h <= 22 and t.weekday() < 5 else T1
                regs[reg] += Decimal(str(round(kwh, 3)))
                regs[GAS] += Decimal(str(round(0.05 * rnd.random(), 3)))
                power = Decimal(str(round(kwh * 1000, 1)))
                for s, v in [(POWER, power), *regs.items()]:
                    rows.append((m, seq, t, s, v, t.date()))
    return rows


def test_spike_is_flagged(spark):
    rows = fleet(spike=(2, 15))
    scores = anomalies.anomaly_scores(spark.createDataFrame(rows, READINGS_SCHEMA))
    top = scores.orderBy(F.col("score").desc()).first()
    assert (top["meter_id"], top["day"]) == (2, (START + dt.timedelta(days=15)).date())
    assert top["flag"] == "unusual"


def test_register_drop_is_flagged(spark):
    rows = fleet(meters=2, days=10)
    rows.append((1, 10**6, START + dt.timedelta(days=4, hours=5, minutes=30), T1, Decimal("1"), START.date()))
    flags = anomalies.anomaly_scores(spark.createDataFrame(rows, READINGS_SCHEMA)).filter(
        F.col("flag") == "register_drop"
    )
    assert {(r["meter_id"], r["day"]) for r in flags.collect()} == {(1, (START + dt.timedelta(days=4)).date())}


def test_load_shapes_cluster(spark):
    rows = fleet(days=7, meters=6)
    out = profiles.load_profile_clusters(spark.createDataFrame(rows, READINGS_SCHEMA), k=2, tz="UTC").collect()
    cluster = {r["meter_id"]: r["cluster"] for r in out}
    assert len({cluster[m] for m in (1, 2, 3)}) == 1
    assert len({cluster[m] for m in (4, 5, 6)}) == 1
    assert cluster[1] != cluster[4]
    assert {r["peak_hour"] for r in out if r["meter_id"] in (1, 2, 3)} == {19}


def test_forecast_beats_yesterday_on_held_out_days(spark):
    rows = fleet(days=35, meters=6)
    feats = forecast.daily_features(spark.createDataFrame(rows, READINGS_SCHEMA)).cache()
    cutoff = (START + dt.timedelta(days=27)).date()
    test_rows = feats.filter((F.col("day") >= F.lit(cutoff)) & F.col("import_kwh_next").isNotNull())
    pred = forecast.fit_and_predict(feats, F.col("day") < F.lit(cutoff), test_rows, "import_kwh")
    err = pred.select(
        F.avg(F.abs(F.col("import_kwh_forecast") - F.col("import_kwh_next"))).alias("model"),
        F.avg(F.abs(F.col("import_kwh") - F.col("import_kwh_next"))).alias("yesterday"),
    ).first()
    assert err["model"] < err["yesterday"]


def test_forecast_gives_one_row_per_meter(spark):
    rows = fleet(days=14, meters=3)
    out = forecast.next_day_usage_forecast(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert sorted(r["meter_id"] for r in out) == [1, 2, 3]
    assert all(r["forecast_day"] == (START + dt.timedelta(days=14)).date() for r in out)
    assert all(r["import_kwh_forecast"] >= 0 for r in out)

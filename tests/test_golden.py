"""Hand-built boundary cases for ingest, thresholds, tariffs, usage, ranges and days.

All snapshots and readings here are made up for the test, including the
deliberately broken payloads.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.functions.calendar import calendar_tariff, day_end, day_key, day_start, local_day
from meterflow.operators import ingest, reports, series
from meterflow.schemas import GAS, POWER, READINGS_SCHEMA, SNAPSHOT_SCHEMA, T1, T2

UTC = dt.timezone.utc
BASE = {
    "active_power_w": 1250,
    "total_power_import_t1_kwh": 1000.1234,
    "total_power_import_t2_kwh": 2000.0005,
    "total_gas_m3": 500,
    "active_tariff": 2,
}
POLLED = dt.datetime(2024, 1, 8, 10, 0, 0, 700000, tzinfo=UTC)


def snapshot(spark, payloads):
    rows = [(1, i + 1, POLLED, POLLED + dt.timedelta(seconds=5), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def with_gas(value):
    d = dict(BASE)
    d["total_gas_m3"] = value
    return json.dumps(d)


GAS_CASES = [
    ("extra key", json.dumps({**BASE, "voltage": 230.1}), 4, None),
    ("quoted number", with_gas("12.5"), 4, None),
    ("largest value", '{"active_power_w": 1250, "total_power_import_t1_kwh": 1, '
     '"total_power_import_t2_kwh": 2, "total_gas_m3": 9999999.999}', 4, None),
    ("rounds out of range", '{"active_power_w": 1250, "total_power_import_t1_kwh": 1, '
     '"total_power_import_t2_kwh": 2, "total_gas_m3": 9999999.9995}', 3, "out_of_range"),
    ("null", with_gas(None), 3, "null_value"),
    ("boolean", with_gas(True), 3, "not_numeric"),
    ("text", with_gas("n/a"), 3, "not_numeric"),
    ("decimal comma", with_gas("12,5"), 3, "not_numeric"),
    ("blank", with_gas(" "), 3, "not_numeric"),
    ("missing key", json.dumps({k: v for k, v in BASE.items() if k != "total_gas_m3"}), 0, "missing_key"),
    ("other case", json.dumps({**{k: v for k, v in BASE.items() if k != "total_gas_m3"}, "Total_Gas_M3": 5}), 0,
     "missing_key"),
    ("malformed", "{bad", 0, "malformed_json"),
    ("cut off", json.dumps(BASE)[:40], 0, "malformed_json"),
    ("empty", "", 0, "malformed_json"),
    ("not an object", "[1, 2]", 0, "malformed_json"),
    ("null payload", None, 0, "malformed_json"),
]


@pytest.mark.parametrize("label,payload,n_readings,reason", GAS_CASES, ids=[c[0] for c in GAS_CASES])
def test_ingest_cases(spark, label, payload, n_readings, reason):
    readings, rejects = ingest.ingest(snapshot(spark, [payload]))
    assert readings.count() == n_readings
    got = [r["reason"] for r in rejects.collect()]
    assert got == ([reason] if reason else [])


def test_ingest_values_and_time(spark):
    readings, _ = ingest.ingest(snapshot(spark, [json.dumps(BASE)]))
    rows = {r["sensor"]: r for r in readings.collect()}
    assert set(rows) == {POWER, T1, T2, GAS}
    assert rows[POWER]["value"] == Decimal("1250.000")
    assert rows[T1]["value"] == Decimal("1000.123")
    assert rows[T2]["value"] == Decimal("2000.001")  # half rounds away from zero
    assert rows[GAS]["value"] == Decimal("500.000")
    assert rows[POWER]["created_at"] == dt.datetime(2024, 1, 8, 10, 0, 0)
    assert rows[POWER]["day"] == dt.date(2024, 1, 8)


def test_ingest_twice_equals_once_and_lowest_seq_wins(spark):
    other = dict(BASE)
    other["active_power_w"] = 999
    raw = snapshot(spark, [json.dumps(BASE), json.dumps(BASE), json.dumps(other)])
    readings, _ = ingest.ingest(raw)
    rows = readings.collect()
    assert len(rows) == 4
    assert {r["seq"] for r in rows} == {1}
    assert {r["value"] for r in rows if r["sensor"] == POWER} == {Decimal("1250.000")}


def test_malformed_reject_keeps_payload(spark):
    _, rejects = ingest.ingest(snapshot(spark, ["{bad"]))
    (row,) = rejects.collect()
    assert row["raw_value"] == "{bad" and row["sensor"] is None


def test_missing_key_names_first_absent_sensor(spark):
    payload = json.dumps({"active_power_w": 1})
    _, rejects = ingest.ingest(snapshot(spark, [payload]))
    (row,) = rejects.collect()
    assert row["sensor"] == "total_power_import_t1_kwh" and row["raw_value"] is None


@pytest.mark.parametrize(
    "instant,tz,register",
    [
        ("2024-01-08 06:59:59", "UTC", T1),
        ("2024-01-08 07:00:00", "UTC", T2),
        ("2024-01-12 22:59:59", "UTC", T2),
        ("2024-01-12 23:00:00", "UTC", T1),
        ("2024-01-13 12:00:00", "UTC", T1),
        ("2024-01-14 12:00:00", "UTC", T1),
        ("2024-01-01 12:00:00", "UTC", T2),
        ("2024-01-08 06:00:00", "Europe/Amsterdam", T2),
        ("2024-07-08 05:00:00", "Europe/Amsterdam", T2),
        ("2024-07-08 04:59:59", "Europe/Amsterdam", T1),
    ],
)
def test_calendar_tariff(spark, instant, tz, register):
    df = spark.createDataFrame([(instant,)], "t string").select(calendar_tariff(F.col("t").cast("timestamp"), tz))
    assert df.first()[0] == register


def usage_history(spark, start=dt.datetime(2024, 1, 8, 10, 0, 0), n=31, t2_reset=False, meter=1):
    rows = []
    for i in range(n):
        t = start + dt.timedelta(seconds=30 * i)
        t2 = Decimal("2000") + Decimal("0.010") * i
        if t2_reset and i == 30:
            t2 = Decimal("0")
        values = {POWER: Decimal(405 + 30 * i), T1: Decimal(1000), T2: t2, GAS: Decimal("500") + Decimal("0.002") * i}
        for sensor, v in values.items():
            rows.append((meter, i + 1, t, sensor, v, t.date()))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


AS_OF = "2024-01-08 10:15:00"


def test_power_warning_text(spark):
    out = reports.power_warning(usage_history(spark), AS_OF).collect()
    assert [r["content"] for r in out] == ["Geregistreerd actief verbruik: 1.305 KWh"]


def test_power_warning_ignores_previous_day(spark):
    assert reports.power_warning(usage_history(spark), "2024-01-09 10:15:00").count() == 0


def _usage_report(df, as_of, tz="UTC"):
    at = F.lit(as_of).cast("timestamp")
    power = reports.register_usage(df, calendar_tariff(at, tz), as_of, 30)
    return reports.usage_messages(power, reports.gas_usage(df, as_of, 30), at)


def test_usage_report_texts(spark):
    out = sorted(r["content"] for r in _usage_report(usage_history(spark), AS_OF).collect())
    assert out == ["0.058 m3 verbruikt in 15 minuten", "0.29 KWh verbruikt in 15 minuten"]


def test_usage_report_saturday_uses_offpeak(spark):
    df = usage_history(spark, start=dt.datetime(2024, 1, 13, 10, 0, 0))
    out = sorted(r["content"] for r in _usage_report(df, "2024-01-13 10:15:00").collect())
    assert "0.0 KWh verbruikt in 15 minuten" in out


def test_usage_report_needs_30_readings(spark):
    assert _usage_report(usage_history(spark, n=29), AS_OF).count() == 0


def test_second_meter_does_not_change_first(spark):
    one = _usage_report(usage_history(spark), AS_OF).collect()
    both = usage_history(spark).unionByName(usage_history(spark, meter=2, t2_reset=True)).repartition(7)
    two = [r for r in _usage_report(both, AS_OF).collect() if r["meter_id"] == 1]
    assert sorted(one) == sorted(two)


def test_rejects_are_shuffled_without_accepted_payloads(spark):
    landed = snapshot(spark, ["{bad", "[]"])
    _, rejects = ingest.ingest(landed.unionByName(landed))
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "payload_hash" in grouped and "payload#" not in grouped
    assert sorted(r["raw_value"] for r in rejects.collect()) == ["[]", "{bad"]


def test_daily_report_content(spark):
    out = reports.daily_report(usage_history(spark)).collect()
    assert [r["content"] for r in out] == [
        '{"active_power_w":900.000,"total_gas_m3":0.060,"total_power_import_t1_kwh":0.000,'
        '"total_power_import_t2_kwh":0.300}'
    ]
    assert out[0]["reported_at"] == dt.datetime(2024, 1, 9, 0, 0)


def test_day_fields(spark):
    df = spark.createDataFrame([("2024-03-01",)], "d string").select(F.col("d").cast("date").alias("day"))
    row = df.select(day_key("day"), day_key(F.date_sub("day", 1))).first()
    assert tuple(row) == ("20240301", "20240229")


def test_local_day_bounds_follow_daylight_saving(spark):
    df = spark.createDataFrame([("2026-03-29",)], "d string").select(F.col("d").cast("date").alias("day"))
    row = df.select(day_start("day", "Europe/Amsterdam").alias("s"), day_end("day", "Europe/Amsterdam").alias("e")).first()
    assert row["e"] - row["s"] == dt.timedelta(hours=23)


def test_repeated_local_hour_keeps_both_readings(spark):
    rows = [(1, 1, dt.datetime(2024, 10, 27, 0, 30), POWER, Decimal(1), dt.date(2024, 10, 27)),
            (1, 2, dt.datetime(2024, 10, 27, 1, 30), POWER, Decimal(2), dt.date(2024, 10, 27))]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    days = {r[0] for r in df.select(local_day("created_at", "Europe/Amsterdam")).collect()}
    assert days == {dt.date(2024, 10, 27)}
    assert series.latest_reading(df).first()["value"] == Decimal(2)

"""Register use across exchanges: a worked example, and the reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meterflow.operators.exchanges import exchange_steps, over_quarters
from meterflow.plans import registers
from meterflow.schemas import GAS, SNAPSHOT_SCHEMA, T1
from tests.compare import assert_same, duckdb_rows


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, minute)


def test_exchange_dip_and_gap(spark):
    rows = [(at(0), 0, "100"), (at(1), 1, "104"), (at(1), 2, "900"), (at(2), 3, "103"), (at(3), 4, "1.5"), (at(3, 20), 5, "3.5")]
    table = [(1, t, seq, T1, Decimal(v), t.date()) for t, seq, v in rows] + [(1, at(5), 9, GAS, Decimal(7), at(5).date())]
    readings = spark.createDataFrame(table, "meter_id long, created_at timestamp, seq long, sensor string, value decimal(10,3), day date")
    steps = exchange_steps(readings)
    found = [(r.created_at, float(r.step), r.exchanged) for r in steps.orderBy("created_at").collect()]
    assert found == [(at(1), 4.0, False), (at(2), -1.0, False), (at(3), 1.5, True), (at(3, 20), 2.0, False)]
    shares = {r.window_start: r.share for r in over_quarters(steps).where("window_start >= '2026-03-01 02:45:00'").collect()}
    assert shares == pytest.approx({at(2, 45): 0.375, at(3): 1.5, at(3, 15): 0.5})


def test_balance_takes_each_register_for_itself(spark, scratch_dir):
    """Payloads are made up for the test: a repeated key, a refused value, and a meter without feed-in."""
    imported, exported = '"total_power_import_t1_kwh"', '"total_power_export_t2_kwh"'
    rows = [
        (1, 1, at(0), at(0), f"{{{imported}: 10, {exported}: 5}}"),
        (1, 2, at(1), at(1), f"{{{imported}: 99, {imported}: 11.5, {exported}: true}}"),
        # Half an hour before midnight UTC is the next day in Amsterdam.
        (1, 3, at(23, 30), at(23, 30), f'{{{imported}: "12", {exported}: 9}}'),
        (2, 1, at(0), at(0), f"{{{imported}: 1}}"),
        (2, 2, at(1), at(1), f"{{{imported}: 2}}"),
        (3, 1, at(0), at(0), f"{{{imported}: 1"),
        (3, 2, at(0), at(0), None),
    ]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{scratch_dir}/meter_snapshots.parquet")
    found = sorted(map(tuple, registers.daily_energy_balance(spark, scratch_dir).collect()))
    first, second = at(0).date(), at(0).date() + dt.timedelta(days=1)
    assert found == [
        (1, first, Decimal("1.5"), None, None),
        (1, second, Decimal("0.5"), Decimal(4), Decimal("-3.5")),
        (2, first, Decimal(1), None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balance_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(registers.daily_energy_balance(spark, data_dir), *duckdb_rows(data_dir, registers.DAILY_ENERGY_BALANCE_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_use_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    columns, rows = duckdb_rows(data_dir, registers.REGISTER_EXCHANGE_USAGE_SQL)
    assert_same(registers.register_exchange_usage(spark, data_dir), columns, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regular_series_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(data_dir, registers.REGULAR_LOAD_SERIES_SQL)
    expected = {(r[0], r[1].astimezone(dt.timezone.utc).replace(tzinfo=None)): r[2:] for r in rows}
    found = {(r.meter_id, r.window_start): (r.import_kwh, r.gas_m3) for r in registers.regular_load_series(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-6) for a, b in zip(values, expected[key])), key

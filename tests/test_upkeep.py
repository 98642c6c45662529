"""Compaction, erasure and late corrections, stopped at any step; all readings and snapshots are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from meterflow.operators import reports
from meterflow.plans import compaction, corrections, erasure
from meterflow.schemas import DEFAULT_SENSORS, GAS, READINGS_SCHEMA, SNAPSHOT_SCHEMA
from meterflow.sources import store

START = dt.datetime(2026, 3, 2, 8)


class Stopped(Exception):
    pass


@pytest.fixture()
def db(spark, scratch_dir):
    name = f"upkeep_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}.db'")
    return name


def reading(meter, day, minute, value="1"):
    at = START + dt.timedelta(days=day, minutes=minute)
    return meter, day * 1440 + minute, at, GAS, value and Decimal(value), at.date()


def rows_of(spark, table):
    spark.catalog.refreshTable(table)
    return Counter(map(tuple, spark.table(table).collect()))


def files_of(spark, table):
    spark.catalog.refreshTable(table)
    found = spark.table(table).selectExpr("cast(day as string)", "_metadata.file_path").distinct().collect()
    return {day: {row[1] for row in found if row[0] == day} for day in {row[0] for row in found}}


def test_compaction_keeps_every_row_and_merges_once(spark, db, monkeypatch):
    table, spare = f"{db}.readings", f"{db}.spare"
    store.create_readings_table(spark, table)
    append = lambda rows: store.append(spark.createDataFrame(rows, READINGS_SCHEMA), table)
    # Each append repeats a row, and one has no value; day 2 gets a single append.
    for minute in range(4):
        append([reading(m, day, minute) for day in (0, 1) for m in range(5)] + [reading(9, 0, 0)] + [reading(8, 1, 7, None)])
    append([reading(1, 2, 0)])
    before, files = rows_of(spark, table), files_of(spark, table)
    assert [len(files[day]) for day in sorted(files)] == [4, 4, 1]

    def lose_days(rows, name, **_):
        store.drop_days(spark, name, [row[0] for row in rows.select("day").distinct().collect()])
        raise Stopped

    monkeypatch.setattr(store, "overwrite_partitions", lose_days)
    with pytest.raises(Stopped):
        compaction.compact_readings(spark, table, spare, rows_per_file=12)
    monkeypatch.undo()
    assert len(files_of(spark, table)) == 1
    # The days were lost; one got a new reading since.
    append([reading(7, 0, 30)])
    result = compaction.compact_readings(spark, table, spare, rows_per_file=12)
    assert Counter(map(tuple, result.collect())) == before + Counter([reading(7, 0, 30)])
    merged = files_of(spark, table)
    assert all(len(merged[day]) <= 3 for day in merged) and merged["2026-03-04"] == files["2026-03-04"]
    compaction.compact_readings(spark, table, spare, rows_per_file=12)
    assert files_of(spark, table) == merged and spark.table(spare).isEmpty()


def test_erasure_rewrites_only_what_holds_the_meters(spark, db, monkeypatch):
    readings, registry, rejects = f"{db}.readings", f"{db}.registry", f"{db}.rejects"
    store.create_readings_table(spark, readings)
    rows = [reading(m, day, 0) for m, day in [(1, 0), (1, 0), (2, 0), (2, 1), (1, 2), (None, 0)]]
    store.append(spark.createDataFrame(rows, READINGS_SCHEMA), readings)
    spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "meter_id long, site string").write.saveAsTable(registry)
    store.create_rejects_table(spark, rejects)
    # A reject without any time has no day.
    refused = [(1, 5, None, None, None, "malformed_json", None), (2, 5, None, None, None, "malformed_json", START.date())]
    store.append(spark.createDataFrame(refused, spark.table(rejects).schema), rejects)
    untouched = files_of(spark, readings)["2026-03-03"]
    tables = {"readings": readings, "registry": registry}

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(store, "overwrite_table", stop)
    with pytest.raises(Stopped):
        erasure.erase_meters(spark, [1, 1, 77], tables, [rejects])
    monkeypatch.undo()
    report = erasure.erase_meters(spark, [1, 1, 77], tables, [rejects])
    assert sorted(map(tuple, report.collect())) == [("readings", 0, 3), ("registry", 1, 2)]
    assert rows_of(spark, readings) == Counter(row for row in rows if row[0] != 1)
    assert sorted(files_of(spark, readings)) == ["2026-03-02", "2026-03-03"]
    assert files_of(spark, readings)["2026-03-03"] == untouched
    assert rows_of(spark, registry) == Counter([(2, "b"), (None, "c")])
    assert rows_of(spark, rejects) == Counter(refused[1:])


def snapshot(meter, minute, seq=None, **values):
    at = START + dt.timedelta(minutes=minute)
    payload = {name: minute / 10 for name in DEFAULT_SENSORS} | values
    return meter, minute if seq is None else seq, at, at, json.dumps(payload)


def land(spark, path, rows):
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_late_readings_correct_each_message_once(spark, scratch_dir, db, monkeypatch):
    """Runs stop before each append in turn: to the journal, the readings, the rejects and the corrections."""
    path = f"{scratch_dir}/snapshots"
    tables = [f"{db}.{name}" for name in ("readings", "rejects", "corrections", "journal")]
    usual = [snapshot(m, minute) for m in (1, 2) for minute in range(0, 60, 5) if minute != 20]
    land(spark, path, usual)
    assert corrections.correct_late_readings(spark, path, *tables, n=3).isEmpty()
    given = spark.createDataFrame(spark.table(tables[0]).collect(), READINGS_SCHEMA)
    # Late: one between others, with the day's highest power; a new meter; and refused input.
    land(spark, path, [snapshot(1, 20, active_power_w=5000), snapshot(3, 0), (1, 99, START, START, "{cut off")])
    append = store.append
    for wanted in (tables[3], tables[0], tables[1], tables[2]):

        def stopping(rows, table, *rest):
            # The first append to the corrections settles an empty journal.
            if table == wanted and not (table == tables[2] and rows.isEmpty()):
                raise Stopped
            append(rows, table, *rest)

        monkeypatch.setattr(store, "append", stopping)
        with pytest.raises(Stopped):
            corrections.correct_late_readings(spark, path, *tables, n=3)
        monkeypatch.undo()
        if wanted == tables[1]:
            # Another run would settle the journal first.
            assert not spark.table(tables[3]).isEmpty()
    found = corrections.correct_late_readings(spark, path, *tables, n=3)
    assert found.columns == ["meter_id", "reported_at", "channel", "old_content", "new_content"]

    def messages(readings):
        both = reports.usage_reports_backfill(readings, "UTC", 3).unionByName(reports.daily_report(readings))
        return {(r.meter_id, r.reported_at, r.channel): r.content for r in both.collect()}

    old, new = messages(given), messages(spark.table(tables[0]))
    expected = sorted((*key, text, new.get(key)) for key, text in old.items() if new.get(key) != text)
    assert len(expected) > 2 and sorted(map(tuple, found.collect())) == expected
    assert spark.table(tables[2]).count() == len(expected)
    assert corrections.correct_late_readings(spark, path, *tables, n=3).isEmpty()

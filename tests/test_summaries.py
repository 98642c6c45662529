"""Day summaries: statistics against all readings, updates of changed days only, and answers from few days."""

from __future__ import annotations

import uuid
from math import ceil

import pytest
from meterflow.plans import history, reports, summaries
from meterflow.sources import store
from meterflow.sources.tables import read_readings
from tests.compare import canon_rows


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    db = f"summaries_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path_factory.mktemp(db)}'")
    store.create_readings_table(spark, f"{db}.readings")
    store.append(read_readings(spark, f"{data_root}/sf0.01"), f"{db}.readings")
    summaries.update_day_summaries(spark, f"{db}.readings", f"{db}.days")
    return f"{db}.readings", f"{db}.days"


def test_answers_equal_full_scans(spark, sf001, tables):
    as_of = reports.DEFAULT_AS_OF
    assert canon_rows(summaries.sensor_range(spark, tables[1]).collect()) == canon_rows(history.sensor_range(spark, sf001).collect())
    for found, expected in (
        (summaries.latest_readings(spark, *tables, as_of), history.latest_readings(spark, sf001)),
        (summaries.last_n_readings(spark, *tables, as_of), history.last_n_readings(spark, sf001)),
        (summaries.usage_report(spark, *tables, as_of), reports.usage_report(spark, sf001)),
    ):
        assert canon_rows(found.collect()) == canon_rows(expected.select(*found.columns).collect())

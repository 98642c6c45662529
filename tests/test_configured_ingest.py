"""Ingest with each meter's own sensors, and the audit of stored readings."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from meterflow.plans import audit
from tests.compare import assert_same, duckdb_rows

NOON = dt.datetime(2026, 3, 1, 12)
# Payloads are made up for the test.
PAYLOADS = [
    (1, '{"it\'s": 1.5, "Heat": "2", "gas": 9}'),
    (1, '{"it\'s": 1.5, "heat": 2}'),
    (2, '{"active_power_w": 5, "total_power_import_t1_kwh": 1, "total_power_import_t2_kwh": 2, "total_gas_m3": null}'),
    (2, '{"active_power_w": 5}'),
    (3, '{"a": 1, "a": 2} x'),
    (3, '{"a": 1, "a": 2, "b": true}'),
    (4, "{}"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, data_root, folder):
    columns, rows = duckdb_rows(f"{data_root}/{folder}", audit.AUDIT_STORED_READINGS_SQL)
    assert_same(audit.audit_stored_readings(spark, f"{data_root}/{folder}"), columns, rows)

"""Corrections of messages already given, when readings arrive late.

A late reading shifts the last readings of the usage reports after it and may widen the
range of its day.  Which reading caused a correction is stored with it, and corrections
are written to a journal before the readings are appended.  A run that stops halfway is
thus completed by the next: the journal counts where the cause has been stored, and is
worked out anew where it hasn't.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import local_day, quarter_end_boundary
from meterflow.operators import ingest, reports
from meterflow.operators.lookback import recent_readings
from meterflow.plans.ingest import append_rejects, new_readings
from meterflow.plans.maintenance import OUTBOX_KEY
from meterflow.schemas import DEFAULT_SENSORS, READING_COLUMNS, REGISTERS
from meterflow.sources import store
from meterflow.sources.tables import read_snapshots

CAUSE = ("cause_at", "cause_sensor")


def changed_messages(fresh: DataFrame, stored: DataFrame, days: Sequence[dt.date], tz: str = "UTC", n: int = 30) -> DataFrame:
    """Usage reports and daily summaries of ``stored`` that read differently, or are gone, with ``fresh`` added.

    ``fresh`` has no key of ``stored``, which is partitioned by day into ``days``.  Only meters with
    fresh readings are read: from the day before the first of these on, and as far back as ``n``
    readings of each register reach.  ``cause_at`` and ``cause_sensor`` name the meter's first fresh reading.
    """
    # Local days and the quarter hour up to midnight reach into the day before.
    first = F.min(F.struct("created_at", "sensor"))
    begins = fresh.groupBy("meter_id").agg(F.date_sub(F.min("day"), 1).alias("before"), first.alias("cause"))
    begins = store.stage(begins, "late-meters")
    registers = F.explode(F.array(*map(F.lit, REGISTERS))).alias("sensor")
    earlier = recent_readings(stored, days, begins.select("meter_id", registers, "before"), n)
    since = begins.agg(F.min("before")).first()[0]
    later = stored.where(F.col("day") >= F.lit(since)).join(begins, "meter_id").where("day >= before")
    later = store.stage(later.select(*READING_COLUMNS), "later")

    quarters = later.join(begins, "meter_id").select("meter_id", quarter_end_boundary("created_at").alias("b"), "cause.created_at")
    quarters = store.stage(quarters.where("b >= created_at").select("meter_id", "b").distinct(), "quarters")
    touched = fresh.select("meter_id", local_day("created_at", tz).alias("_local")).distinct()

    def messages(rows: DataFrame) -> DataFrame:
        same_days = rows.withColumn("_local", local_day("created_at", tz)).join(touched, ["meter_id", "_local"], "left_semi")
        # Numbering reads all these days, and the reports look up positions several times.
        positions = store.stage(reports.register_positions(earlier.select(*READING_COLUMNS).unionByName(rows)), "positions")
        usage = reports.usage_reports_at(positions, quarters, tz, n)
        return usage.unionByName(reports.daily_report(same_days.drop("_local"), tz))

    given = messages(later).withColumnRenamed("content", "old_content")
    now = messages(later.unionByName(fresh.select(*READING_COLUMNS))).withColumnRenamed("content", "new_content")
    changed = given.join(now, list(OUTBOX_KEY), "left").where(~F.col("old_content").eqNullSafe(F.col("new_content")))
    return changed.join(begins, "meter_id").select(
        *OUTBOX_KEY, "old_content", "new_content", F.col("cause.created_at").alias(CAUSE[0]), F.col("cause.sensor").alias(CAUSE[1])
    )


def correct_late_readings(
    spark: SparkSession,
    snapshots_path: str,
    readings_table: str,
    rejects_table: str,
    corrections_table: str,
    journal_table: str,
    tz: str = "UTC",
    n: int = 30,
    sensors: Sequence[str] = DEFAULT_SENSORS,
) -> DataFrame:
    """Ingest landed snapshots and store a correction for each message that their readings change.

    Returns the corrections stored: those of this run and those that an earlier run left in the
    journal.  Messages that only the new readings make due are no corrections.  A rerun appends
    and corrects nothing.
    """
    store.create_readings_table(spark, readings_table)
    store.create_rejects_table(spark, rejects_table)
    store.create_corrections_table(spark, corrections_table)
    store.create_corrections_table(spark, journal_table)

    left_over = settle(spark, journal_table, corrections_table, readings_table)
    checked = ingest.parse_once(read_snapshots(spark, snapshots_path), sensors)
    fresh = new_readings(checked, readings_table)
    if not fresh.isEmpty():
        stored = spark.table(readings_table).select(*READING_COLUMNS)
        changed = store.stage(changed_messages(fresh, stored, store.list_days(spark, readings_table), tz, n), "corrections")
        store.append(changed, journal_table, "channel")
        store.discard(changed)
        store.append(fresh, readings_table)
    store.discard(fresh)
    append_rejects(ingest.refusals(checked), spark.table(rejects_table), rejects_table)
    store.discard(checked)
    return left_over.unionByName(settle(spark, journal_table, corrections_table, readings_table))


def settle(spark: SparkSession, journal_table: str, corrections_table: str, readings_table: str) -> DataFrame:
    """Move the journal's corrections to their table where the reading that caused them is stored; drop the others."""
    journal = spark.table(journal_table)
    causes = journal.select("meter_id", *CAUSE).distinct()
    days = [row[0] for row in causes.select(F.to_date("cause_at")).distinct().collect()]
    stored = spark.table(readings_table).where(F.col("day").isin(days))
    stored = stored.select("meter_id", F.col("created_at").alias(CAUSE[0]), F.col("sensor").alias(CAUSE[1]))
    # A reading is stored once, so it causes a correction of a message once.
    done = spark.table(corrections_table).select(*OUTBOX_KEY, *CAUSE)
    settled = journal.join(stored, ["meter_id", *CAUSE], "left_semi").join(done, [*OUTBOX_KEY, *CAUSE], "left_anti")
    settled = store.stage(settled.select(*OUTBOX_KEY, "old_content", "new_content", *CAUSE), "settled")
    store.append(settled, corrections_table, "channel")
    spark.sql(f"TRUNCATE TABLE {journal_table}")
    return settled.drop(*CAUSE)

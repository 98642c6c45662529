"""Register steps that survive a meter exchange, and their spread over quarter hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import QUARTER_SECONDS
from meterflow.operators.readings import SERIES, deduped_series, filter_sensors, with_previous_value
from meterflow.schemas import DELTA_TYPE, REGISTERS

QUARTER_MICROS = QUARTER_SECONDS * 1_000_000


def exchange_steps(readings: DataFrame, sensors: Sequence[str] = REGISTERS) -> DataFrame:
    """The step of every reading after a series' first, from ``previous_at`` to ``created_at``.

    A reading below half of a positive previous one comes from a new meter
    (``exchanged``), which started at zero: its step is its own value.  A smaller
    dip is a stale reading stored late; its negative step is made up for by the next.
    """
    # The earlier reading's time is carried like its value.
    series = deduped_series(filter_sensors(readings, sensors)).withColumn("read_at", F.col("created_at"))
    steps = with_previous_value(series, ("value", "read_at")).where("prev_value is not null")
    exchanged = (F.col("prev_value") > 0) & (F.col("value") * 2 < F.col("prev_value"))
    return steps.select(
        *SERIES,
        F.col("prev_read_at").alias("previous_at"),
        "created_at",
        F.when(exchanged, F.col("value")).otherwise(F.col("value") - F.col("prev_value")).cast(DELTA_TYPE).alias("step"),
        exchanged.alias("exchanged"),
    )


def over_quarters(steps: DataFrame) -> DataFrame:
    """Each step dealt evenly over the UTC quarter hours it spans: ``window_start`` and ``share``."""
    start, end = F.unix_micros("previous_at"), F.unix_micros("created_at")
    quarters = F.sequence(F.floor(start / QUARTER_MICROS), F.floor((end - 1) / QUARTER_MICROS))
    spans = steps.select(*SERIES, "step", start.alias("start"), end.alias("end"), F.explode(quarters).alias("quarter"))
    opens = F.col("quarter") * QUARTER_MICROS
    inside = F.least("end", opens + QUARTER_MICROS) - F.greatest("start", opens)
    return spans.select(
        *SERIES,
        F.timestamp_micros(opens).alias("window_start"),
        (F.col("step").cast("double") * inside / (F.col("end") - F.col("start"))).alias("share"),
    )

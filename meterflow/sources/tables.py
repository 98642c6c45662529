"""Readers for the stored tables.

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files, possibly partitioned).  Readers pass explicit schemas where the
layout is fixed so nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import READINGS_SCHEMA, SNAPSHOT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed raw snapshots, read with the fixed snapshot schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines with the same fields,
    the payload as a JSON string).
    """
    return spark.read.schema(SNAPSHOT_SCHEMA).format(fmt).load(path)


def scan_readings(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Stored readings of the days ``first_day`` to ``last_day`` (inclusive).

    The bounds are applied to the ``day`` partition column, so a table
    written partitioned by day is pruned to the matching folders; a filter
    on ``created_at`` alone would prune nothing.
    """
    df = spark.read.schema(READINGS_SCHEMA).parquet(path)
    if first_day is not None:
        df = df.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.filter(F.col("day") <= F.lit(last_day).cast("date"))
    return df

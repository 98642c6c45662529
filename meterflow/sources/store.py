"""Catalog tables the jobs write: readings, rejects, outbox and daily totals.

Tables are managed Parquet tables in the session catalog, partitioned by
``day`` (readings, rejects, daily totals) or ``channel`` (outbox).  Rows are
appended with ``insertInto``; whole partitions are replaced with a dynamic
partition overwrite, and expired partitions are dropped through the catalog,
which deletes their files.  Partition lists come from catalog metadata
(one entry per day), never from the data.

Before a job writes to a table it also reads, the rows to write are staged
as Parquet under the session's checkpoint folder, so the write never reads
the table it is changing and a retried task sees the same input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import checkpoint_dir

READINGS_DDL = (
    "meter_id BIGINT, seq BIGINT, created_at TIMESTAMP, sensor STRING, value DECIMAL(10,3), day DATE"
)
REJECTS_DDL = (
    "meter_id BIGINT, seq BIGINT, polled_at TIMESTAMP, sensor STRING, raw_value STRING, reason STRING, day DATE"
)
OUTBOX_DDL = "meter_id BIGINT, reported_at TIMESTAMP, content STRING, channel STRING"
JOURNAL_DDL = "meter_id BIGINT, reported_at TIMESTAMP, content STRING, attempt BIGINT, channel STRING"
CORRECTIONS_DDL = (
    "meter_id BIGINT, reported_at TIMESTAMP, old_content STRING, new_content STRING, "
    "cause_at TIMESTAMP, cause_sensor STRING, channel STRING"
)
SENSOR_DAYS_DDL = (
    "meter_id BIGINT, sensor STRING, readings BIGINT, min_value DECIMAL(10,3), max_value DECIMAL(10,3), "
    "total DECIMAL(21,3), sketch BINARY, source BIGINT, day DATE"
)
DAILY_TOTALS_DDL = (
    "meter_id BIGINT, sensor STRING, created_at TIMESTAMP, seq BIGINT, value DECIMAL(10,3), day DATE"
)


def _create(spark: SparkSession, table: str, ddl: str, partition: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet PARTITIONED BY ({partition})")


def create_readings_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, READINGS_DDL, "day")


def create_rejects_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, REJECTS_DDL, "day")


def create_outbox_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, OUTBOX_DDL, "channel")


def create_journal_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, JOURNAL_DDL, "channel")


def create_corrections_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, CORRECTIONS_DDL, "channel")


def create_sensor_days_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, SENSOR_DAYS_DDL, "day")


def create_daily_totals_table(spark: SparkSession, table: str) -> None:
    _create(spark, table, DAILY_TOTALS_DDL, "day")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def _ordered(df: DataFrame, table: str) -> DataFrame:
    """Columns in the table's order (``insertInto`` matches by position)."""
    return df.select(*table_columns(df.sparkSession, table))


def append(df: DataFrame, table: str, partition: str = "day") -> None:
    """Append rows; a rebalance on the partition column keeps files few and even-sized."""
    _ordered(df, table).hint("rebalance", partition).write.insertInto(table)


def overwrite_partitions(df: DataFrame, table: str, partition: str = "day", arranged: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Rows that are ``arranged`` are written as they are, a file for each task and partition.
    """
    rows = _ordered(df, table)
    rows = rows if arranged else rows.hint("rebalance", partition)
    rows.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace all rows of a table without partitions."""
    _ordered(df, table).hint("rebalance").write.insertInto(table, overwrite=True)


def list_partitions(spark: SparkSession, table: str, column: str = "day") -> list[str]:
    """Partition values of a table, from catalog metadata."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    values = []
    for row in rows:
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            if name == column:
                values.append(value)
    return values


def list_days(spark: SparkSession, table: str) -> list[dt.date]:
    return sorted(dt.date.fromisoformat(v) for v in list_partitions(spark, table, "day"))


def drop_days(spark: SparkSession, table: str, days: Iterable[dt.date]) -> list[dt.date]:
    """Drop the given day partitions (and, for managed tables, their files)."""
    days = sorted(set(days))
    drop_partitions(spark, table, "day", days)
    return days


def drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable[dt.date | str | None]) -> None:
    """Drop the partitions with the given values; null stands for rows without one."""
    specs = ", ".join(f"PARTITION ({column} = {_literal(value)})" for value in values)
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _literal(value: dt.date | str | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stage(df: DataFrame, label: str = "stage", dictionary: bool = True) -> DataFrame:
    """Materialize ``df`` as Parquet under the checkpoint folder and read it back.

    Without a ``dictionary``, rows whose values rarely repeat are written faster.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/meterflow-{label}-{uuid.uuid4().hex}"
    df.write.option("parquet.enable.dictionary", str(dictionary).lower()).parquet(path)
    staged = spark.read.parquet(path)
    # Kept on the DataFrame itself, so that only this one can have the folder deleted.
    staged.__dict__["_staged_path"] = path
    return staged


def discard(df: DataFrame) -> None:
    """Delete the folder ``stage`` wrote for ``df`` in this run; other DataFrames are left alone.

    Call it only once nothing will read ``df`` again.
    """
    path = df.__dict__.pop("_staged_path", None)
    if path is None:
        return
    jvm = df.sparkSession._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hpath, True)

"""Erasing everything stored about given meters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources import store


def erase_meters(spark: SparkSession, meter_ids: Sequence[int], tables: Mapping[str, str], derived: Sequence[str] = ()) -> DataFrame:
    """Remove all rows of ``meter_ids`` from catalog tables, by rewriting the partitions that hold them.

    ``tables`` maps the names in the report to tables; ``derived`` lists further tables with a
    ``meter_id``, such as rejects or day summaries, that are cleared without a line in the report.
    Returns ``table_name``, ``erased`` and ``kept`` rows.  Other partitions stay untouched, and a
    repeat after a stop erases the rest.
    """
    for table in derived:
        erase_from(spark, table, meter_ids)
    report = [(name, *erase_from(spark, table, meter_ids)) for name, table in tables.items()]
    return spark.createDataFrame(report, "table_name string, erased long, kept long")


def erase_from(spark: SparkSession, table: str, meter_ids: Sequence[int]) -> tuple[int, int]:
    """Remove the meters' rows from one table; return how many were removed and how many remain."""
    rows = spark.table(table)
    theirs = F.coalesce(F.col("meter_id").isin(list(meter_ids)), F.lit(False))
    erased, kept = rows.agg(F.count_if(theirs), F.count_if(~theirs)).first()
    if not erased:
        return erased, kept
    partition = next((column.name for column in spark.catalog.listColumns(table) if column.isPartition), None)
    if partition is None:
        remaining = store.stage(rows.where(~theirs), "remaining")
        store.overwrite_table(remaining, table)
    else:
        touched = [row[0] for row in rows.where(theirs).select(partition).distinct().collect()]
        among = F.coalesce(F.col(partition).isin([value for value in touched if value is not None]), F.lit(None in touched))
        remaining = store.stage(rows.where(among & ~theirs), "remaining")
        filled = {row[0] for row in remaining.select(partition).distinct().collect()}
        store.overwrite_partitions(remaining, table, partition)
        store.drop_partitions(spark, table, partition, [value for value in touched if value not in filled])
    store.discard(remaining)
    return erased, kept

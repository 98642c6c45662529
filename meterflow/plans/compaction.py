"""Merging the many small files that frequent appends leave in each day of the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schemas import READING_COLUMNS
from meterflow.sources import store

ROWS_PER_FILE = 20_000_000


def scattered_days(readings: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Days in more files than their rows need, as ``day`` and ``files``, the number that is enough.

    Rows decide, not bytes: merging changes a day's size but not its rows, so a merged
    day is never merged again.  No column but the partition's own is read.
    """
    per_file = readings.groupBy("day", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    enough = F.ceil(F.sum("n") / rows_per_file).cast("int")
    return per_file.groupBy("day").agg(F.count("*").alias("now"), enough.alias("files")).where("now > files").select("day", "files")


def compact_readings(spark: SparkSession, readings_table: str, spare_table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each scattered day into few files, sorted by series, with exactly the rows it has.

    The rows are first copied to ``spare_table``, which this job alone uses.  A run that stops while
    it replaces a day leaves the copy, and the next run restores from it.  Nothing else may write
    to the scattered days meanwhile.  A rerun rewrites nothing.  Returns the table.
    """
    store.create_readings_table(spark, readings_table)
    store.create_readings_table(spark, spare_table)
    restore_lost_days(spark, readings_table, spare_table)
    scattered = {row["day"]: row["files"] for row in scattered_days(spark.table(readings_table), rows_per_file).collect()}
    if scattered:
        store.append(spark.table(readings_table).where(F.col("day").isin(list(scattered))), spare_table)
        files = spark.createDataFrame(list(scattered.items()), "day date, files int")
        part = F.pmod(F.xxhash64("meter_id", "created_at"), F.col("files"))
        rows = spark.table(spare_table).join(files, "day").withColumn("_part", part)
        # A task writes one file for each day it has, so there are never more files than parts.
        rows = rows.repartition(sum(scattered.values()), "day", "_part").sortWithinPartitions("day", "sensor", "meter_id", "created_at")
        store.overwrite_partitions(rows, readings_table, arranged=True)
        store.drop_days(spark, spare_table, scattered)
    return spark.table(readings_table).select(*READING_COLUMNS)


def restore_lost_days(spark: SparkSession, readings_table: str, spare_table: str) -> None:
    """Put back the days that a stopped run had removed but not yet replaced, and empty the spare table.

    A day is replaced whole, so a copied row that isn't stored tells that its day was lost.  What
    was appended to the day since then stays.
    """
    copied = store.list_days(spark, spare_table)
    if not copied:
        return
    stored = spark.table(readings_table).where(F.col("day").isin(copied))
    spare = spark.table(spare_table)
    # Of the stored columns only the value may be null.
    missing = spare.join(stored, ["day", "meter_id", "created_at", "sensor", "seq"], "left_anti")
    lost = [row["day"] for row in missing.select("day").distinct().collect()]
    if lost:
        store.append(spare.where(F.col("day").isin(lost)), readings_table)
    store.drop_days(spark, spare_table, copied)

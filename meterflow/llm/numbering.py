"""Gapless row numbers within large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 512


def numbered(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df`` with numbers from 0 within each ``group``, as column ``name``.

    Each group is numbered in parts, by the hash of ``doc_id``, and a part
    starts where the ones before it end; no task holds a whole group.
    """
    parted = df.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy(group, "part").agg(F.count("*").alias("rows")).select(
        group, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("doc_id", "text_crc32"))
    return parted.withColumn("within", within).join(starts, [group, "part"]).select(
        *df.columns, (F.col("start") + F.col("within") - 1).alias(name)
    )

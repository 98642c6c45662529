"""Jobs over the delivered notifications (the outbox history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import read_table


def message_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications delivered more than once, identical in meter, time, channel and text."""
    sent = read_table(spark, data_dir, "sent_messages")
    return (
        sent.groupBy("meter_id", "reported_at", "channel", "content")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def message_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notifications per channel and UTC day, and the meters they concern."""
    sent = read_table(spark, data_dir, "sent_messages").select("meter_id", "reported_at", "channel", "content")
    return (
        sent.distinct()
        .groupBy("channel", F.to_date("reported_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("meter_id").alias("meters"))
    )


# Reference SQL (DuckDB) stating what the jobs above return.

MESSAGE_RESENDS_SQL = """
SELECT meter_id, reported_at, channel, content, count(*) AS copies
FROM sent_messages GROUP BY ALL HAVING count(*) >= 2
"""

MESSAGE_COUNTS_DAILY_SQL = """
SELECT channel, CAST(timezone('UTC', reported_at) AS DATE) AS day, count(*) AS messages, count(DISTINCT meter_id) AS meters
FROM (SELECT DISTINCT meter_id, reported_at, channel, content FROM sent_messages) GROUP BY ALL
"""

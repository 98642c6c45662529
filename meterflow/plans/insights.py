"""Fleet analytics jobs over the stored readings: anomalies, load-shape clusters, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.insights import anomalies, forecast, profiles
from meterflow.sources.tables import read_readings


def consumption_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Score every meter-day against the meter's own history and the fleet; flag likely causes."""
    return anomalies.anomaly_scores(read_readings(spark, data_dir), threshold)


def load_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Group meters by the shape of their daily load profile (k-means on hourly shapes)."""
    return profiles.load_profile_clusters(read_readings(spark, data_dir), k, tz)


def next_day_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's electricity and gas use for the day after its latest day."""
    return forecast.next_day_usage_forecast(read_readings(spark, data_dir))

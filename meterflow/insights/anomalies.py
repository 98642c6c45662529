"""Anomaly scores per meter-day against the meter's own history and the fleet.

Scores are robust z-scores, ``(x - median) / (1.4826 * MAD)``, of the day's
electricity import and gas use: once against the meter's own days, and once
-- as the day's use relative to the meter's typical day -- against all
meters on the same day, so a cold day that lifts every household scores
low and a business meter is not an outlier merely for its size.  Medians come from mergeable quantile
sketches (``percentile_approx``), so no group is ever collected.  Flags name
the likely cause:

* ``register_drop`` -- a register went down that day (reset, exchange, tampering);
* ``gas_all_day`` -- gas flowed in every hour of the day (a leak);
* ``no_import`` -- no electricity imported on a day with readings (a fault);
* ``unusual`` -- the score exceeds ``threshold`` without another cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.insights.daily import meter_day_usage

MAD_SCALE = 1.4826
# Spread below this (in kWh, m3 or typical days) says nothing; without a floor an idle house could never leak.
LEAST_SPREAD = 0.1


def _robust_z(
    df: DataFrame, value: str, keys: list[str], name: str, accuracy: int, median_as: str | None = None
) -> DataFrame:
    x = F.col(value).cast("double")
    med = df.groupBy(*keys).agg(F.percentile_approx(x, 0.5, accuracy).alias("_med"))
    dev = df.join(med, keys).withColumn("_dev", F.abs(x - F.col("_med")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("_mad"))
    scored = dev.join(mad, keys)
    z = (x - F.col("_med")) / (F.lit(MAD_SCALE) * F.greatest("_mad", F.lit(LEAST_SPREAD)))
    scored = scored.withColumn(name, z)
    if median_as:
        scored = scored.withColumnRenamed("_med", median_as)
    return scored.drop("_med", "_dev", "_mad")


def _ratio(value: str, median: str) -> Column:
    """The day's value relative to the meter's typical day (1.0 = typical)."""
    return F.when(F.col(median) > 0, F.col(value).cast("double") / F.col(median))


def _abs_max(*cols: Column) -> Column:
    return F.greatest(*[F.coalesce(F.abs(c), F.lit(0.0)) for c in cols])


def anomaly_scores(readings: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    daily = meter_day_usage(readings)
    power = daily.filter(F.col("import_kwh").isNotNull()).select("meter_id", "day", "import_kwh")
    d = _robust_z(power, "import_kwh", ["meter_id"], "import_self_z", accuracy, "_typical")
    d = _robust_z(d.withColumn("_r", _ratio("import_kwh", "_typical")), "_r", ["day"], "import_fleet_z", accuracy)
    gas = daily.filter(F.col("gas_m3").isNotNull()).select("meter_id", "day", "gas_m3")
    gas = _robust_z(gas, "gas_m3", ["meter_id"], "gas_self_z", accuracy, "_typical")
    gas = _robust_z(gas.withColumn("_r", _ratio("gas_m3", "_typical")), "_r", ["day"], "gas_fleet_z", accuracy)
    gas = gas.select("meter_id", "day", "gas_self_z", "gas_fleet_z")
    d = daily.join(d.select("meter_id", "day", "import_self_z", "import_fleet_z"), ["meter_id", "day"], "left")
    d = d.join(gas, ["meter_id", "day"], "left")
    self_score = _abs_max(F.col("import_self_z"), F.col("gas_self_z"))
    fleet_score = _abs_max(F.col("import_fleet_z"), F.col("gas_fleet_z"))
    d = d.withColumn("self_score", self_score).withColumn("fleet_score", fleet_score)
    d = d.withColumn("score", F.greatest("self_score", "fleet_score"))
    flag = (
        F.when(F.col("negative_steps") > 0, F.lit("register_drop"))
        .when(F.col("gas_hours") >= 24, F.lit("gas_all_day"))
        .when(F.col("import_kwh") == 0, F.lit("no_import"))
        .when(F.col("score") > threshold, F.lit("unusual"))
    )
    return d.select(
        "meter_id",
        "day",
        "import_kwh",
        "gas_m3",
        "self_score",
        "fleet_score",
        "score",
        flag.alias("flag"),
    )

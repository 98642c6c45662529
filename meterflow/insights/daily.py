"""Per meter and UTC day consumption, the base table of the fleet analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.consumption import register_steps, split_registers, usage_by
from meterflow.schemas import GAS, POWER_REGISTERS, REGISTERS


def meter_day_usage(readings: DataFrame) -> DataFrame:
    """``meter_id, day, import_kwh, gas_m3, negative_steps`` from register steps.

    ``negative_steps`` counts quarter hours whose summed step is negative:
    a register that went down (reset, exchange or tampering).
    """
    steps = register_steps(readings, REGISTERS)
    daily = usage_by(steps, F.to_date("window_start"), "day")
    usage = split_registers(daily, ["meter_id", "day"], {"import_kwh": list(POWER_REGISTERS), "gas_m3": [GAS]})
    drops = (
        steps.filter(F.col("usage") < 0)
        .groupBy("meter_id", F.to_date("window_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("negative_steps"))
    )
    gas_hours = (
        steps.filter((F.col("sensor") == GAS) & (F.col("usage") > 0))
        .groupBy("meter_id", F.to_date("window_start").alias("day"))
        .agg(F.countDistinct(F.hour("window_start")).alias("gas_hours"))
    )
    return (
        usage.join(drops, ["meter_id", "day"], "left")
        .join(gas_hours, ["meter_id", "day"], "left")
        .fillna({"negative_steps": 0, "gas_hours": 0})
    )

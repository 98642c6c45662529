"""Next-day electricity and gas forecasts per meter, learned over the whole fleet.

Features of a meter-day are the meter's own recent usage (the day itself,
the day before, a week before, the mean of the last seven days) and the
weekday of the day being forecast.  One linear model per quantity is fitted
with Spark ML over every meter-day of the fleet whose next day is known,
then applied to each meter's latest day.  Lags are taken with windows over
a meter's *days* (not readings), so a window never grows with the read rate.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.insights.daily import meter_day_usage

FEATURES = ("lag0", "lag1", "lag6", "mean7")


def daily_features(readings: DataFrame) -> DataFrame:
    """Per meter-day: usage, lag features and the next calendar day's usage as labels.

    A day on which a register went back (a reset or an exchanged meter) has no
    usable figure: it is no label, and the days before it stand in as features.
    """
    daily = meter_day_usage(readings).select(
        "meter_id",
        "day",
        *[
            F.when(F.coalesce(q, F.lit(0)) >= 0, F.coalesce(F.col(q).cast("double"), F.lit(0.0))).alias(q)
            for q in ("import_kwh", "gas_m3")
        ],
    )
    w = Window.partitionBy("meter_id").orderBy("day")
    last7 = w.rowsBetween(-6, 0)
    out = daily
    for q in ("import_kwh", "gas_m3"):
        out = (
            out.withColumn(f"{q}_mean7", F.coalesce(F.avg(q).over(last7), F.lit(0.0)))
            .withColumn(f"{q}_lag0", F.coalesce(q, f"{q}_mean7"))
            .withColumn(f"{q}_lag1", F.coalesce(F.lag(q, 1).over(w), f"{q}_lag0"))
            .withColumn(f"{q}_lag6", F.coalesce(F.lag(q, 6).over(w), f"{q}_lag0"))
            .withColumn(f"{q}_next", F.when(F.lead("day", 1).over(w) == F.date_add("day", 1), F.lead(q, 1).over(w)))
        )
    return (
        out.withColumn("target_day", F.date_add("day", 1))
        .withColumn("dow", (F.dayofweek("target_day") - 1).cast("double"))
    )


def _model_input(df: DataFrame, q: str) -> DataFrame:
    enc = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=False).fit(df)
    df = enc.transform(df)
    cols = [f"{q}_{f}" for f in FEATURES] + ["dow_vec"]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def fit_and_predict(features: DataFrame, train_filter, predict_rows: DataFrame, q: str) -> DataFrame:
    """Fit a fleet-wide model for quantity ``q`` and predict it for ``predict_rows``."""
    train = features.filter(train_filter & F.col(f"{q}_next").isNotNull())
    if train.isEmpty():
        return predict_rows.withColumn(f"{q}_forecast", F.col(f"{q}_mean7"))
    both = _model_input(train.unionByName(predict_rows, allowMissingColumns=True), q)
    model = LinearRegression(featuresCol="features", labelCol=f"{q}_next", regParam=0.1, elasticNetParam=0.0)
    fitted = model.fit(both.filter(train_filter & F.col(f"{q}_next").isNotNull()))
    keys = predict_rows.select("meter_id", "day")
    scored = fitted.transform(both.join(keys, ["meter_id", "day"], "left_semi"))
    return scored.withColumnRenamed("prediction", f"{q}_forecast").drop("features", "dow_vec")


def next_day_usage_forecast(readings: DataFrame) -> DataFrame:
    """``meter_id, forecast_day, import_kwh_forecast, gas_m3_forecast`` for each meter's next day."""
    feats = daily_features(readings).cache()
    latest = Window.partitionBy("meter_id").orderBy(F.col("day").desc())
    last_rows = feats.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r")
    power = fit_and_predict(feats, F.lit(True), last_rows, "import_kwh").select("meter_id", "day", "import_kwh_forecast")
    gas = fit_and_predict(feats, F.lit(True), last_rows, "gas_m3").select("meter_id", "day", "gas_m3_forecast")
    return (
        power.join(gas, ["meter_id", "day"])
        .select(
            "meter_id",
            F.date_add("day", 1).alias("forecast_day"),
            F.greatest(F.col("import_kwh_forecast"), F.lit(0.0)).alias("import_kwh_forecast"),
            F.greatest(F.col("gas_m3_forecast"), F.lit(0.0)).alias("gas_m3_forecast"),
        )
    )

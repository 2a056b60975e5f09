"""Revenue forecasts hour by hour, with the cycle within the day that daily series cannot show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.forecasting import fit, predict
from revline.forecasting.config import AUTOMATIC
from revline.functions.columns import DAYS_PER_HORIZON_MONTH
from revline.session import scratch_path, ship_package
from revline.sources import requests, tables, transactions

KEYS = ("unit_id",)
HOUR = "interval 1 hour"
#: The hour's first moment, worked out without a time zone, so that no hour is lost when clocks change.
HOUR_START = "booked_at - make_dt_interval(0, 0, extract(MINUTE FROM booked_at), extract(SECOND FROM booked_at))"


def hourly_revenue(txns: DataFrame) -> DataFrame:
    """``unit_id, ds, y``: revenue of every hour from a unit's first transaction to its last; 0 where nothing was booked."""
    current = transactions.current_transactions(txns, ("unit_id", "booked_at", "amount"))
    booked = current.groupBy("unit_id", F.expr(HOUR_START).alias("ds")).agg(F.sum("amount").alias("y"))
    hours = booked.groupBy("unit_id").agg(F.explode(F.sequence(F.min("ds"), F.max("ds"), F.expr(HOUR))).alias("ds"))
    return hours.join(booked, ["unit_id", "ds"], "left").withColumn("y", F.coalesce(F.col("y").cast("double"), F.lit(0.0)))


def forecast_hours(spark: SparkSession, txns: DataFrame, months: int = 1, width: float = 0.80) -> DataFrame:
    """``unit_id, ds, yhat, yhat_lower, yhat_upper`` for every hour of the horizon behind a unit's last hour.

    Each unit's model has the daily, weekly and yearly terms that its span allows. Units with a single hour
    have no rows.
    """
    requests.check_settings(months, width)
    ship_package(spark)
    path = scratch_path(spark, "hourly")
    hourly_revenue(txns).write.parquet(f"{path}/series")
    series = spark.read.parquet(f"{path}/series")
    ends = series.groupBy(*KEYS).agg(F.max("ds").alias("end"))
    modes = {name: F.lit(getattr(AUTOMATIC, name)) for name in ("weekly", "yearly", "daily")}
    fit.save_models(fit.fit_variants(series, ends.withColumns({"variant": F.lit("hourly"), **modes}), AUTOMATIC, KEYS), f"{path}/models")
    last = F.col("end") + F.expr(f"interval {months * DAYS_PER_HORIZON_MONTH * 24} hours")
    horizon = ends.select(*KEYS, F.explode(F.sequence(F.col("end") + F.expr(HOUR), last, F.expr(HOUR))).alias("ds"))
    return predict.predict(fit.load_models(spark, f"{path}/models"), horizon, width, KEYS)


def hourly_forecast_run(spark: SparkSession, folder: str, months: int = 1, width: float = 0.80) -> DataFrame:
    """Forecast every unit's revenue hour by hour from raw transactions."""
    return forecast_hours(spark, tables.read_table(spark, folder, "revenue_txns"), months, width)

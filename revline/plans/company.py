"""Forecasts for the company as a whole, for each business unit and for each account, from raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict
from revline.forecasting.config import ModelConfig
from revline.operators import forecasts
from revline.session import scratch_path, ship_package
from revline.sources import lasting, requests, tables, transactions

KEYS = ("level", "series_id")
MONEY = "decimal(28,2)"


def revenue_series(txns: DataFrame) -> DataFrame:
    """``level, series_id, ds, y decimal(28,2)``: daily revenue of the company, its units and its accounts.

    Transactions are summed per unit, account and day first; that much smaller table is then summed at all three levels
    in one pass. ``series_id`` is null for the company; transactions without an account have no account series.
    A day whose amounts are all null has a null ``y``.
    """
    current = transactions.current_transactions(txns, ("account_id", "unit_id", "booked_at", "amount"))
    days = current.groupBy("unit_id", "account_id", F.to_date("booked_at").alias("ds")).agg(F.sum("amount").alias("amount"))
    sums = days.groupingSets([["ds"], ["unit_id", "ds"], ["account_id", "ds"]], "unit_id", "account_id", "ds").agg(
        F.sum("amount").cast(MONEY).alias("y"), F.grouping("unit_id").alias("all_units"), F.grouping("account_id").alias("all_accounts"))
    level = F.when(F.col("all_units") == 0, "unit").when(F.col("all_accounts") == 0, "account").otherwise("company")
    return (sums.select(level.alias("level"), F.coalesce("unit_id", "account_id").alias("series_id"), "ds", "y")
            .where("level = 'company' or series_id is not null"))


def forecast_levels(spark: SparkSession, txns: DataFrame, target: str, months: int = 36, pct: float = 0.0, weekly: str = "on",
                    yearly: str = "on", width: float = 0.80) -> DataFrame:
    """Forecast every series of :func:`revenue_series`; one row per series with its history and forecast totals.

    ``series``, ``models`` and ``forecast`` (daily, with scenario and bounds) are kept as tables under
    ``target`` (see ``sources.lasting``). Series with under two valued days are ``too_short`` and have no forecast.
    """
    requests.check_settings(months=months, width=width, pct=pct)
    config = ModelConfig(weekly=weekly, yearly=yearly)
    ship_package(spark)
    lasting.replace(spark, f"{target}/series", revenue_series(txns))
    series = lasting.read(spark, f"{target}/series")
    lasting.replace(spark, f"{target}/models", fit.fit_models(series, config, KEYS))
    models = lasting.read(spark, f"{target}/models")
    horizon = calendar.future_calendar(series, months, KEYS).where("is_future")
    scored = forecasts.what_if(predict.predict(models, horizon, width, KEYS), pct).drop("is_future")
    lasting.replace(spark, f"{target}/forecast", scored)
    totals = lasting.read(spark, f"{target}/forecast").groupBy(*KEYS).agg(F.sum("yhat_what_if").alias("forecast_total"))
    history = series.groupBy(*KEYS).agg(
        F.when(F.count("y") < 2, "too_short").otherwise("ok").alias("status"), F.count("y").alias("n_days"),
        F.max("ds").alias("history_end"), F.coalesce(F.sum("y"), F.lit(0)).cast(MONEY).alias("history_total"))
    return fit.join_keys(history, totals, KEYS, "left")


def company_forecast_run(spark: SparkSession, folder: str, target: str | None = None, months: int = 36, pct: float = 0.0,
                         weekly: str = "on", yearly: str = "on") -> DataFrame:
    """Forecast the company, every unit and every account from raw transactions; tables go to ``target``."""
    return forecast_levels(spark, tables.read_table(spark, folder, "revenue_txns"), target or scratch_path(spark, "company-forecast"),
                           months, pct, weekly, yearly)


COMPANY_HISTORY_SQL = f"""WITH {transactions.CURRENT_TXNS_CTE},
series AS (
  SELECT CASE WHEN grouping(unit_id) = 0 THEN 'unit' WHEN grouping(account_id) = 0 THEN 'account' ELSE 'company' END AS level,
         coalesce(unit_id, account_id) AS series_id, CAST(booked_at AS DATE) AS ds, sum(amount) AS y
  FROM current_txns GROUP BY GROUPING SETS ((ds), (unit_id, ds), (account_id, ds)))
SELECT level, series_id, CASE WHEN count(y) < 2 THEN 'too_short' ELSE 'ok' END AS status, count(y) AS n_days,
       max(ds) AS history_end, CAST(coalesce(sum(y), 0) AS DECIMAL(28,2)) AS history_total
FROM series WHERE level = 'company' OR series_id IS NOT NULL GROUP BY level, series_id"""

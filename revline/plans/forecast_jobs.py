"""Forecasting jobs over a folder of Parquet tables: select, fit, save, score and rescore.

Models are fitted once and written as a table; scoring, intervals, components,
profiles and new scenarios read the saved rows, so a new horizon, width or
what-if change needs no refit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict, seasonality, weekday_trend
from revline.forecasting.config import DASHBOARD, ModelConfig
from revline.functions import percent_change
from revline.operators import accuracy, forecasts
from revline.plans.folder_jobs import clean_series
from revline.session import scratch_path, ship_package
from revline.sources import tables


def fitted_models(spark: SparkSession, history: DataFrame, config: ModelConfig = DASHBOARD,
                  keys=("account_id",), flags: DataFrame | None = None) -> DataFrame:
    """Fit, write the model table under the checkpoint folder and return it read back."""
    ship_package(spark)
    path = scratch_path(spark, "models")
    fit.save_models(fit.fit_models(history, config, keys, flags), path)
    return fit.load_models(spark, path)


def rescore(models: DataFrame, history: DataFrame, months: int = 36, width: float = 0.80,
            pct: float = 0.0, keys=("account_id",)) -> DataFrame:
    """A new horizon, interval width and what-if scenario from saved models, without refitting."""
    cal = calendar.future_calendar(history, months, keys)
    return forecasts.what_if(predict.predict(models, cal, width, keys), pct)


def score_components(models: DataFrame, history: DataFrame, months: int = 36, width: float = 0.80, pct: float = 0.0) -> DataFrame:
    """Every modelled account's history and horizon days with components, prediction, bounds and scenario."""
    scored = predict.with_intervals(predict.decompose(models, calendar.future_calendar(history, months)), width)
    return forecasts.what_if(scored, pct).select(
        "account_id", "ds", "is_future", "trend", "weekly", "yearly", "daily", "yhat", "yhat_what_if", "yhat_lower", "yhat_upper")


def select_seasonality(spark, folder, weekly: str = "auto", yearly: str = "auto"):
    """Per-account seasonal terms from span and spacing."""
    return seasonality.select_seasonality(clean_series(spark, folder), weekly, yearly)


def fit_models(spark, folder):
    """Per-account model rows, short series marked."""
    return fitted_models(spark, clean_series(spark, folder))


def future_calendar(spark, folder, months: int = 36):
    """History days then the horizon per account."""
    return calendar.future_calendar(clean_series(spark, folder), months)


def weekday_trend_forecast(spark, folder, months: int = 36):
    """Closed-form weekday levels plus one slope."""
    return weekday_trend.weekday_trend_forecast(clean_series(spark, folder), months)


def predict_forecast(spark, folder, months: int = 36):
    """Scored calendar per account from saved models."""
    history = clean_series(spark, folder)
    models = fitted_models(spark, history)
    scored = predict.decompose(models, calendar.future_calendar(history, months))
    return scored.select("account_id", "ds", "is_future", "yhat")


def prediction_intervals(spark, folder, months: int = 36, width: float = 0.80):
    """Bounds per row for a chosen width."""
    history = clean_series(spark, folder)
    models = fitted_models(spark, history)
    return (predict.predict(models, calendar.future_calendar(history, months), width)
            .withColumn("width", F.lit(width)))


def decompose_components(spark, folder, months: int = 36):
    """Trend and seasonal parts summing to the prediction."""
    history = clean_series(spark, folder)
    models = fitted_models(spark, history)
    return predict.decompose(models, calendar.future_calendar(history, months)).select(
        "account_id", "ds", "is_future", "trend", "weekly", "yearly", "daily", "yhat")


def seasonal_profiles(spark, folder):
    """One cycle of each fitted seasonal term."""
    return predict.seasonal_profiles(fitted_models(spark, clean_series(spark, folder)))


def rescore_from_saved_models(spark, folder, months: int = 12, width: float = 0.95,
                              pct: float = 10.0):
    """Fit and save once, then score a different horizon, width and scenario from the saved rows."""
    history = clean_series(spark, folder)
    models = fitted_models(spark, history)
    return rescore(models, history, months, width, pct).select(
        "account_id", "ds", "is_future", "yhat", "yhat_what_if", "yhat_lower", "yhat_upper")


def holdout_scores(spark: SparkSession, history: DataFrame, holdout_days: int = 28,
                   config: ModelConfig = DASHBOARD, width: float = 0.80,
                   keys=("account_id",)) -> DataFrame:
    """Fit on all but each series' last ``holdout_days`` days and score the days held out.

    Returns ``keys..., ds, y, yhat, yhat_lower, yhat_upper`` for held-out days
    with a value: the model judged on data it did not see.
    """
    if holdout_days < 1:
        raise ValueError("holdout_days must be at least 1")
    ends = history.groupBy(*keys).agg(F.max("ds").alias("_end"))
    marked = (history.join(ends, list(keys))
              .withColumn("_held", F.col("ds") > F.date_sub("_end", holdout_days)))
    train = marked.where(~F.col("_held")).select(*keys, "ds", "y")
    held = marked.where(F.col("_held") & F.col("y").isNotNull()).select(*keys, "ds", "y")
    models = fitted_models(spark, train, config, keys)
    scored = predict.predict(models, held.select(*keys, "ds"), width, keys)
    return scored.join(held, [*keys, "ds"]).select(*keys, "ds", "y", "yhat", "yhat_lower",
                                                    "yhat_upper")


def holdout_accuracy(spark, folder, holdout_days: int = 28, width: float = 0.80):
    """Out-of-sample accuracy per account: MAE, RMSE, WAPE, bias and band coverage on held-out days."""
    scored = holdout_scores(spark, clean_series(spark, folder), holdout_days, DASHBOARD, width)
    metrics = accuracy.accuracy_metrics(scored, ("account_id",))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    cover = scored.groupBy("account_id").agg(
        (F.avg(inside.cast("double")) * F.lit(100.0)).alias("coverage_pct"))
    return metrics.join(cover, "account_id")


def forecast_vs_plan(spark, folder, months: int = 36):
    """The model's monthly horizon totals beside the supplied plan's, per account and month.

    Uses each account's latest supplied run and a fresh model fit over the same
    clean history; months covered by either side appear, with the gap between
    them in percent of the plan (null where the plan is missing or totals 0).
    """
    history = clean_series(spark, folder)
    plan = forecasts.scenario(tables.read_table(spark, folder, "plan_forecasts"), history, 0.0,
                              latest_only=True)
    plan_months = (forecasts.forecast_monthly_totals(plan, ("account_id",))
                   .withColumnRenamed("total", "plan_total"))
    models = fitted_models(spark, history)
    ours = rescore(models, history, months)
    model_months = (forecasts.forecast_monthly_totals(ours, ("account_id",))
                    .withColumnRenamed("total", "model_total"))
    both = model_months.join(plan_months, ["account_id", "month"], "full")
    return both.withColumn("gap_pct", percent_change("model_total", "plan_total"))

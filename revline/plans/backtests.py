"""Forecasts whose bounds come from the errors that earlier forecasts made at each distance ahead.

Every account's model is also fitted as it would have been on several days in the past. What those forecasts missed
by, in units of the model's own noise, shows how wrong forecasts get with time; its quantiles set the bounds. All fits of
an account are made in one pass over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.forecasting import fit, predict
from revline.functions.columns import DAYS_PER_HORIZON_MONTH
from revline.plans.folder_jobs import clean_series
from revline.session import scratch_path, ship_package
from revline.sources import lasting, requests

START = ("account_id", "until")
STEP_DAYS = 180
LEAST_SPAN = 730


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def past_starts(history: DataFrame) -> DataFrame:
    """``account_id, end, starts``: each account's latest day and how many steps back a forecast may start."""
    valued = F.min(F.when(F.col("y").isNotNull(), F.col("ds")))
    spans = history.groupBy("account_id").agg(F.max("ds").alias("end"), valued.alias("first"))
    steps = F.floor((F.date_diff("end", "first") - LEAST_SPAN) / STEP_DAYS).cast("int")
    return spans.select("account_id", "end", F.greatest(F.coalesce(steps, F.lit(0)), F.lit(0)).alias("starts"))


def _start(step: Column) -> Column:
    return F.date_sub("end", step * STEP_DAYS)


def _with_noise(scored: DataFrame, width: float, columns) -> DataFrame:
    """Scored days with the model's own bounds and ``sd``, the noise it was fitted with, beside ``columns``."""
    return predict.with_intervals(scored, width).select(
        *dict.fromkeys([*columns, "ds"]), "yhat", "yhat_lower", "yhat_upper", F.col("noise").alias("sd"))


def _band(errors: DataFrame, by: list[str], width: float) -> DataFrame:
    """The two quantiles between which a share of ``width`` of the errors lies, from mergeable sketches."""
    ends = F.percentile_approx("error", [(1 - width) / 2, (1 + width) / 2], 10_000)
    return errors.groupBy(*by).agg(ends.alias("band"))


def _bounds(rows: DataFrame) -> DataFrame:
    """Bounds from ``band``; the model's own where no errors are known."""
    return rows.withColumns({f"yhat_{side}": F.coalesce(F.col("yhat") + F.col("sd") * F.get("band", F.lit(i)), F.col(f"yhat_{side}"))
                             for i, side in enumerate(("lower", "upper"))})


def backtest(spark: SparkSession, history: DataFrame, target: str, months: int = 36, width: float = 0.80) -> DataFrame:
    """Forecast every account under ``target`` and report how good forecasts from past days were, by months ahead.

    The report has ``lead_month, n_accounts, n_pairs, wape_pct, coverage_pct``. Past forecasts start every 180 days back
    from an account's latest day while its valued days before span two years. An actual is judged by bounds from the errors on
    other days only: days are dealt into two halves, and each half gets the bounds of the other. The tables
    ``forecast`` (with bounds from all errors) and ``models`` are kept as in ``sources.lasting``. Months further ahead than any
    past forecast could be judged take the bounds of the last that could.
    """
    requests.check_settings(months, width)
    ship_package(spark)
    starts = _written(spark, past_starts(history), "starts")
    step = F.explode(F.sequence(F.lit(0), F.col("starts"))).alias("step")
    variants = starts.select("account_id", "end", step).select(
        "account_id", _start(F.col("step")).alias("until"), F.when(F.col("step") > 0, LEAST_SPAN).otherwise(0).alias("least_span"))
    fitted = fit.fit_variants(history, variants.withColumn("variant", F.col("until").cast("string")))
    lasting.replace(spark, f"{target}/models", fitted.withColumn("until", F.to_date("variant")).drop("variant"))
    models = lasting.read(spark, f"{target}/models")

    # Day by day, the starts from which it lies 1 to ``months`` * 30 days ahead.
    horizon = months * DAYS_PER_HORIZON_MONTH
    back = F.date_diff("end", "ds")
    nearest, farthest = F.floor(back / STEP_DAYS) + 1, F.least(F.col("starts"), F.floor((back + horizon) / STEP_DAYS))
    lead = F.ceil(F.date_diff("ds", "until") / F.lit(DAYS_PER_HORIZON_MONTH)).cast("int")
    days = (history.where("y is not null").join(starts, "account_id").where(farthest >= nearest)
            .select("account_id", "ds", F.col("y").cast("double").alias("y"), "end", F.explode(F.sequence(nearest, farthest)).alias("step"))
            .select("account_id", _start(F.col("step").cast("int")).alias("until"), "ds", "y"))
    judged = _with_noise(predict.decompose(models, days, START), width, days.columns).withColumns({
        "lead_month": lead, "error": (F.col("y") - F.col("yhat")) / F.col("sd"), "half": F.pmod(F.xxhash64("account_id", "ds"), F.lit(2))})
    judged = _written(spark, judged, "past-errors")

    # Bands are a few rows; dealing all days out by month instead would put each month into one task.
    others = _band(judged, ["lead_month", "half"], width).withColumn("half", 1 - F.col("half"))
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    report = _bounds(judged.join(F.broadcast(others), ["lead_month", "half"], "left")).groupBy("lead_month").agg(
        F.count_distinct("account_id").alias("n_accounts"), F.count("*").alias("n_pairs"),
        (F.try_divide(F.sum(F.abs(F.col("y") - F.col("yhat"))), F.sum(F.abs("y"))) * 100).alias("wape_pct"),
        (F.avg(inside.cast("double")) * 100).alias("coverage_pct"))

    # One row per month ahead, 60 at most.
    known = F.last("band", ignorenulls=True).over(Window.orderBy("lead_month"))
    bands = (spark.range(1, months + 1).select(F.col("id").cast("int").alias("lead_month"))
             .join(_band(judged, ["lead_month"], width), "lead_month", "left").select("lead_month", known.alias("band")))
    latest = starts.select("account_id", F.col("end").alias("until"), "end")
    future = _with_noise(predict.decompose_horizons(models, latest, "end", F.lit(horizon), START), width, START)
    forecast = _bounds(future.withColumn("lead_month", lead).join(F.broadcast(bands), "lead_month", "left"))
    lasting.replace(spark, f"{target}/forecast", forecast.select("account_id", "ds", "yhat", "yhat_lower", "yhat_upper"))
    return report


def backtest_forecast_run(spark: SparkSession, folder: str, target: str | None = None, months: int = 36, width: float = 0.80) -> DataFrame:
    """Forecast every account with bounds from past errors, and report these by months ahead; tables go to ``target``."""
    history = _written(spark, clean_series(spark, folder), "clean_daily_series")
    return backtest(spark, history, target or scratch_path(spark, "backtest"), months, width)

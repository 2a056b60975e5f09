"""Forecasts whose seasonal terms are chosen by what would have worked, instead of by hand.

Every account long enough is forecast over its own last year with each combination of weekly and yearly terms, from the days
before only. The combination that came closest is then fitted on all its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict
from revline.plans.folder_jobs import clean_series
from revline.session import scratch_path, ship_package
from revline.sources import lasting, requests

SETTING = ("account_id", "variant")
#: Names of the four settings, with their weekly and yearly modes.
SETTINGS = {"none": ("off", "off"), "weekly": ("on", "off"), "yearly": ("off", "on"), "both": ("on", "on")}


def testable(history: DataFrame, test_days: int) -> DataFrame:
    """``account_id, until``: the last day before the test days of each account that can be tested.

    An account's test days are the last ``test_days`` calendar days up to its latest day. One of them must have a value, and the
    valued days before must span ``test_days`` too.
    """
    ends = history.withColumn("until", F.date_sub(F.max("ds").over(Window.partitionBy("account_id")), test_days))
    before = F.when(F.col("ds") <= F.col("until"), F.col("ds"))
    return (ends.where("y is not null").groupBy("account_id", "until")
            .agg(F.date_diff(F.max(before), F.min(before)).alias("span"), F.max("ds").alias("last"))
            .where((F.col("span") >= test_days) & (F.col("last") > F.col("until"))).select("account_id", "until"))


def score_settings(history: DataFrame, test_days: int = 365) -> DataFrame:
    """``account_id, weekly, yearly, n_days, mae, chosen`` for each testable account and setting.

    ``mae`` is the mean absolute error on the ``n_days`` valued test days of the model fitted before them. The setting with
    the smallest is ``chosen``; of equal ones that with fewer terms, then weekly before yearly.
    """
    tested = testable(history, test_days)
    modes = F.explode(F.array(*(F.struct(F.lit(name).alias("variant"), F.lit(weekly).alias("weekly"), F.lit(yearly).alias("yearly"))
                                for name, (weekly, yearly) in SETTINGS.items()))).alias("mode")
    models = fit.fit_variants(history, tested.select("account_id", "until", modes).select("account_id", "until", "mode.*"))
    days = (history.where("y is not null").join(tested, "account_id").where("ds > until")
            .select("account_id", "ds", F.col("y").cast("double").alias("y"), F.explode(F.array(*map(F.lit, SETTINGS))).alias("variant")))
    errors = predict.decompose(models, days, SETTING).groupBy(*SETTING).agg(
        F.count("*").alias("n_days"), F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"))
    weekly, yearly = F.col("variant").isin("weekly", "both"), F.col("variant").isin("yearly", "both")
    best = Window.partitionBy("account_id").orderBy("mae", weekly.cast("int") + yearly.cast("int"), yearly)
    return errors.select("account_id", weekly.alias("weekly"), yearly.alias("yearly"), "n_days", "mae",
                         (F.row_number().over(best) == 1).alias("chosen"))


def tune(spark: SparkSession, history: DataFrame, target: str, months: int = 36, test_days: int = 365) -> DataFrame:
    """Forecast every account under ``target`` with its best setting; returns the scores of :func:`score_settings`.

    Accounts too short to test take the terms that the span and spacing of their days suggest. Those with under two valued days
    have no forecast. The tables ``scores``, ``models`` and ``forecast`` are kept as in ``sources.lasting``.
    """
    requests.check_settings(months)
    if test_days < 1:
        raise ValueError(f"test_days must be at least 1, not {test_days}")
    ship_package(spark)
    lasting.replace(spark, f"{target}/scores", score_settings(history, test_days), test_days=test_days)
    scores = lasting.read(spark, f"{target}/scores")
    mode = lambda term: F.when(F.col(term).isNull(), "auto").when(F.col(term), "on").otherwise("off").alias(term)
    wanted = (history.select("account_id").distinct().join(scores.where("chosen"), "account_id", "left")
              .select("account_id", F.lit("chosen").alias("variant"), mode("weekly"), mode("yearly")))
    lasting.replace(spark, f"{target}/models", fit.fit_variants(history, wanted).drop("variant"))
    horizon = calendar.future_calendar(history, months).where("is_future").drop("is_future")
    lasting.replace(spark, f"{target}/forecast", predict.predict(lasting.read(spark, f"{target}/models"), horizon), months=months)
    return scores


def tuned_forecast_run(spark: SparkSession, folder: str, target: str | None = None, months: int = 36, test_days: int = 365) -> DataFrame:
    """Choose each account's seasonal terms by its last year and forecast with them; tables go to ``target``."""
    path = scratch_path(spark, "clean_daily_series")
    clean_series(spark, folder).write.parquet(path)
    return tune(spark, spark.read.parquet(path), target or scratch_path(spark, "tuned"), months, test_days)

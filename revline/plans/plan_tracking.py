"""Supplied plans against the actuals that came in after they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import forecasts
from revline.sources import daily, tables


def all_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily series over first and later loads together."""
    loads = tables.read_table(spark, folder, "daily_revenue").unionByName(
        tables.read_table(spark, folder, "daily_revenue_updates"))
    return daily.clean_daily_series(loads)


def plan_bias_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Plan error by how many 30-day months ahead each day was forecast, over all runs and accounts.

    Only days after a run was made count: for earlier ones the plan knew the actuals.
    """
    made = F.to_date("created_at")
    plan = tables.read_table(spark, folder, "plan_forecasts").where(F.col("ds") > made) \
        .groupBy("run_id", "ds").agg(F.first("account_id").alias("account_id"), F.first("yhat").alias("yhat"),
                                     F.first(F.date_diff("ds", made)).alias("lead"))
    error = F.col("yhat") - F.col("y")
    return plan.join(all_actuals(spark, folder).where("y is not null"), ["account_id", "ds"]) \
        .groupBy(F.ceil(F.col("lead") / 30).cast("int").alias("lead_month")).agg(
            F.countDistinct("run_id").alias("n_runs"), F.count("*").alias("n_pairs"),
            F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
            (F.sum(F.abs(error)) / F.nullif(F.sum(F.abs("y")), F.lit(0.0)) * 100).alias("wape_pct"),
            F.avg(error).alias("bias"))


def plan_tracking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's monthly plan beside what came in, and where the month lands with the plan for open days.

    Uses each account's latest run and its days after the history that the plan was made
    from. A day is open until the account has a value for it.
    """
    history = daily.clean_daily_series(tables.read_table(spark, folder, "daily_revenue"))
    plan = forecasts.scenario(tables.read_table(spark, folder, "plan_forecasts"), history, 0.0, latest_only=True) \
        .where("is_future").select("account_id", "ds", "yhat")
    actuals = all_actuals(spark, folder).where("y is not null")
    by_account = plan.join(actuals, ["account_id", "ds"], "left").groupBy("account_id", F.trunc("ds", "month").alias("month")) \
        .agg(F.count("y").alias("n_reported"), F.count_if(F.isnull("y")).alias("n_open"), F.sum("yhat").alias("plan_total"),
             F.coalesce(F.sum("y"), F.lit(0.0)).alias("actual_total"),
             F.sum(F.when(F.col("y").isNotNull(), F.col("yhat"))).alias("due"),
             F.coalesce(F.sum(F.when(F.isnull("y"), F.col("yhat"))), F.lit(0.0)).alias("open"))
    units = tables.read_table(spark, folder, "accounts").select("account_id", "unit_id")
    sums = ("n_reported", "n_open", "plan_total", "actual_total", "due", "open")
    return by_account.join(units, "account_id", "left").groupBy("unit_id", "month").agg(*[F.sum(c).alias(c) for c in sums]) \
        .select("unit_id", "month", "n_reported", "n_open", "plan_total", "actual_total",
                ((F.col("actual_total") - F.col("due")) / F.nullif(F.col("due"), F.lit(0.0)) * 100).alias("gap_pct"),
                (F.col("actual_total") + F.col("open")).alias("outlook_total"))

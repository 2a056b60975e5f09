"""Alerts for days whose revenue leaves the supplied forecast band, kept current from a stream of loads.

Each micro-batch judges the days it brought a new value for and writes the outcome, also when there is nothing
to report any more. A day's newest outcome counts, so a correction raises, changes or withdraws an alert,
however late it arrives.

The bands are written once, when a state folder is first used: alerts raised by different batches then rest on the
same plan. A new plan needs a new state folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import forecasts
from revline.sources import lasting
from revline.streaming import versioned
from revline.streaming.daily_loads import latest_days

ALERT = ("y", "yhat_lower", "yhat_upper", "side")


def band_side(y: Column, lower: Column, upper: Column) -> Column:
    """``below`` or ``above`` the band; null inside it, on a bound, and if a value is missing."""
    known = y.isNotNull() & lower.isNotNull() & upper.isNotNull()
    return F.when(known & (y < lower), "below").when(known & (y > upper), "above")


def keep_bands(spark: SparkSession, plan: DataFrame, root: str) -> DataFrame:
    """``account_id, ds, yhat_lower, yhat_upper`` of each account's latest run, written under ``root`` on first use."""
    bands = lasting.read(spark, f"{root}/bands")
    if bands is None:
        lasting.replace(spark, f"{root}/bands", forecasts.latest_forecast(plan).select("account_id", "ds", "yhat_lower", "yhat_upper"))
        bands = lasting.read(spark, f"{root}/bands")
    return bands


def _newest(changes: DataFrame) -> DataFrame:
    outcome = F.max_by(F.struct(*ALERT), versioned.BATCH).alias("_alert")
    return changes.groupBy("account_id", "ds").agg(outcome).select("account_id", "ds", "_alert.*")


def run_alert_stream(spark: SparkSession, source: DataFrame, plan: DataFrame, root: str):
    """Judge all loads that ``source`` has by now; returns the running query. The next run goes on where it stopped."""
    versioned.use_disk_backed_state(spark)
    bands = keep_bands(spark, plan, root)

    def judge(days: DataFrame, batch_id: int) -> None:
        values = days.select("account_id", "ds", "_latest.y").join(bands, ["account_id", "ds"])
        side = band_side(F.col("y"), F.col("yhat_lower"), F.col("yhat_upper"))
        versioned.add_changes(spark, values.withColumn("side", side), root, batch_id, _newest)

    return (latest_days(source).writeStream.outputMode("update").foreachBatch(judge)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``account_id, ds, y, yhat_lower, yhat_upper, side``: the alerts that stand after the last finished batch."""
    found = versioned.folded(spark, root, _newest)
    if found is None:
        return spark.createDataFrame([], "account_id long, ds date, y double, yhat_lower double, yhat_upper double, side string")
    return found.where("side is not null")

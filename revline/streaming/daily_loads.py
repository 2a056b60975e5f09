"""The clean daily series maintained from a stream of raw daily revenue loads.

The clean value of a day is the largest non-null value among its latest load's
rows, which is the maximum of ``(loaded_at, y)``: an associative reduction, so
Spark's own streaming aggregation keeps it exactly, whatever the arrival
order, with its state in the checkpoint. Each micro-batch writes the days it
updated; the newest value of a day counts. Rows whose date text is
not a real day are appended to a quarantine table by a second query with the
exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.functions import day_from_text, nan_to_null
from revline.streaming import versioned


def _latest_value(changes: DataFrame) -> DataFrame:
    return changes.groupBy("account_id", "ds").agg(F.max_by("y", versioned.BATCH).alias("y"))


def _upsert(spark: SparkSession, updates: DataFrame, batch_id: int, root: str) -> None:
    rows = updates.select("account_id", "ds", F.col("_latest.y").alias("y"))
    versioned.add_changes(spark, rows, root, batch_id, _latest_value)


def latest_days(source: DataFrame) -> DataFrame:
    """``account_id, ds, _latest``: each day's latest load and its largest value, over a stream or a table of loads."""
    return (source.withColumn("_day", day_from_text("ds")).where(F.col("_day").isNotNull())
            .select("account_id", F.col("_day").alias("ds"), "loaded_at", nan_to_null("y").alias("y"))
            .groupBy("account_id", "ds")
            .agg(F.max(F.struct("loaded_at", "y")).alias("_latest")))


def run_clean_stream(spark: SparkSession, source: DataFrame, root: str, available_now: bool = True):
    """Start the clean-series and quarantine queries over ``source``; returns both queries."""
    versioned.use_disk_backed_state(spark)
    w1 = (latest_days(source).writeStream.outputMode("update")
          .foreachBatch(lambda df, bid: _upsert(spark, df, bid, root))
          .option("checkpointLocation", f"{root}/checkpoint"))
    bad = source.where(day_from_text("ds").isNull())
    w2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("path", f"{root}/quarantine")
          .option("checkpointLocation", f"{root}/quarantine_checkpoint"))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()


def read_clean_table(spark: SparkSession, root: str) -> DataFrame:
    table = versioned.folded(spark, root, _latest_value)
    if table is None:
        return spark.createDataFrame([], "account_id bigint, ds date, y double")
    return table.select("account_id", "ds", "y")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")

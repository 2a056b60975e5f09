"""Streaming jobs over a folder's tables: read as streams, run to the end of the input, read results.

A table's files are read as a file stream, oldest first; new files are picked up
by the next run with the same state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revline.session import scratch_path
from revline.sources import daily, tables
from revline.streaming import daily_loads, plan_alerts, transactions


def stream_of(spark: SparkSession, folder: str, table: str, max_files: int = 1000) -> DataFrame:
    """The table's files as a stream, oldest first, up to ``max_files`` in a micro-batch.

    A table is ``{table}.parquet``, one file or a folder of part files, with later
    deliveries beside it as ``{table}-*.parquet``. Other tables whose names begin alike are
    not touched.
    """
    path = f"{folder}/{table}[.-]*"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def unit_revenue_from_stream(spark: SparkSession, folder: str, root: str,
                             grain: str = "day") -> DataFrame:
    """Run the unit revenue stream over ``folder``'s deliveries to the end and return one table.

    The stream keeps the daily and the monthly table from one state; ``grain``
    picks which one is returned.
    """
    query = transactions.run_revenue_stream(spark, stream_of(spark, folder, "revenue_txns"), root,
                                            "unit_id", ("day", "month"))
    query.awaitTermination()
    return transactions.read_revenue_table(spark, root, "unit_id", grain)


def clean_series_from_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the clean-series stream over ``folder``'s loads to the end and return the table."""
    clean_q, bad_q = daily_loads.run_clean_stream(spark, stream_of(spark, folder, "daily_revenue"),
                                                  root)
    clean_q.awaitTermination()
    bad_q.awaitTermination()
    return daily_loads.read_clean_table(spark, root)


def stream_unit_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per unit kept current from the transaction stream, late rows and corrections included."""
    return unit_revenue_from_stream(spark, folder, scratch_path(spark, "stream_unit_daily"), "day")


def stream_unit_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per unit kept current from the transaction stream."""
    return unit_revenue_from_stream(spark, folder, scratch_path(spark, "stream_unit_monthly"),
                                    "month")


def stream_clean_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily series kept current from a stream of loads, bad dates quarantined."""
    return clean_series_from_stream(spark, folder, scratch_path(spark, "stream_clean"))


def plan_alerts_from_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the alert stream over ``folder``'s later loads to the end and return the alerts that stand."""
    plan = tables.read_table(spark, folder, "plan_forecasts")
    plan_alerts.run_alert_stream(spark, stream_of(spark, folder, "daily_revenue_updates"), plan, root).awaitTermination()
    return plan_alerts.read_alerts(spark, root)


def stream_plan_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Days whose revenue lies outside the supplied forecast band, kept current from a stream of loads, corrections included."""
    return plan_alerts_from_stream(spark, folder, state or scratch_path(spark, "stream_plan_alerts"))


PLAN_ALERTS_SQL = "WITH " + daily.CLEAN_DAILY_SERIES_CTE.replace("FROM daily_revenue\n", "FROM daily_revenue_updates\n") + """,
runs AS (
  SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY created_at DESC, run_id DESC) AS place
  FROM (SELECT DISTINCT * FROM plan_forecasts))
SELECT account_id, ds, y, yhat_lower, yhat_upper, CASE WHEN y < yhat_lower THEN 'below' ELSE 'above' END AS side
FROM clean_daily_series JOIN runs USING (account_id, ds)
WHERE place = 1 AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AND (y < yhat_lower OR y > yhat_upper)"""

"""Writing forecasts out: CSV exports per series and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.forecasting.fit import deal_series
from revline.functions.columns import DAYS_PER_HORIZON_MONTH

# Exported numbers are written as fixed-point decimals, never in exponent form.
EXPORT_DECIMAL = T.DecimalType(38, 10)
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def export_forecast_csv(horizon: DataFrame, root: str, value_col: str = "yhat_what_if",
                        keys=("account_id",), months: int | None = None) -> list[str]:
    """Write each series' horizon as CSV: header ``ds, <value_col>, yhat_lower, yhat_upper``, no index.

    Files go to ``{root}/forecast_{months}_months/{key}=<value>/``, where
    ``months`` is the horizon's days / 30, rounded to at least 1 (taken per series when not given).
    Rows are repartitioned by key so each series lands in one file, and in as many tasks as the session has shuffle
    partitions, since opening the files takes most of the time, whatever their size. The number
    of horizon folders is bounded by the allowed horizons (1 to 60 months), so
    the driver only ever sees that short list. Returns the folders written.
    """
    cols = ["ds", value_col, "yhat_lower", "yhat_upper"]
    out = horizon.select(*keys, F.col("ds").cast("date").alias("ds"), *cols[1:])
    if months is None:
        per_series = Window.partitionBy(*keys)
        out = out.withColumn("_months", F.greatest(F.lit(1), F.round(
            F.count(F.lit(1)).over(per_series) / F.lit(DAYS_PER_HORIZON_MONTH)).cast("int")))
        out = out.persist()
        horizons = sorted(r[0] for r in out.select("_months").distinct().collect())
    else:
        out = out.withColumn("_months", F.lit(int(months)))
        horizons = [int(months)]
    paths = []
    for m in horizons:
        path = f"{root.rstrip('/')}/forecast_{m}_months"
        # Numbers become decimals only after they were sent to their task, as they are much smaller before.
        (deal_series(out.where(F.col("_months") == m).drop("_months"), keys)
         .withColumns({c: F.col(c).cast(EXPORT_DECIMAL) for c in cols[1:]})
         .write.mode("overwrite").partitionBy(*keys)
         .option("header", True).csv(path))
        paths.append(path)
    if months is None:
        out.unpersist()
    return paths


def read_forecast_csv(spark: SparkSession, paths: list[str], value_col: str = "yhat_what_if",
                      key_types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read exported horizons back: ``keys..., ds, <value_col>, yhat_lower, yhat_upper``."""
    key_types = key_types or {"account_id": T.LongType()}
    schema = T.StructType([T.StructField("ds", T.DateType()),
                           T.StructField(value_col, T.DoubleType()),
                           T.StructField("yhat_lower", T.DoubleType()),
                           T.StructField("yhat_upper", T.DoubleType()),
                           *[T.StructField(k, t) for k, t in key_types.items()]])
    if not paths:
        return spark.createDataFrame([], schema).select(*key_types, "ds", value_col,
                                                        "yhat_lower", "yhat_upper")
    # By default each series' folder is listed in a task of its own, which takes far longer to schedule than to do.
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        parts = [spark.read.schema(schema).option("header", True).csv(p)
                 .select(*key_types, "ds", value_col, "yhat_lower", "yhat_upper") for p in paths]
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""In-sample forecast accuracy: pairing actuals with fitted values, error terms and metrics.

Metrics use the fitted ``yhat``, not the scenario. Each run pairs separately,
so an account with two runs yields two pairs per day. All metrics over the same
pairs are computed in one aggregate, so the pairs are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import error_terms as error_columns


def join_actuals(forecast: DataFrame, history: DataFrame, keys=("account_id",)) -> DataFrame:
    """``run_id, keys..., ds, y, yhat``: each actual day beside the forecast's value for it.

    ``run_id`` is carried when the forecast has one (supplied runs); a model's
    own forecast is keyed by the series alone.
    """
    run = [c for c in ("run_id",) if c in forecast.columns and c not in keys]
    actual = history.select(*keys, "ds", "y")
    return (forecast.select(*run, *keys, "ds", "yhat")
            .join(actual, [*keys, "ds"], "inner")
            .select(*run, *keys, "ds", "y", "yhat"))


def error_terms(pairs: DataFrame) -> DataFrame:
    """Adds ``error = yhat - y`` (positive means over-forecasting), its absolute value and square."""
    err, abs_err, sq_err = error_columns("y", "yhat")
    return pairs.select("*", err.alias("error"), abs_err.alias("abs_error"),
                        sq_err.alias("sq_error"))


def accuracy_metrics(pairs: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys..., n_pairs, mae, rmse, wape_pct, bias`` over pairs with a non-null actual.

    WAPE is null when the actuals sum to 0 in absolute value. ``|bias| <= mae <= rmse``.
    """
    err = F.col("yhat") - F.col("y")
    return (pairs.where(F.col("y").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.try_divide(F.sum(F.abs(err)), F.sum(F.abs("y"))) * F.lit(100.0)).alias("wape_pct"),
        F.avg(err).alias("bias")))


def interval_coverage(forecast: DataFrame, history: DataFrame, keys=("account_id",)) -> DataFrame:
    """Share of actual days inside each run's band, over pairs with an actual and both bounds."""
    actual = history.where(F.col("y").isNotNull()).select(*keys, "ds", "y")
    pairs = (forecast.where(F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull())
             .select("run_id", *keys, "ds", "yhat_lower", "yhat_upper")
             .join(actual, [*keys, "ds"], "inner"))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return (pairs.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(inside).alias("n_inside"))
            .withColumn("coverage_pct", F.col("n_inside") / F.col("n_pairs") * F.lit(100.0)))


# DuckDB statements (prefix with the clean-series and forecast CTEs).
PAIRS_CTE = """
pairs AS (
  SELECT f.run_id, f.account_id, f.ds, c.y, f.yhat, f.yhat_lower, f.yhat_upper
  FROM forecast_rows f JOIN clean_daily_series c ON f.account_id = c.account_id AND f.ds = c.ds
)"""

JOIN_ACTUALS_BODY = "SELECT run_id, account_id, ds, y, yhat FROM pairs"

ERROR_TERMS_BODY = """
SELECT run_id, ds, yhat - y AS error, abs(yhat - y) AS abs_error, (yhat - y) * (yhat - y) AS sq_error
FROM pairs"""

RUN_METRICS_BODY = """
SELECT run_id, count(*) AS n_pairs, avg(abs(yhat - y)) AS mae, sqrt(avg((yhat - y) * (yhat - y))) AS rmse,
       sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) * 100 AS wape_pct, avg(yhat - y) AS bias
FROM pairs WHERE y IS NOT NULL GROUP BY run_id"""

MAE_BODY = "SELECT run_id, n_pairs, mae FROM (" + RUN_METRICS_BODY + ")"
RMSE_BODY = "SELECT run_id, rmse FROM (" + RUN_METRICS_BODY + ")"
WAPE_BODY = "SELECT run_id, wape_pct FROM (" + RUN_METRICS_BODY + ")"
FORECAST_BIAS_BODY = "SELECT run_id, bias FROM (" + RUN_METRICS_BODY + ")"

INTERVAL_COVERAGE_BODY = """
SELECT run_id, count(*) AS n_pairs, count(*) FILTER (WHERE y BETWEEN yhat_lower AND yhat_upper) AS n_inside,
       count(*) FILTER (WHERE y BETWEEN yhat_lower AND yhat_upper) * 100.0 / count(*) AS coverage_pct
FROM pairs WHERE y IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL GROUP BY run_id"""


def _pairs_sql(body: str) -> str:
    from revline.operators.forecasts import forecast_sql
    return forecast_sql(body, PAIRS_CTE)


JOIN_ACTUALS_SQL = _pairs_sql(JOIN_ACTUALS_BODY)
ERROR_TERMS_SQL = _pairs_sql(ERROR_TERMS_BODY)
MAE_SQL = _pairs_sql(MAE_BODY)
RMSE_SQL = _pairs_sql(RMSE_BODY)
WAPE_SQL = _pairs_sql(WAPE_BODY)
FORECAST_BIAS_SQL = _pairs_sql(FORECAST_BIAS_BODY)
INTERVAL_COVERAGE_SQL = _pairs_sql(INTERVAL_COVERAGE_BODY)

"""Least-squares forecast with one linear trend and one level per weekday, in closed form.

This is the model with the yearly term, changepoints and priors switched off
(three weekly harmonics span exactly the weekday contrasts), solved without any
iterative step: per series, the common slope is

    b = sum_w Sxy_w / sum_w Sxx_w

over weekday groups ``w`` (centred sums), and each level is
``a_w = mean_w(y) - b * mean_w(t)``. The centred sums come from Spark's
numerically stable ``covar_pop`` and ``var_pop`` in one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.forecasting.calendar import future_calendar


def weekday_trend_models(series: DataFrame, keys=("account_id",)) -> DataFrame:
    """``keys..., first_ds, weekday, level, slope`` for series whose values cover all seven weekdays."""
    valued = series.where(F.col("y").isNotNull())
    first = valued.groupBy(*keys).agg(F.min("ds").alias("first_ds"))
    rows = (valued.join(first, list(keys))
            .select(*keys, "first_ds", F.dayofweek("ds").alias("weekday"),
                    F.date_diff("ds", "first_ds").cast("double").alias("t"),
                    F.col("y").cast("double").alias("y")))
    per_day = rows.groupBy(*keys, "first_ds", "weekday").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("t_mean"), F.avg("y").alias("y_mean"),
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"))
    totals = per_day.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_weekdays"),
        F.sum(F.col("cov") * F.col("n")).alias("_sxy"),
        F.sum(F.col("var") * F.col("n")).alias("_sxx"))
    slope = F.coalesce(F.try_divide(F.col("_sxy"), F.col("_sxx")), F.lit(0.0))
    full = totals.where(F.col("_weekdays") == 7).select(*keys, slope.alias("slope"))
    return (per_day.join(full, list(keys))
            .select(*keys, "first_ds", "weekday",
                    (F.col("y_mean") - F.col("slope") * F.col("t_mean")).alias("level"), "slope"))


def weekday_trend_forecast(series: DataFrame, months: int = 36, keys=("account_id",)) -> DataFrame:
    """``keys..., ds, is_future, yhat`` over history days and ``months * 30`` future days."""
    models = weekday_trend_models(series, keys)
    cal = future_calendar(series, months, keys).withColumn("weekday", F.dayofweek("ds"))
    return (cal.join(models, [*keys, "weekday"])
            .select(*keys, "ds", "is_future",
                    (F.col("level") + F.col("slope")
                     * F.date_diff("ds", "first_ds").cast("double")).alias("yhat")))


WEEKDAY_TREND_FORECAST_BODY = """
, valued AS (SELECT account_id, ds, y FROM clean_daily_series WHERE y IS NOT NULL),
firsts AS (SELECT account_id, min(ds) AS first_ds FROM valued GROUP BY account_id),
rows AS (
  SELECT v.account_id, f.first_ds, dayofweek(v.ds) AS weekday,
         CAST(date_diff('day', f.first_ds, v.ds) AS DOUBLE) AS t, v.y
  FROM valued v JOIN firsts f USING (account_id)),
per_day AS (
  SELECT account_id, first_ds, weekday, count(*) AS n, avg(t) AS t_mean, avg(y) AS y_mean,
         covar_pop(t, y) AS cov, var_pop(t) AS var
  FROM rows GROUP BY ALL),
slopes AS (
  SELECT account_id, coalesce(sum(cov * n) / nullif(sum(var * n), 0), 0.0) AS slope
  FROM per_day GROUP BY account_id HAVING count(*) = 7),
models AS (
  SELECT p.account_id, p.first_ds, p.weekday, p.y_mean - s.slope * p.t_mean AS level, s.slope
  FROM per_day p JOIN slopes s USING (account_id)),
calendar AS (
  SELECT DISTINCT account_id, ds, false AS is_future FROM clean_daily_series
  UNION ALL
  SELECT account_id, CAST(unnest(generate_series(max(ds) + INTERVAL 1 DAY, max(ds) + INTERVAL 1080 DAY,
                                                  INTERVAL 1 DAY)) AS DATE), true
  FROM clean_daily_series GROUP BY account_id)
SELECT c.account_id, c.ds, c.is_future,
       m.level + m.slope * CAST(date_diff('day', m.first_ds, c.ds) AS DOUBLE) AS yhat
FROM calendar c JOIN models m ON c.account_id = m.account_id AND dayofweek(c.ds) = m.weekday"""


def _clean_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + body


WEEKDAY_TREND_FORECAST_SQL = _clean_sql(WEEKDAY_TREND_FORECAST_BODY)

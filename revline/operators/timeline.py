"""The combined revenue curve: history followed by forecast, with one running total.

A union promises no order, so each row carries ``seg_order`` (0 history, 1
forecast) and the running total is ordered by ``(seg_order, ds)`` within the
series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.operators import windows

HISTORICAL = "Historical"
FORECAST = "Forecast"


def tag_segment(df: DataFrame, value_col: str, label: str, order: int, keys=("account_id",)) -> DataFrame:
    """``keys..., ds, type, value, seg_order``: one segment of a timeline."""
    return df.select(*keys, "ds", F.lit(label).alias("type"),
                     F.col(value_col).cast("double").alias("value"),
                     F.lit(order).alias("seg_order"))


def union_timeline(history: DataFrame, scen: DataFrame, include_fitted: bool = False,
                   keys=("account_id",)) -> DataFrame:
    """History rows, then the forecast's future rows (or all its rows with ``include_fitted``).

    ``include_fitted`` reproduces a curve on which past days count twice:
    once as actuals and once as fitted values.
    """
    fc = scen if include_fitted else scen.where("is_future")
    return (tag_segment(history, "y", HISTORICAL, 0, keys)
            .unionByName(tag_segment(fc, "yhat_what_if", FORECAST, 1, keys)))


def cumulative_timeline(history: DataFrame, scen: DataFrame, include_fitted: bool = False,
                        keys=("account_id",)) -> DataFrame:
    """The combined curve with ``cumulative_revenue`` running through both segments.

    Only series with history appear; ``scen`` holds one forecast per series.
    """
    hist_keys = history.select(*keys).distinct()
    fc = scen.join(hist_keys, list(keys), "left_semi")
    timeline = union_timeline(history, fc, include_fitted, keys)
    return (timeline
            .withColumn("cumulative_revenue",
                        windows.running_total("value", keys, ("seg_order", "ds")))
            .select(*keys, "ds", "type", "value", "cumulative_revenue"))


def timeline_segment(timeline: DataFrame, label: str = FORECAST) -> DataFrame:
    """One segment of a combined curve, cut after the running total is taken."""
    if label not in (HISTORICAL, FORECAST):
        raise ValueError(f"label must be {HISTORICAL!r} or {FORECAST!r}")
    return timeline.where(F.col("type") == label)


# DuckDB statements (prefix with the clean-series and forecast CTEs).
def _timeline_sql(include_fitted: bool) -> str:
    cut = "" if include_fitted else " AND is_future"
    return f"""
SELECT account_id, ds, type, value,
       CASE WHEN value IS NOT NULL THEN sum(value) OVER (PARTITION BY account_id ORDER BY seg_order, ds
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative_revenue
FROM (
  SELECT account_id, ds, 'Historical' AS type, y AS value, 0 AS seg_order FROM clean_daily_series
  UNION ALL
  SELECT account_id, ds, 'Forecast', yhat_what_if, 1 FROM latest_scenario
  WHERE account_id IN (SELECT account_id FROM clean_daily_series){cut})"""


CUMULATIVE_TIMELINE_BODY = _timeline_sql(False)
CUMULATIVE_TIMELINE_WITH_FITTED_BODY = _timeline_sql(True)
TIMELINE_SEGMENT_BODY = "SELECT * FROM (" + CUMULATIVE_TIMELINE_BODY + ") WHERE type = 'Forecast'"


def _timeline_statement(body: str) -> str:
    from revline.operators.forecasts import forecast_sql
    return forecast_sql(body)


CUMULATIVE_TIMELINE_SQL = _timeline_statement(CUMULATIVE_TIMELINE_BODY)
CUMULATIVE_TIMELINE_WITH_FITTED_SQL = _timeline_statement(CUMULATIVE_TIMELINE_WITH_FITTED_BODY)
TIMELINE_SEGMENT_SQL = _timeline_statement(TIMELINE_SEGMENT_BODY)

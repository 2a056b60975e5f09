"""Per-series choice of seasonal terms from the span and spacing of its dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.forecasting import config as cfg


def decide(mode: str | Column, automatic: Column) -> Column:
    """``on`` forces true, ``off`` false, ``auto`` takes the automatic rule."""
    if isinstance(mode, str):
        if mode not in ("on", "off", "auto"):
            raise ValueError(f"seasonality mode must be on, off or auto, not {mode!r}")
        return F.lit(mode == "on") if mode != "auto" else F.coalesce(automatic, F.lit(False))
    return (F.when(mode == "on", F.lit(True)).when(mode == "off", F.lit(False))
            .otherwise(F.coalesce(automatic, F.lit(False))))


def span_and_gap(series: DataFrame, keys=("account_id",)) -> DataFrame:
    """``keys..., span_days, min_gap_days`` over the rows with a value.

    The smallest positive gap between consecutive days is null with fewer than
    two days. One window over each series' days (bounded by the time span).
    """
    valued = series.where(F.col("y").isNotNull()).select(*keys, "ds")
    prev = F.lag("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    gaps = valued.withColumn("_gap", F.date_diff(F.col("ds"), prev))
    return gaps.groupBy(*keys).agg(
        F.date_diff(F.max("ds"), F.min("ds")).alias("span_days"),
        F.min(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("min_gap_days"))


def seasonality_flags(weekly: str | Column = "auto", yearly: str | Column = "auto",
                      daily: str | Column = "auto") -> list[Column]:
    """The three decision columns, given ``span_days`` and ``min_gap_days`` columns."""
    span, gap = F.col("span_days"), F.col("min_gap_days")
    auto_weekly = (span >= cfg.WEEKLY_MIN_SPAN) & (gap < cfg.WEEKLY_MAX_GAP)
    auto_yearly = span >= cfg.YEARLY_MIN_SPAN
    auto_daily = (span >= cfg.DAILY_MIN_SPAN) & (gap < cfg.DAILY_MAX_GAP)
    return [decide(weekly, auto_weekly).alias("weekly"),
            decide(yearly, auto_yearly).alias("yearly"),
            decide(daily, auto_daily).alias("daily")]


def select_seasonality(series: DataFrame, weekly: str = "auto", yearly: str = "auto",
                       daily: str = "auto", keys=("account_id",)) -> DataFrame:
    """``keys..., span_days, min_gap_days, weekly, yearly, daily`` per series with a value."""
    return span_and_gap(series, keys).select(
        *keys, "span_days", "min_gap_days", *seasonality_flags(weekly, yearly, daily))


SELECT_SEASONALITY_BODY = """
SELECT account_id, span_days, min_gap_days,
       coalesce(span_days >= 14 AND min_gap_days < 7, false) AS weekly,
       coalesce(span_days >= 730, false) AS yearly,
       coalesce(span_days >= 2 AND min_gap_days < 1, false) AS daily
FROM (
  SELECT account_id, CAST(date_diff('day', min(ds), max(ds)) AS INTEGER) AS span_days,
         CAST(min(gap) FILTER (WHERE gap > 0) AS INTEGER) AS min_gap_days
  FROM (SELECT account_id, ds, date_diff('day', lag(ds) OVER (PARTITION BY account_id ORDER BY ds), ds) AS gap
        FROM clean_daily_series WHERE y IS NOT NULL)
  GROUP BY account_id)"""


def _clean_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + "\n" + body


SELECT_SEASONALITY_SQL = _clean_sql(SELECT_SEASONALITY_BODY)

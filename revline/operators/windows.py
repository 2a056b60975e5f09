"""Row-framed window operators: moving averages, running totals and per-series tails.

Windows are partitioned by the series key and ordered by day. A daily series
holds at most one row per calendar day, so a partition is bounded by the length
of the time span, not by the size of the raw data; the moving average and the
running total over the same ordering share one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.operators.kpis import KEYS


def trailing_mean(value: str, keys=KEYS, n: int = 30, order=("ds",)) -> Column:
    """Mean over this row and the ``n - 1`` before it; null unless all ``n`` exist and are non-null.

    Rows are counted whatever the gaps between dates.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
    v = F.col(value)
    return F.when(F.count(v).over(frame) == n, F.avg(v.cast("double")).over(frame))


def running_total(value: str, keys=KEYS, order=("ds",)) -> Column:
    """Running sum of non-null values; null on a row whose own value is null."""
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    return F.when(v.isNotNull(), F.sum(v).over(frame))


def moving_average(series: DataFrame, keys=KEYS, n: int = 30, value: str = "y",
                   name: str = "ma") -> DataFrame:
    """Adds the trailing ``n``-row mean of ``value`` per series."""
    return series.withColumn(name, trailing_mean(value, keys, n))


def cumulative_revenue(series: DataFrame, keys=KEYS, value: str = "y",
                       name: str = "cumulative_revenue") -> DataFrame:
    """Adds the running total of ``value`` per series; it resumes after a null."""
    return series.withColumn(name, running_total(value, keys))


def tail_rows(df: DataFrame, n: int, keys=("run_id",), order: str = "ds") -> DataFrame:
    """The ``n`` rows with the latest ``order`` value per key (all rows if fewer).

    A rank filter, so Spark may keep only each partition's top ``n`` per key
    before the exchange; nothing is collected to the driver.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    latest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(latest_first))
            .where(F.col("_rank") <= n).drop("_rank"))


MOVING_AVERAGE_30_BODY = """
SELECT account_id, ds, y,
       CASE WHEN count(y) OVER w = 30 THEN avg(y) OVER w END AS ma
FROM clean_daily_series
WINDOW w AS (PARTITION BY account_id ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

CUMULATIVE_REVENUE_BODY = """
SELECT account_id, ds, y,
       CASE WHEN y IS NOT NULL THEN sum(y) OVER (PARTITION BY account_id ORDER BY ds
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative_revenue
FROM clean_daily_series"""


def _clean_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + "\n" + body


MOVING_AVERAGE_30_SQL = _clean_sql(MOVING_AVERAGE_30_BODY)
CUMULATIVE_REVENUE_SQL = _clean_sql(CUMULATIVE_REVENUE_BODY)

"""Dates to score per series: its history days, then a horizon of consecutive days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.forecasting.fit import deal_series
from revline.functions.columns import DAYS_PER_HORIZON_MONTH


def future_calendar(history: DataFrame, months: int | Column = 36, keys=("account_id",)) -> DataFrame:
    """``keys..., ds, is_future``: distinct history days (gaps stay gaps), then ``months * 30`` days.

    The horizon is generated per series from its last day with ``sequence``, so
    it is produced where that series' rows live. Series are dealt to all tasks first: one row each is
    so little that adaptive execution would put them into one task, which then made all the days.
    """
    if isinstance(months, int) and not 1 <= months <= 60:
        raise ValueError("months must be between 1 and 60")
    days = months * DAYS_PER_HORIZON_MONTH if isinstance(months, int) else months * F.lit(DAYS_PER_HORIZON_MONTH)
    past = history.select(*keys, "ds").distinct().withColumn("is_future", F.lit(False))
    ends = deal_series(history.groupBy(*keys).agg(F.max("ds").alias("_end")), (*keys, "_end"))
    future = ends.select(*keys, F.explode(F.sequence(F.date_add("_end", 1),
                                                     F.date_add("_end", days))).alias("ds"),
                         F.lit(True).alias("is_future"))
    return past.unionByName(future)


FUTURE_CALENDAR_BODY = """
SELECT account_id, ds, false AS is_future FROM (SELECT DISTINCT account_id, ds FROM clean_daily_series)
UNION ALL
SELECT account_id, CAST(unnest(generate_series(max(ds) + INTERVAL 1 DAY, max(ds) + INTERVAL 1080 DAY, INTERVAL 1 DAY)) AS DATE),
       true
FROM clean_daily_series GROUP BY account_id"""


def _clean_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + "\n" + body


FUTURE_CALENDAR_SQL = _clean_sql(FUTURE_CALENDAR_BODY)

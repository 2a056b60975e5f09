"""Month and year totals and the four growth definitions.

Two meanings of "previous period" are kept apart on purpose:

* observed periods (``mom_growth``, ``yoy_growth``, ``latest_growth``): the
  previous period that holds data, gaps skipped;
* calendar periods (``monthly_totals_dense``, ``latest_mom_dense``,
  ``latest_yoy_same_month``): every month from the first to the last, empty
  months counting as 0.

Partial periods (a last month holding one day) are compared as if complete, so
a latest growth figure is often a steep, false fall; callers who need complete
periods filter them first.

Period tables have at most a few hundred rows per series, so the windows over
them (partitioned by the series key) are small per task even for the largest
series; the expensive step, reducing days to periods, is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions import percent_change, period_start
from revline.operators.kpis import KEYS, sum_or_zero

PERIOD_COLUMN = {"month": "month", "year": "year_start"}


def period_totals(series: DataFrame, unit: str = "month", keys=KEYS, value: str = "y",
                  period_col: str | None = None) -> DataFrame:
    """``keys..., period, total``: sums over periods that hold rows; 0 if all values are null."""
    period_col = period_col or PERIOD_COLUMN[unit]
    return (series.groupBy(*keys, period_start("ds", unit).alias(period_col))
            .agg(sum_or_zero(series, value).alias("total")))


def monthly_totals(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Monthly sums over observed months; they add up to the series total."""
    return period_totals(series, "month", keys, value)


def yearly_totals(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Calendar-year sums over observed years, labelled by 1 January."""
    return period_totals(series, "year", keys, value)


def monthly_totals_dense(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Monthly sums for every calendar month from a series' first to last month; empty months 0.

    The month grid is generated per series from its two end months, then the
    observed totals are joined on; both sides are keyed by the series key.
    """
    observed = monthly_totals(series, keys, value)
    zero = F.lit(0).cast(observed.schema["total"].dataType)
    grid = (observed.groupBy(*keys).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
            .select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                    .alias("month")))
    return (grid.join(observed, [*keys, "month"], "left")
            .select(*keys, "month", F.coalesce("total", zero).alias("total")))


def prior_year_month(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Each dense month's total beside the same month a year earlier (null before the first)."""
    dense = monthly_totals_dense(series, keys, value)
    by_month = Window.partitionBy(*keys).orderBy("month")
    return dense.withColumn("prior_year_total", F.lag("total", 12).over(by_month))


def growth(totals: DataFrame, keys=KEYS, period_col: str = "month") -> DataFrame:
    """Adds ``growth_pct`` against the previous row of the same series by period.

    Null for the first period and where the previous total is 0.
    """
    by_period = Window.partitionBy(*keys).orderBy(period_col)
    return totals.withColumn("growth_pct",
                             percent_change("total", F.lag("total").over(by_period)))


def mom_growth(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Month-over-month growth over observed months; gaps are skipped, not filled."""
    return growth(monthly_totals(series, keys, value), keys, "month")


def yoy_growth(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Year-over-year growth over observed calendar years."""
    return growth(yearly_totals(series, keys, value), keys, "year_start")


def latest_growth_of(growth_table: DataFrame, keys=KEYS, period_col: str = "month",
                     name: str = "growth_pct") -> DataFrame:
    """The growth of each series' last period; null when it has a single period."""
    return growth_table.groupBy(*keys).agg(F.max_by("growth_pct", period_col).alias(name))


def latest_growth(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Growth of the last observed month and of the last observed calendar year per series."""
    mom = latest_growth_of(mom_growth(series, keys, value), keys, "month", "latest_mom_pct")
    yoy = latest_growth_of(yoy_growth(series, keys, value), keys, "year_start", "latest_yoy_pct")
    return mom.join(yoy, list(keys), "full")


def latest_month_comparisons(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Per series: the last month against the calendar month before and a year before it.

    ``latest_mom_pct`` is 0 when the series spans one month; ``latest_yoy_pct``
    is 0 when it spans fewer than 13 months. Both are null when the compared
    month totals 0, and empty calendar months count as 0. Computed from observed
    months, so no dense grid is materialised.
    """
    observed = monthly_totals(series, keys, value)
    whole = Window.partitionBy(*keys)
    marked = (observed
              .withColumn("_first", F.min("month").over(whole))
              .withColumn("_last", F.max("month").over(whole)))
    total = F.col("total").cast("double")
    agg = marked.groupBy(*keys).agg(
        F.first("_first").alias("_first"), F.first("_last").alias("_last"),
        F.sum(F.when(F.col("month") == F.col("_last"), total)).alias("_cur"),
        F.coalesce(F.sum(F.when(F.col("month") == F.add_months("_last", -1), total)),
                   F.lit(0.0)).alias("_prev_month"),
        F.coalesce(F.sum(F.when(F.col("month") == F.add_months("_last", -12), total)),
                   F.lit(0.0)).alias("_prev_year"))
    span = F.months_between("_last", "_first").cast("int") + F.lit(1)
    mom = F.when(span < 2, F.lit(0.0)).otherwise(percent_change("_cur", "_prev_month"))
    yoy = F.when(span < 13, F.lit(0.0)).otherwise(percent_change("_cur", "_prev_year"))
    return agg.select(*keys, mom.alias("latest_mom_pct"), yoy.alias("latest_yoy_pct"))


def latest_mom_dense(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Last month against the calendar month before it, empty months counting as 0."""
    return latest_month_comparisons(series, keys, value).select(*keys, "latest_mom_pct")


def latest_yoy_same_month(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Last month against the same calendar month one year earlier."""
    return latest_month_comparisons(series, keys, value).select(*keys, "latest_yoy_pct")


# DuckDB statements over the clean series (prefix with the clean-series CTE).
MONTHLY_TOTALS_BODY = """
SELECT account_id, CAST(date_trunc('month', ds) AS DATE) AS month, CAST(coalesce(sum(y), 0) AS DOUBLE) AS total
FROM clean_daily_series GROUP BY ALL"""

YEARLY_TOTALS_BODY = """
SELECT account_id, CAST(date_trunc('year', ds) AS DATE) AS year_start, CAST(coalesce(sum(y), 0) AS DOUBLE) AS total
FROM clean_daily_series GROUP BY ALL"""

DENSE_MONTHS_CTE = """
observed_months AS (""" + MONTHLY_TOTALS_BODY + """
),
dense_months AS (
  SELECT g.account_id, CAST(g.month AS DATE) AS month, coalesce(o.total, 0.0) AS total
  FROM (SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM observed_months GROUP BY account_id) g
  LEFT JOIN observed_months o ON o.account_id = g.account_id AND o.month = CAST(g.month AS DATE)
)"""

MONTHLY_TOTALS_DENSE_BODY = "SELECT account_id, month, total FROM dense_months"

PRIOR_YEAR_MONTH_BODY = """
SELECT account_id, month, total,
       lag(total, 12) OVER (PARTITION BY account_id ORDER BY month) AS prior_year_total
FROM dense_months"""

MOM_GROWTH_BODY = """
SELECT account_id, month, total,
       (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS growth_pct
FROM (""" + MONTHLY_TOTALS_BODY + """)
WINDOW w AS (PARTITION BY account_id ORDER BY month)"""

YOY_GROWTH_BODY = """
SELECT account_id, year_start, total,
       (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS growth_pct
FROM (""" + YEARLY_TOTALS_BODY + """)
WINDOW w AS (PARTITION BY account_id ORDER BY year_start)"""

LATEST_GROWTH_BODY = """
SELECT m.account_id, m.latest_mom_pct, y.latest_yoy_pct
FROM (SELECT account_id, arg_max_null(growth_pct, month) AS latest_mom_pct FROM (""" + MOM_GROWTH_BODY + """) GROUP BY account_id) m
JOIN (SELECT account_id, arg_max_null(growth_pct, year_start) AS latest_yoy_pct FROM (""" + YOY_GROWTH_BODY + """) GROUP BY account_id) y
  ON m.account_id = y.account_id"""

LATEST_MOM_DENSE_BODY = """
SELECT account_id,
       CASE WHEN n_months < 2 THEN 0.0 ELSE (cur - prev) / nullif(prev, 0) * 100 END AS latest_mom_pct
FROM (SELECT account_id, count(*) AS n_months, arg_max(total, month) AS cur,
             arg_max(prev_total, month) AS prev
      FROM (SELECT *, lag(total) OVER (PARTITION BY account_id ORDER BY month) AS prev_total
            FROM dense_months) GROUP BY account_id)"""

LATEST_YOY_SAME_MONTH_BODY = """
SELECT account_id,
       CASE WHEN n_months < 13 THEN 0.0 ELSE (cur - prior) / nullif(prior, 0) * 100 END AS latest_yoy_pct
FROM (SELECT account_id, count(*) AS n_months, arg_max(total, month) AS cur,
             arg_max(prior_year_total, month) AS prior
      FROM (""" + PRIOR_YEAR_MONTH_BODY + """) GROUP BY account_id)"""


def _dense_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + "," + DENSE_MONTHS_CTE + "\n" + body


MONTHLY_TOTALS_SQL = _dense_sql(MONTHLY_TOTALS_BODY)
YEARLY_TOTALS_SQL = _dense_sql(YEARLY_TOTALS_BODY)
MONTHLY_TOTALS_DENSE_SQL = _dense_sql(MONTHLY_TOTALS_DENSE_BODY)
PRIOR_YEAR_MONTH_SQL = _dense_sql(PRIOR_YEAR_MONTH_BODY)
MOM_GROWTH_SQL = _dense_sql(MOM_GROWTH_BODY)
YOY_GROWTH_SQL = _dense_sql(YOY_GROWTH_BODY)
LATEST_GROWTH_SQL = _dense_sql(LATEST_GROWTH_BODY)
LATEST_MOM_DENSE_SQL = _dense_sql(LATEST_MOM_DENSE_BODY)
LATEST_YOY_SAME_MONTH_SQL = _dense_sql(LATEST_YOY_SAME_MONTH_BODY)

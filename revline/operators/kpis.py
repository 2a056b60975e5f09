"""Per-series reductions: totals, averages, extremes, endpoints, length and CAGR.

Every operator takes a series ``keys..., ds, <value>`` and returns one row per
series. They are plain grouped aggregates, so Spark computes partial results
before the shuffle and only one small row per series and partition crosses the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.functions import elapsed_years

KEYS = ("account_id",)


def sum_or_zero(series: DataFrame, value: str = "y") -> Column:
    """Aggregate: sum of non-null values, 0 of the sum's own type when there is none.

    Money stays exact: a ``decimal(18,2)`` input sums to ``decimal(28,2)``.
    """
    dtype = series.schema[value].dataType
    if isinstance(dtype, T.DecimalType):
        zero_type = T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    elif isinstance(dtype, T.IntegralType):
        zero_type = T.LongType()
    else:
        zero_type = T.DoubleType()
    return F.coalesce(F.sum(value), F.lit(0).cast(zero_type))


def total_revenue(series: DataFrame, keys=KEYS, value: str = "y",
                  name: str = "total_revenue") -> DataFrame:
    """Sum of non-null values per series; 0 when all are null."""
    return series.groupBy(*keys).agg(sum_or_zero(series, value).alias(name))


def average_revenue(series: DataFrame, keys=KEYS, value: str = "y",
                    name: str = "average_revenue") -> DataFrame:
    """Mean of non-null values over the rows present (not over calendar days)."""
    return series.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))


def peak_struct(value: str = "y", ds: str = "ds") -> Column:
    """Aggregate giving the largest value with its date; the earliest date wins a tie."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct((-v).alias("neg"), F.col(ds).alias("ds"))))


def trough_struct(value: str = "y", ds: str = "ds") -> Column:
    """Aggregate giving the smallest value with its date; the earliest date wins a tie."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(ds).alias("ds"))))


def peak_day(series: DataFrame, keys=KEYS, value: str = "y", prefix: str = "peak") -> DataFrame:
    """Largest value and its day per series with a non-null value; null never wins."""
    return (series.groupBy(*keys).agg(peak_struct(value).alias("_p"))
            .where(F.col("_p").isNotNull())
            .select(*keys, F.col("_p.ds").alias(f"{prefix}_date"),
                    (-F.col("_p.neg")).alias(f"{prefix}_value")))


def trough_day(series: DataFrame, keys=KEYS, value: str = "y", prefix: str = "trough") -> DataFrame:
    """Smallest value and its day per series with a non-null value; negatives count."""
    return (series.groupBy(*keys).agg(trough_struct(value).alias("_t"))
            .where(F.col("_t").isNotNull())
            .select(*keys, F.col("_t.ds").alias(f"{prefix}_date"),
                    F.col("_t.v").alias(f"{prefix}_value")))


def history_end(series: DataFrame, keys=KEYS) -> DataFrame:
    """Last day of each series, whether its value is null or not: where a forecast begins."""
    return series.groupBy(*keys).agg(F.max("ds").alias("history_end"))


def series_length(series: DataFrame, keys=KEYS) -> DataFrame:
    """Row count (null values included) and calendar months spanned, inclusive."""
    months = (F.months_between(F.trunc(F.max("ds"), "month"), F.trunc(F.min("ds"), "month"))
              .cast("int") + F.lit(1))
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), months.alias("n_months"))


def series_endpoints(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """First and last day of each series with their (possibly null) values."""
    first = F.min(F.struct(F.col("ds"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col("ds"), F.col(value).alias("v")))
    return (series.groupBy(*keys).agg(first.alias("_f"), last.alias("_l"))
            .select(*keys, F.col("_f.ds").alias("first_ds"), F.col("_f.v").alias("first_y"),
                    F.col("_l.ds").alias("last_ds"), F.col("_l.v").alias("last_y")))


def cagr_columns(first_ds: Column, first_y: Column, last_ds: Column, last_y: Column,
                 n_rows: Column) -> tuple[Column, Column]:
    """Years elapsed and compound annual growth in percent between two endpoints.

    0 for a single row; null when either value is null, the first is 0 or the
    ratio is negative (a change of sign), where a real root does not exist.
    """
    years = elapsed_years(first_ds, last_ds)
    ratio = F.try_divide(last_y.cast("double"), first_y.cast("double"))
    growth = (F.pow(ratio, F.lit(1.0) / years) - F.lit(1.0)) * F.lit(100.0)
    cagr = (F.when(n_rows <= 1, F.lit(0.0))
            .when(ratio.isNull() | (ratio < 0) | (years <= 0), F.lit(None).cast("double"))
            .otherwise(growth))
    return years, cagr


def cagr(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Compound annual growth between each series' first and last day."""
    first = F.min(F.struct(F.col("ds"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col("ds"), F.col(value).alias("v")))
    agg = series.groupBy(*keys).agg(first.alias("_f"), last.alias("_l"),
                                    F.count(F.lit(1)).alias("_n"))
    years, growth = cagr_columns(F.col("_f.ds"), F.col("_f.v"), F.col("_l.ds"), F.col("_l.v"),
                                 F.col("_n"))
    return agg.select(*keys, years.alias("years_elapsed"), growth.alias("cagr_pct"))


# DuckDB statements of the same reductions over the clean series (prefix with the
# clean-series CTE). Extremes use arg_max/arg_min over (value, -days) so that the
# earliest day wins a tie.
TOTAL_REVENUE_BODY = """
SELECT account_id, CAST(coalesce(sum(y), 0) AS DOUBLE) AS total_revenue
FROM clean_daily_series GROUP BY account_id"""

AVERAGE_REVENUE_BODY = """
SELECT account_id, CAST(avg(y) AS DOUBLE) AS average_revenue
FROM clean_daily_series GROUP BY account_id"""

PEAK_DAY_BODY = """
SELECT account_id,
       arg_min(ds, (-y, ds)) FILTER (WHERE y IS NOT NULL) AS peak_date,
       max(y) AS peak_value
FROM clean_daily_series GROUP BY account_id HAVING count(y) > 0"""

TROUGH_DAY_BODY = """
SELECT account_id,
       arg_min(ds, (y, ds)) FILTER (WHERE y IS NOT NULL) AS trough_date,
       min(y) AS trough_value
FROM clean_daily_series GROUP BY account_id HAVING count(y) > 0"""

HISTORY_END_BODY = """
SELECT account_id, max(ds) AS history_end FROM clean_daily_series GROUP BY account_id"""

SERIES_LENGTH_BODY = """
SELECT account_id, count(*) AS n_rows,
       CAST(date_diff('month', date_trunc('month', min(ds)), date_trunc('month', max(ds))) + 1 AS INTEGER) AS n_months
FROM clean_daily_series GROUP BY account_id"""

SERIES_ENDPOINTS_BODY = """
SELECT account_id, min(ds) AS first_ds, arg_min_null(y, ds) AS first_y,
       max(ds) AS last_ds, arg_max_null(y, ds) AS last_y
FROM clean_daily_series GROUP BY account_id"""

CAGR_BODY = """
SELECT account_id, years_elapsed,
       CASE WHEN n <= 1 THEN 0.0
            WHEN first_y IS NULL OR last_y IS NULL OR first_y = 0 OR last_y / first_y < 0 OR years_elapsed <= 0 THEN NULL
            ELSE (pow(last_y / first_y, 1.0 / years_elapsed) - 1) * 100 END AS cagr_pct
FROM (
  SELECT account_id, count(*) AS n,
         arg_min_null(y, ds) AS first_y, arg_max_null(y, ds) AS last_y,
         CAST(date_diff('day', min(ds), max(ds)) AS DOUBLE) / 365.25 AS years_elapsed
  FROM clean_daily_series GROUP BY account_id)"""


def _clean_sql(body: str) -> str:
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    return "WITH " + CLEAN_DAILY_SERIES_CTE + "\n" + body


TOTAL_REVENUE_SQL = _clean_sql(TOTAL_REVENUE_BODY)
AVERAGE_REVENUE_SQL = _clean_sql(AVERAGE_REVENUE_BODY)
PEAK_DAY_SQL = _clean_sql(PEAK_DAY_BODY)
TROUGH_DAY_SQL = _clean_sql(TROUGH_DAY_BODY)
HISTORY_END_SQL = _clean_sql(HISTORY_END_BODY)
SERIES_LENGTH_SQL = _clean_sql(SERIES_LENGTH_BODY)
SERIES_ENDPOINTS_SQL = _clean_sql(SERIES_ENDPOINTS_BODY)
CAGR_SQL = _clean_sql(CAGR_BODY)

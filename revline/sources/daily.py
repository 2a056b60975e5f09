"""The clean daily series: one value per account and day from raw warehouse loads.

Raw loads carry dates as text, NaN and null values, repeated loads and later
restatements. The clean series keeps, for each (key, day), the rows of the
latest load and their largest non-null value. Repeated loads are combined
map-side before the shuffle; the reduced table is partitioned by the series key
so that downstream per-series work needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.functions import day_from_text, nan_to_null
from revline.sources import lasting

SERIES_KEY = "account_id"


def _with_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_day", day_from_text("ds"))


def readable_loads(raw: DataFrame, keys: tuple[str, ...] = (SERIES_KEY,)) -> DataFrame:
    """``keys..., ds date, loaded_at, y``: every row with a real day; NaN counts as null."""
    return (_with_day(raw)
            .where(F.col("_day").isNotNull())
            .select(*keys, F.col("_day").alias("ds"), "loaded_at",
                    nan_to_null("y").alias("y")))


def latest_loads(loads: DataFrame, keys: tuple[str, ...] = (SERIES_KEY,)) -> DataFrame:
    """One row per key and day: its latest load and that load's largest non-null value."""
    # The struct orders by load time first, then by value with null lowest, so
    # its maximum is the latest load's largest non-null value.
    latest = F.max(F.struct("loaded_at", "y"))
    return (loads.groupBy(*keys, "ds").agg(latest.alias("_latest"))
            .select(*keys, "ds", "_latest.loaded_at", "_latest.y"))


def clean_daily_series(raw: DataFrame, keys: tuple[str, ...] = (SERIES_KEY,)) -> DataFrame:
    """``keys..., ds date, y double``: one row per key and valid day.

    Rows whose date text is not a real ``YYYY-MM-DD`` day are left out (see
    :func:`quarantine_bad_dates`). Among the rows of a day, those with the
    latest ``loaded_at`` win, and ``y`` is their largest non-null value (NaN
    counts as null); the day stays, with a null ``y``, when none has a value.
    """
    # The reduction runs with a map-side partial step, so repeated loads of one
    # day are combined before the shuffle however many there are. Its result has
    # at most one row per key and day; partitioning that by the series key alone
    # lets every later per-series aggregate, window and join reuse it without
    # another shuffle.
    return (latest_loads(readable_loads(raw, keys), keys)
            .select(*keys, "ds", "y")
            .repartition(*keys))


def merge_loads(spark: SparkSession, path: str, raw: DataFrame) -> int:
    """Add raw loads to the clean series kept at ``path``; returns its new version (see ``sources.lasting``).

    A day's value changes only when the new load is later than the one it came from, so loads may
    arrive in any order and more than once. Only the months in which the loads have days are written.
    """
    return lasting.upsert(spark, path, readable_loads(raw), F.date_format("ds", "yyyy-MM"), latest_loads)


def to_series(df: DataFrame, time_col: str, value_col: str, keys: tuple[str, ...] = (),
              sum_per_day: bool = True) -> DataFrame:
    """Project any fact table to a series ``keys..., ds date, y``.

    With ``sum_per_day`` the facts are rolled up to one row per key and day
    (a partial aggregate, so hot keys are combined before the shuffle); a day
    whose values are all null keeps a null ``y``. Without it every row is kept.
    NaN becomes null either way.
    """
    value = F.col(value_col)
    if isinstance(df.schema[value_col].dataType, (T.FloatType, T.DoubleType)):
        value = nan_to_null(value_col)
    rows = df.select(*keys, F.to_date(time_col).alias("ds"), value.alias("y"))
    if not sum_per_day:
        return rows
    return rows.groupBy(*keys, "ds").agg(F.sum("y").alias("y"))


def sort_series(series: DataFrame, keys: tuple[str, ...] = (SERIES_KEY,)) -> DataFrame:
    """Order rows by series and day, for output only; no operator relies on row order."""
    return series.orderBy(*keys, "ds")


def valid_loads(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is a real day; the clean series has a row exactly when one exists."""
    return _with_day(raw).where(F.col("_day").isNotNull()).drop("_day")


def quarantine_bad_dates(raw: DataFrame) -> DataFrame:
    """Every raw row whose date text cannot be read, unchanged and with repeats kept."""
    return _with_day(raw).where(F.col("_day").isNull()).drop("_day")


def series_since(clean: DataFrame, since: str | None = "2020-01-01",
                 keys: tuple[str, ...] = (SERIES_KEY,)) -> DataFrame:
    """Clean rows on or after ``since``, numbered per series by ascending day in ``seq``.

    The number makes the read order visible as data; a row order of the result
    itself is never relied on.
    """
    rows = clean if since is None else clean.where(F.col("ds") >= F.to_date(F.lit(since)))
    order = Window.partitionBy(*keys).orderBy("ds")
    return rows.withColumn("seq", F.row_number().over(order))


def update_clean_series(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Merge raw loads into the clean series kept at ``clean_path`` and return it, read from there.

    Rows whose date cannot be read are added to the Parquet table at ``quarantine_path``.
    """
    merge_loads(spark, clean_path, raw)
    quarantine_bad_dates(raw).write.mode("append").parquet(quarantine_path)
    return lasting.read(spark, clean_path).drop("loaded_at")


# DuckDB statement of the clean series, used as a common table expression by the
# SQL statements that test the operators built on it.
CLEAN_DAILY_SERIES_CTE = r"""
clean_parsed AS (
  SELECT account_id,
         CASE WHEN regexp_full_match(trim(ds), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN CAST(try_strptime(substr(trim(ds), 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         loaded_at
  FROM daily_revenue
),
clean_latest AS (
  SELECT account_id, day, max(loaded_at) AS loaded_at
  FROM clean_parsed WHERE day IS NOT NULL GROUP BY account_id, day
),
clean_daily_series AS (
  SELECT p.account_id, p.day AS ds, CAST(max(p.y) AS DOUBLE) AS y
  FROM clean_parsed p
  JOIN clean_latest l ON p.account_id = l.account_id AND p.day = l.day AND p.loaded_at = l.loaded_at
  GROUP BY p.account_id, p.day
)"""

CLEAN_DAILY_SERIES_SQL = "WITH " + CLEAN_DAILY_SERIES_CTE + "\nSELECT account_id, ds, y FROM clean_daily_series"

QUARANTINE_BAD_DATES_SQL = r"""
SELECT account_id, ds, y, source, loaded_at FROM daily_revenue
WHERE NOT coalesce(regexp_full_match(trim(ds), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                   AND try_strptime(substr(trim(ds), 1, 10), '%Y-%m-%d') IS NOT NULL, false)
"""

READ_SERIES_SINCE_SQL = "WITH " + CLEAN_DAILY_SERIES_CTE + r"""
SELECT account_id, ds, y,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY ds) AS INTEGER) AS seq
FROM clean_daily_series WHERE ds >= DATE '2020-01-01'
"""

HAS_ROWS_SQL = "WITH " + CLEAN_DAILY_SERIES_CTE + "\nSELECT count(*) > 0 AS has_rows FROM clean_daily_series"

SCAN_REVENUE_TABLE_SQL = "SELECT account_id, ds, y, source, loaded_at FROM daily_revenue"

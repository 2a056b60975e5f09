"""Business-unit reports straight from raw transactions.

Transactions are first reduced to their current versions, then to days or
months per unit with partial aggregation, so the per-unit steps see at most one
row per unit and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.operators import kpis, periods
from revline.sources.transactions import current_transactions, daily_revenue_by, monthly_revenue_by

MONEY = "decimal(28,2)"


def unit_monthly_growth(txns: DataFrame) -> DataFrame:
    """Monthly revenue per unit and its growth over the previous observed month."""
    current = current_transactions(txns, ("unit_id", "booked_at", "amount"))
    monthly = monthly_revenue_by(current, ("unit_id",)).drop("n_txns")
    return periods.growth(monthly, ("unit_id",), "month")


def unit_kpi_summary(txns: DataFrame) -> DataFrame:
    """History KPIs per unit: total, average day, peak, trough, CAGR and latest growth."""
    current = current_transactions(txns, ("unit_id", "booked_at", "amount"))
    daily = daily_revenue_by(current, "unit_id")
    keys = ("unit_id",)
    first = F.min(F.struct(F.col("ds"), F.col("y").alias("v")))
    last = F.max(F.struct(F.col("ds"), F.col("y").alias("v")))
    agg = daily.groupBy(*keys).agg(
        F.coalesce(F.sum("y"), F.lit(0)).cast(MONEY).alias("total"),
        F.avg(F.col("y").cast("double")).alias("average"),
        kpis.peak_struct("y").alias("_p"), kpis.trough_struct("y").alias("_t"),
        first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("_n"))
    _, cagr = kpis.cagr_columns(F.col("_f.ds"), F.col("_f.v"), F.col("_l.ds"), F.col("_l.v"),
                                F.col("_n"))
    hist = agg.select(*keys, "total", "average",
                      F.col("_p.ds").alias("peak_date"),
                      (-F.col("_p.neg")).cast(MONEY).alias("peak_value"),
                      F.col("_t.ds").alias("trough_date"), F.col("_t.v").cast(MONEY).alias("trough_value"),
                      cagr.alias("cagr_pct"))
    latest = periods.latest_month_comparisons(daily, keys)
    return hist.join(latest, list(keys), "left")


def segment_monthly_revenue(txns: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly revenue and transaction count per unit segment and region.

    The unit lookup is a small dimension; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    current = current_transactions(txns, ("unit_id", "booked_at", "amount"))
    tagged = current.join(units.select("unit_id", "segment", "region"), "unit_id", "left")
    return monthly_revenue_by(tagged, ("segment", "region"))


# DuckDB statements (prefix with the current-transactions CTE).
UNIT_MONTHLY_GROWTH_BODY = """
SELECT unit_id, month, total,
       CAST(total - lag(total) OVER w AS DOUBLE) / nullif(CAST(lag(total) OVER w AS DOUBLE), 0) * 100 AS growth_pct
FROM (SELECT unit_id, CAST(date_trunc('month', booked_at) AS DATE) AS month,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
      FROM current_txns GROUP BY ALL)
WINDOW w AS (PARTITION BY unit_id ORDER BY month)"""

SEGMENT_MONTHLY_REVENUE_BODY = """
SELECT u.segment, u.region, CAST(date_trunc('month', t.booked_at) AS DATE) AS month,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total, count(*) AS n_txns
FROM current_txns t LEFT JOIN units u ON t.unit_id = u.unit_id GROUP BY ALL"""


def _txn_sql(body: str) -> str:
    from revline.sources.transactions import CURRENT_TXNS_CTE
    return "WITH " + CURRENT_TXNS_CTE + "\n" + body


UNIT_MONTHLY_GROWTH_SQL = _txn_sql(UNIT_MONTHLY_GROWTH_BODY)
SEGMENT_MONTHLY_REVENUE_SQL = _txn_sql(SEGMENT_MONTHLY_REVENUE_BODY)


def _unit_series_sql() -> str:
    """Unit daily series renamed as a keyed clean series, so the account statements apply."""
    from revline.operators.periods import DENSE_MONTHS_CTE
    from revline.sources.transactions import CURRENT_TXNS_CTE
    return ("WITH " + CURRENT_TXNS_CTE + """,
unit_daily AS (
  SELECT unit_id, CAST(booked_at AS DATE) AS ds, CAST(sum(amount) AS DECIMAL(28,2)) AS y
  FROM current_txns GROUP BY ALL),
clean_daily_series AS (SELECT unit_id AS account_id, ds, CAST(y AS DOUBLE) AS y FROM unit_daily),""" + DENSE_MONTHS_CTE)


def _unit_kpi_summary_sql() -> str:
    from revline.operators.kpis import CAGR_BODY
    from revline.operators.periods import LATEST_MOM_DENSE_BODY, LATEST_YOY_SAME_MONTH_BODY
    return _unit_series_sql() + """,
hist AS (
  SELECT unit_id, CAST(coalesce(sum(y), 0) AS DECIMAL(28,2)) AS total, avg(CAST(y AS DOUBLE)) AS average,
         arg_min(ds, (-y, ds)) FILTER (WHERE y IS NOT NULL) AS peak_date, max(y) AS peak_value,
         arg_min(ds, (y, ds)) FILTER (WHERE y IS NOT NULL) AS trough_date, min(y) AS trough_value
  FROM unit_daily GROUP BY unit_id),
cagr AS (""" + CAGR_BODY + """),
mom AS (""" + LATEST_MOM_DENSE_BODY + """),
yoy AS (""" + LATEST_YOY_SAME_MONTH_BODY + """)
SELECT h.unit_id, h.total, h.average, h.peak_date, h.peak_value, h.trough_date, h.trough_value,
       cagr.cagr_pct, mom.latest_mom_pct, yoy.latest_yoy_pct
FROM hist h JOIN cagr ON cagr.account_id = h.unit_id JOIN mom ON mom.account_id = h.unit_id
JOIN yoy ON yoy.account_id = h.unit_id"""


UNIT_KPI_SUMMARY_SQL = _unit_kpi_summary_sql()

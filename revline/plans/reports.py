"""Report tables: the numbers behind each dashboard panel, one table per panel.

History is a clean daily series ``account_id, ds, y``; ``scen`` is forecast rows
with ``is_future`` and ``yhat_what_if`` (see ``operators.forecasts.scenario``),
one run per account. Aggregates that share an input are computed in one
``agg`` so that the input is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions import format_date, format_money
from revline.operators import accuracy, forecasts, kpis, periods, timeline, windows

KEYS = ("account_id",)


def history_kpis(series: DataFrame, keys=KEYS, value: str = "y") -> DataFrame:
    """Total, average, peak, trough and CAGR per series in a single aggregate."""
    v = F.col(value)
    first = F.min(F.struct(F.col("ds"), v.alias("v")))
    last = F.max(F.struct(F.col("ds"), v.alias("v")))
    agg = series.groupBy(*keys).agg(
        kpis.sum_or_zero(series, value).alias("total_revenue"),
        F.avg(v.cast("double")).alias("average_revenue"),
        kpis.peak_struct(value).alias("_p"), kpis.trough_struct(value).alias("_t"),
        first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("_n"))
    _, cagr = kpis.cagr_columns(F.col("_f.ds"), F.col("_f.v"), F.col("_l.ds"), F.col("_l.v"),
                                F.col("_n"))
    return agg.select(*keys, "total_revenue", "average_revenue", cagr.alias("cagr_pct"),
                      F.col("_p.ds").alias("peak_date"), (-F.col("_p.neg")).alias("peak_value"),
                      F.col("_t.ds").alias("trough_date"), F.col("_t.v").alias("trough_value"))


def kpi_summary(history: DataFrame, scen: DataFrame, keys=KEYS) -> DataFrame:
    """Headline KPIs per series with history; the forecast total is 0 without a forecast."""
    hist = history_kpis(history, keys)
    latest = periods.latest_month_comparisons(history, keys)
    fc_total = forecasts.forecast_total(scen, keys)
    return (hist.join(latest, list(keys), "left")
            .join(fc_total, list(keys), "left")
            .select(*keys, "total_revenue", "average_revenue",
                    F.coalesce("forecast_total", F.lit(0.0)).alias("forecast_total"),
                    "cagr_pct", "peak_date", "peak_value", "trough_date", "trough_value",
                    "latest_mom_pct", "latest_yoy_pct"))


def kpi_comparison(history: DataFrame, scen: DataFrame, keys=KEYS) -> DataFrame:
    """History beside forecast: one row per series and side (``type``), for series with a forecast.

    Both sides get the same figures: total, average, peak day and the latest
    observed month and year growth. A side without days has a total of 0.
    """
    with_fc = scen.select(*keys).distinct()
    hist = history.join(with_fc, list(keys), "left_semi")
    both = timeline.union_timeline(hist, scen, False, keys).drop("seg_order")
    side = (*keys, "type")
    sides = with_fc.withColumn("type", F.explode(F.array(F.lit("Historical"), F.lit("Forecast"))))
    agg = both.groupBy(*side).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        F.avg("value").alias("average"),
        kpis.peak_struct("value").alias("_p"))
    mom = periods.latest_growth_of(periods.mom_growth(both, side, "value"), side, "month",
                                   "latest_mom_pct")
    yoy = periods.latest_growth_of(periods.yoy_growth(both, side, "value"), side, "year_start",
                                   "latest_yoy_pct")
    return (sides.join(agg, list(side), "left").join(mom, list(side), "left").join(yoy, list(side), "left")
            .select(*side, F.coalesce("total", F.lit(0.0)).alias("total"), "average", F.col("_p.ds").alias("peak_date"),
                    (-F.col("_p.neg")).alias("peak_value"), "latest_mom_pct", "latest_yoy_pct"))


def accuracy_report(history: DataFrame, scen: DataFrame, keys=KEYS) -> DataFrame:
    """MAE, RMSE, WAPE and bias of each series' fitted values against its actuals."""
    pairs = accuracy.join_actuals(scen, history, keys)
    return accuracy.accuracy_metrics(pairs, keys)


def daily_trend(history: DataFrame, scen: DataFrame, n: int = 30, keys=KEYS) -> DataFrame:
    """Actuals with their moving average, then the future scenario with its own.

    The forecast's average runs over fitted and future rows, so the first
    future values average in fitted days.
    """
    with_fc = scen.select(*keys).distinct()
    hist = (history.join(with_fc, list(keys), "left_semi")
            .select(*keys, "ds", F.lit(timeline.HISTORICAL).alias("type"),
                    F.col("y").alias("value"), windows.trailing_mean("y", keys, n).alias("ma")))
    fc = (forecasts.forecast_moving_average(scen, n, keys)
          .select(*keys, "ds", F.lit(timeline.FORECAST).alias("type"),
                  F.col("yhat_what_if").alias("value"), "ma"))
    return hist.unionByName(fc)


def forecast_view(scen: DataFrame, keys=KEYS) -> DataFrame:
    """Chart table: fitted ``yhat`` on past days, the scenario with its band on future days."""
    fut = F.col("is_future")
    return scen.select(
        *keys, "ds",
        F.when(fut, F.lit(timeline.FORECAST)).otherwise(F.lit(timeline.HISTORICAL)).alias("type"),
        F.when(fut, F.col("yhat_what_if")).otherwise(F.col("yhat")).alias("value"),
        F.when(fut, F.col("yhat_lower")).alias("yhat_lower"),
        F.when(fut, F.col("yhat_upper")).alias("yhat_upper"))


def forecast_table(scen: DataFrame, keys=KEYS) -> DataFrame:
    """The horizon with display headers: Date, Predicted Revenue, Lower Bound, Upper Bound."""
    return (scen.where("is_future")
            .select(*keys, F.col("ds").alias("Date"),
                    F.col("yhat_what_if").alias("Predicted Revenue"),
                    F.col("yhat_lower").alias("Lower Bound"),
                    F.col("yhat_upper").alias("Upper Bound")))


def kpi_cards_text(history: DataFrame, keys=KEYS) -> DataFrame:
    """Headline history figures formatted for report cards: ``$1,234.50`` and ISO dates."""
    agg = history.groupBy(*keys).agg(
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("_total"), F.avg("y").alias("_avg"),
        kpis.peak_struct("y").alias("_p"))
    return agg.select(*keys, format_money("_total").alias("total_text"),
                      F.when(F.col("_avg").isNotNull(), format_money("_avg")).alias("average_text"),
                      format_date(F.col("_p.ds")).alias("peak_text"))


def plan_accuracy_by_unit(history: DataFrame, scen: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accuracy of supplied forecasts with all accounts' pairs pooled per business unit."""
    pairs = accuracy.join_actuals(scen, history, KEYS)
    units = accounts.select("account_id", "unit_id")
    return accuracy.accuracy_metrics(pairs.join(units, "account_id"), ("unit_id",))


KPI_CARDS_TEXT_BODY = """
SELECT account_id,
       '$' || format('{:,.2f}', coalesce(sum(y), 0.0)) AS total_text,
       CASE WHEN count(y) > 0 THEN '$' || format('{:,.2f}', avg(y)) END AS average_text,
       strftime(arg_min(ds, (-y, ds)) FILTER (WHERE y IS NOT NULL), '%Y-%m-%d') AS peak_text
FROM clean_daily_series GROUP BY account_id"""

KPI_SUMMARY_BODY = """,
hist AS (
  SELECT account_id, CAST(coalesce(sum(y), 0) AS DOUBLE) AS total_revenue, avg(y) AS average_revenue,
         arg_min(ds, (-y, ds)) FILTER (WHERE y IS NOT NULL) AS peak_date, max(y) AS peak_value,
         arg_min(ds, (y, ds)) FILTER (WHERE y IS NOT NULL) AS trough_date, min(y) AS trough_value
  FROM clean_daily_series GROUP BY account_id),
cagr AS (""" + kpis.CAGR_BODY + """),
mom AS (""" + periods.LATEST_MOM_DENSE_BODY + """),
yoy AS (""" + periods.LATEST_YOY_SAME_MONTH_BODY + """),
fc AS (SELECT account_id, sum(yhat_what_if) FILTER (WHERE is_future) AS forecast_total
       FROM latest_scenario GROUP BY account_id)
SELECT h.account_id, h.total_revenue, h.average_revenue, coalesce(fc.forecast_total, 0.0) AS forecast_total,
       cagr.cagr_pct, h.peak_date, h.peak_value, h.trough_date, h.trough_value,
       mom.latest_mom_pct, yoy.latest_yoy_pct
FROM hist h JOIN cagr USING (account_id) JOIN mom USING (account_id) JOIN yoy USING (account_id)
LEFT JOIN fc USING (account_id)"""

ACCURACY_REPORT_BODY = """
SELECT c.account_id, count(*) AS n_pairs, avg(abs(c.y - f.yhat)) AS mae,
       sqrt(avg((c.y - f.yhat) * (c.y - f.yhat))) AS rmse,
       sum(abs(c.y - f.yhat)) / nullif(sum(abs(c.y)), 0) * 100 AS wape_pct, avg(f.yhat - c.y) AS bias
FROM clean_daily_series c JOIN latest_scenario f ON c.account_id = f.account_id AND c.ds = f.ds
WHERE c.y IS NOT NULL GROUP BY c.account_id"""

PLAN_ACCURACY_BY_UNIT_BODY = """
SELECT a.unit_id, count(*) AS n_pairs, avg(abs(c.y - f.yhat)) AS mae,
       sqrt(avg((c.y - f.yhat) * (c.y - f.yhat))) AS rmse,
       sum(abs(c.y - f.yhat)) / nullif(sum(abs(c.y)), 0) * 100 AS wape_pct, avg(f.yhat - c.y) AS bias
FROM clean_daily_series c JOIN latest_scenario f ON c.account_id = f.account_id AND c.ds = f.ds
JOIN accounts a ON a.account_id = c.account_id
WHERE c.y IS NOT NULL GROUP BY a.unit_id"""

DAILY_TREND_BODY = """
SELECT account_id, ds, 'Historical' AS type, y AS value,
       CASE WHEN count(y) OVER w = 30 THEN avg(y) OVER w END AS ma
FROM clean_daily_series WHERE account_id IN (SELECT account_id FROM latest_scenario)
WINDOW w AS (PARTITION BY account_id ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT account_id, ds, 'Forecast', yhat_what_if, ma FROM (
  SELECT *, CASE WHEN count(yhat_what_if) OVER w = 30 THEN avg(yhat_what_if) OVER w END AS ma
  FROM latest_scenario
  WINDOW w AS (PARTITION BY account_id ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
WHERE is_future"""

FORECAST_VIEW_BODY = """
SELECT account_id, ds, CASE WHEN is_future THEN 'Forecast' ELSE 'Historical' END AS type,
       CASE WHEN is_future THEN yhat_what_if ELSE yhat END AS value,
       CASE WHEN is_future THEN yhat_lower END AS yhat_lower,
       CASE WHEN is_future THEN yhat_upper END AS yhat_upper
FROM latest_scenario"""


def _report_sql(body: str) -> str:
    from revline.operators.forecasts import forecast_sql
    from revline.operators.periods import DENSE_MONTHS_CTE
    return forecast_sql(body, DENSE_MONTHS_CTE)


KPI_CARDS_TEXT_SQL = _report_sql(KPI_CARDS_TEXT_BODY)
KPI_SUMMARY_SQL = _report_sql(KPI_SUMMARY_BODY)
ACCURACY_REPORT_SQL = _report_sql(ACCURACY_REPORT_BODY)
PLAN_ACCURACY_BY_UNIT_SQL = _report_sql(PLAN_ACCURACY_BY_UNIT_BODY)
DAILY_TREND_SQL = _report_sql(DAILY_TREND_BODY)
FORECAST_VIEW_SQL = _report_sql(FORECAST_VIEW_BODY)

KPI_COMPARISON_BODY = """,
sides AS (
  SELECT account_id, 'Historical' AS type, ds, y AS value FROM clean_daily_series
  WHERE account_id IN (SELECT account_id FROM latest_scenario)
  UNION ALL
  SELECT account_id, 'Forecast', ds, yhat_what_if FROM latest_scenario WHERE is_future),
side_totals AS (
  SELECT account_id, type, coalesce(sum(value), 0.0) AS total, avg(value) AS average,
         arg_min(ds, (-value, ds)) FILTER (WHERE value IS NOT NULL) AS peak_date, max(value) AS peak_value
  FROM sides GROUP BY account_id, type),
side_months AS (
  SELECT account_id, type, CAST(date_trunc('month', ds) AS DATE) AS period, coalesce(sum(value), 0.0) AS total
  FROM sides GROUP BY ALL),
side_years AS (
  SELECT account_id, type, CAST(date_trunc('year', ds) AS DATE) AS period, coalesce(sum(value), 0.0) AS total
  FROM sides GROUP BY ALL),
mom AS (
  SELECT account_id, type, arg_max_null(g, period) AS latest_mom_pct FROM (
    SELECT *, (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS g FROM side_months
    WINDOW w AS (PARTITION BY account_id, type ORDER BY period)) GROUP BY account_id, type),
yoy AS (
  SELECT account_id, type, arg_max_null(g, period) AS latest_yoy_pct FROM (
    SELECT *, (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS g FROM side_years
    WINDOW w AS (PARTITION BY account_id, type ORDER BY period)) GROUP BY account_id, type)
SELECT t.account_id, t.type, t.total, t.average, t.peak_date, t.peak_value, mom.latest_mom_pct, yoy.latest_yoy_pct
FROM side_totals t JOIN mom USING (account_id, type) JOIN yoy USING (account_id, type)"""

KPI_COMPARISON_SQL = _report_sql(KPI_COMPARISON_BODY)

FORECAST_TABLE_BODY = """
SELECT account_id, ds AS "Date", yhat_what_if AS "Predicted Revenue", yhat_lower AS "Lower Bound",
       yhat_upper AS "Upper Bound"
FROM latest_scenario WHERE is_future"""

FORECAST_TABLE_SQL = _report_sql(FORECAST_TABLE_BODY)

"""Operators on forecast rows: de-duplication, run choice, cutoff, scenario and horizon figures.

A forecast table holds ``run_id, account_id, ds, yhat, yhat_lower, yhat_upper,
created_at``: fitted values over an account's history days followed by a
horizon of future days. A row is *future* when its day is after the account's
last history day (``history_end``), or when the account has no history.

Runs and accounts are many; per-run work is a grouped aggregate or a window
over one run (a run is at most a few thousand days), and lookups of one row per
account are joins that adaptive execution may broadcast once it has measured
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions import horizon_end
from revline.operators import kpis, periods, windows

RUN_KEYS = ("run_id",)


def forecast_rows(plan: DataFrame) -> DataFrame:
    """One row per ``(run_id, ds)``: exported copies are identical, so one is kept.

    Copies are dropped with a map-side partial step first, so even a heavily
    repeated row is combined before the shuffle. A run belongs to one account,
    so the de-duplicated rows (a few runs of at most a few thousand days per
    account) are then partitioned by account: run summaries, the choice of each
    account's run and the join with the account's history reuse that
    partitioning instead of shuffling again.
    """
    return plan.dropDuplicates(["run_id", "ds"]).repartition("account_id")


def run_summaries(plan: DataFrame) -> DataFrame:
    """One row per run: its account, creation time, distinct days and first and last day."""
    return (forecast_rows(plan)
            .groupBy("account_id", "run_id")
            .agg(F.max("created_at").alias("created_at"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))


def latest_plan_run(plan: DataFrame) -> DataFrame:
    """The run each account's reports use: latest ``created_at``, the larger ``run_id`` on a tie."""
    pick = F.max(F.struct("created_at", "run_id", "n_days", "first_ds", "last_ds"))
    return (run_summaries(plan).groupBy("account_id").agg(pick.alias("_r"))
            .select("account_id", "_r.run_id", "_r.created_at", "_r.n_days",
                    "_r.first_ds", "_r.last_ds"))


def latest_forecast(plan: DataFrame) -> DataFrame:
    """The de-duplicated rows of each account's chosen run."""
    chosen = latest_plan_run(plan).select("run_id")
    return forecast_rows(plan).join(chosen, "run_id", "left_semi")


def attach_cutoff(forecast: DataFrame, history: DataFrame, keys=("account_id",)) -> DataFrame:
    """Adds ``history_end`` and ``is_future`` to every forecast row.

    ``history_end`` is the last day of the account's history (null without
    history, and then every row is future).
    """
    ends = kpis.history_end(history, keys)
    return (forecast.join(ends, list(keys), "left")
            .withColumn("is_future", F.col("history_end").isNull()
                        | (F.col("ds") > F.col("history_end"))))


def future_rows(forecast_with_cutoff: DataFrame) -> DataFrame:
    """Rows strictly after the account's last history day."""
    return forecast_with_cutoff.where("is_future")


def fitted_rows(forecast_with_cutoff: DataFrame) -> DataFrame:
    """Rows up to and including the account's last history day."""
    return forecast_with_cutoff.where(~F.col("is_future"))


def what_if(forecast: DataFrame, pct: float | Column = 0.0, scale_bounds: bool = False) -> DataFrame:
    """Adds ``yhat_what_if = yhat * (1 + pct/100)`` on every row, past and future.

    ``pct`` may be a column (one change per request). The bounds are unchanged
    unless ``scale_bounds``, so a scenario may leave its band.
    """
    if isinstance(pct, Column):
        factor = F.lit(1.0) + pct.cast("double") / F.lit(100.0)
    else:
        factor = F.lit(1.0 + float(pct) / 100.0)
    out = forecast.withColumn("yhat_what_if", F.col("yhat") * factor)
    if scale_bounds:
        out = (out.withColumn("yhat_lower", F.col("yhat_lower") * factor)
               .withColumn("yhat_upper", F.col("yhat_upper") * factor))
    return out


def scenario(plan: DataFrame, history: DataFrame, pct: float = 0.0,
             latest_only: bool = False) -> DataFrame:
    """De-duplicated forecast rows with cutoff and scenario column; one run per account if asked."""
    rows = latest_forecast(plan) if latest_only else forecast_rows(plan)
    return what_if(attach_cutoff(rows, history), pct)


def forecast_total(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Sum of the scenario over each run's future rows; 0 for a run with none."""
    return scen.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("is_future"), F.col("yhat_what_if"))), F.lit(0.0))
        .alias("forecast_total"))


def forecast_average(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Mean scenario value per future day, for runs with future rows."""
    return (future_rows(scen).groupBy(*keys)
            .agg(F.avg("yhat_what_if").alias("forecast_average")))


def forecast_peak_day(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """The future day with the largest scenario value per run; the earliest wins a tie."""
    return kpis.peak_day(future_rows(scen), keys, "yhat_what_if")


def forecast_monthly_totals(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Monthly scenario sums over future rows; actuals in the same month are not added."""
    return periods.monthly_totals(future_rows(scen), keys, "yhat_what_if")


def forecast_yearly_totals(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Calendar-year scenario sums over future rows."""
    return periods.yearly_totals(future_rows(scen), keys, "yhat_what_if")


def forecast_mom_growth(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Month-over-month growth within the horizon; its first month is null."""
    return periods.growth(forecast_monthly_totals(scen, keys), keys, "month")


def forecast_yoy_growth(scen: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Calendar-year growth within the horizon."""
    return periods.growth(forecast_yearly_totals(scen, keys), keys, "year_start")


def forecast_moving_average(scen: DataFrame, n: int = 30, keys=RUN_KEYS) -> DataFrame:
    """Trailing ``n``-row mean of the scenario over fitted and future rows, kept for the future.

    The mean is taken before the cut, so the first ``n - 1`` future values
    average in fitted days.
    """
    return (scen.withColumn("ma", windows.trailing_mean("yhat_what_if", keys, n))
            .where("is_future"))


def horizon_end_dates(history: DataFrame, months: int = 36, keys=("account_id",)) -> DataFrame:
    """Each series' forecast start (last history day) and the last day of the horizon."""
    if not 1 <= months <= 60:
        raise ValueError("months must be between 1 and 60")
    return (kpis.history_end(history, keys)
            .withColumn("horizon_end", horizon_end("history_end", months)))


# DuckDB statements (prefix with the clean-series CTE and FORECAST_CTE).
FORECAST_CTE = """
forecast_rows AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, ds ORDER BY created_at) AS _r FROM plan_forecasts)
  WHERE _r = 1
),
history_ends AS (SELECT account_id, max(ds) AS history_end FROM clean_daily_series GROUP BY account_id),
scenario_rows AS (
  SELECT f.run_id, f.account_id, f.ds, f.yhat, f.yhat_lower, f.yhat_upper, f.created_at,
         h.history_end, h.history_end IS NULL OR f.ds > h.history_end AS is_future,
         f.yhat AS yhat_what_if
  FROM forecast_rows f LEFT JOIN history_ends h ON f.account_id = h.account_id
),
run_summaries AS (
  SELECT account_id, run_id, max(created_at) AS created_at, count(*) AS n_days,
         min(ds) AS first_ds, max(ds) AS last_ds
  FROM forecast_rows GROUP BY account_id, run_id
),
latest_runs AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, run_id DESC) AS _r
    FROM run_summaries) WHERE _r = 1
),
latest_scenario AS (SELECT * FROM scenario_rows WHERE run_id IN (SELECT run_id FROM latest_runs))"""

LATEST_PLAN_RUN_BODY = "SELECT account_id, run_id, created_at, n_days, first_ds, last_ds FROM latest_runs"

HORIZON_END_DATES_BODY = """
SELECT account_id, max(ds) AS history_end, CAST(max(ds) + INTERVAL 1080 DAY AS DATE) AS horizon_end
FROM clean_daily_series GROUP BY account_id"""

ATTACH_CUTOFF_BODY = "SELECT run_id, ds, account_id, history_end, is_future FROM scenario_rows"

FUTURE_ROWS_BODY = """
SELECT run_id, ds, account_id, yhat, yhat_lower, yhat_upper FROM scenario_rows WHERE is_future"""

FITTED_ROWS_BODY = """
SELECT run_id, ds, account_id, yhat, yhat_lower, yhat_upper FROM scenario_rows WHERE NOT is_future"""

WHAT_IF_SCENARIO_BODY = """
SELECT run_id, ds, yhat, yhat AS yhat_what_if, yhat_lower, yhat_upper FROM scenario_rows"""

TAIL_ROWS_BODY = """
SELECT run_id, ds, yhat, yhat_lower, yhat_upper FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) AS _r FROM forecast_rows)
WHERE _r <= 30"""

FORECAST_TOTAL_BODY = """
SELECT run_id, coalesce(sum(yhat_what_if) FILTER (WHERE is_future), 0.0) AS forecast_total
FROM scenario_rows GROUP BY run_id"""

FORECAST_AVERAGE_BODY = """
SELECT run_id, avg(yhat_what_if) AS forecast_average FROM scenario_rows WHERE is_future GROUP BY run_id"""

FORECAST_PEAK_DAY_BODY = """
SELECT run_id, arg_min(ds, (-yhat_what_if, ds)) AS peak_date, max(yhat_what_if) AS peak_value
FROM scenario_rows WHERE is_future AND yhat_what_if IS NOT NULL GROUP BY run_id"""

FORECAST_MONTHLY_TOTALS_BODY = """
SELECT run_id, CAST(date_trunc('month', ds) AS DATE) AS month, coalesce(sum(yhat_what_if), 0.0) AS total
FROM scenario_rows WHERE is_future GROUP BY ALL"""

FORECAST_YEARLY_TOTALS_BODY = """
SELECT run_id, CAST(date_trunc('year', ds) AS DATE) AS year_start, coalesce(sum(yhat_what_if), 0.0) AS total
FROM scenario_rows WHERE is_future GROUP BY ALL"""

FORECAST_MOM_GROWTH_BODY = """
SELECT run_id, month, total,
       (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS growth_pct
FROM (""" + FORECAST_MONTHLY_TOTALS_BODY + """)
WINDOW w AS (PARTITION BY run_id ORDER BY month)"""

FORECAST_YOY_GROWTH_BODY = """
SELECT run_id, year_start, total,
       (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) * 100 AS growth_pct
FROM (""" + FORECAST_YEARLY_TOTALS_BODY + """)
WINDOW w AS (PARTITION BY run_id ORDER BY year_start)"""

FORECAST_MOVING_AVERAGE_30_BODY = """
SELECT run_id, ds, yhat_what_if, ma FROM (
  SELECT *, CASE WHEN count(yhat_what_if) OVER w = 30 THEN avg(yhat_what_if) OVER w END AS ma
  FROM scenario_rows
  WINDOW w AS (PARTITION BY run_id ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
WHERE is_future"""


def forecast_sql(body: str, *more_ctes: str) -> str:
    """A DuckDB statement over the clean series and de-duplicated forecast rows."""
    from revline.sources.daily import CLEAN_DAILY_SERIES_CTE
    head = "WITH " + ",".join((CLEAN_DAILY_SERIES_CTE, FORECAST_CTE, *more_ctes))
    return head + ("" if body.lstrip().startswith(",") else "\n") + body


LATEST_PLAN_RUN_SQL = forecast_sql(LATEST_PLAN_RUN_BODY)
HORIZON_END_DATES_SQL = forecast_sql(HORIZON_END_DATES_BODY)
ATTACH_CUTOFF_SQL = forecast_sql(ATTACH_CUTOFF_BODY)
FUTURE_ROWS_SQL = forecast_sql(FUTURE_ROWS_BODY)
FITTED_ROWS_SQL = forecast_sql(FITTED_ROWS_BODY)
WHAT_IF_SCENARIO_SQL = forecast_sql(WHAT_IF_SCENARIO_BODY)
TAIL_ROWS_SQL = forecast_sql(TAIL_ROWS_BODY)
FORECAST_TOTAL_SQL = forecast_sql(FORECAST_TOTAL_BODY)
FORECAST_AVERAGE_SQL = forecast_sql(FORECAST_AVERAGE_BODY)
FORECAST_PEAK_DAY_SQL = forecast_sql(FORECAST_PEAK_DAY_BODY)
FORECAST_MONTHLY_TOTALS_SQL = forecast_sql(FORECAST_MONTHLY_TOTALS_BODY)
FORECAST_YEARLY_TOTALS_SQL = forecast_sql(FORECAST_YEARLY_TOTALS_BODY)
FORECAST_MOM_GROWTH_SQL = forecast_sql(FORECAST_MOM_GROWTH_BODY)
FORECAST_YOY_GROWTH_SQL = forecast_sql(FORECAST_YOY_GROWTH_BODY)
FORECAST_MOVING_AVERAGE_30_SQL = forecast_sql(FORECAST_MOVING_AVERAGE_30_BODY)

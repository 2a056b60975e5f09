"""Jobs over a folder of Parquet tables, one function per report or table.

Each function takes a session and the folder holding the tables
(``daily_revenue``, ``plan_forecasts``, ``revenue_txns``, ``units``,
``accounts``, ``scenario_requests``) and returns a lazy DataFrame over the whole
of them. Jobs that must leave a table behind write it under the session's
checkpoint folder (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.operators import accuracy, forecasts, kpis, periods, timeline, windows
from revline.plans import reports, units
from revline.session import scratch_path
from revline.sources import daily, requests, tables, transactions


def raw_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The raw daily revenue loads as stored."""
    return tables.read_table(spark, folder, "daily_revenue")


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily series of the folder's raw loads (lazy)."""
    return daily.clean_daily_series(raw_daily(spark, folder))


def plan(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied forecast runs as stored."""
    return tables.read_table(spark, folder, "plan_forecasts")


def txns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw transaction deliveries as stored."""
    return tables.read_table(spark, folder, "revenue_txns")


def _scenario(spark, folder, pct=0.0, latest_only=False):
    return forecasts.scenario(plan(spark, folder), clean_series(spark, folder), pct, latest_only)


# Sources and cleaning -------------------------------------------------------

def clean_daily_series(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the folder's loads into the clean series kept at ``table`` and return it; bad dates go to ``{table}-quarantine``.

    Without ``table`` a new one is started under the checkpoint folder.
    """
    table = table or scratch_path(spark, "clean_daily_series")
    return daily.update_clean_series(spark, raw_daily(spark, folder), table, f"{table}-quarantine")


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows whose date cannot be read to their own table; return it."""
    path = scratch_path(spark, "quarantine_bad_dates")
    daily.quarantine_bad_dates(raw_daily(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def scan_revenue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw daily row as stored."""
    return tables.scan_table(spark, f"{folder.rstrip('/')}/daily_revenue.parquet", "parquet")


def read_series_since(spark: SparkSession, folder: str, since: str = "2020-01-01") -> DataFrame:
    """Clean series from a start day with a per-account sequence number."""
    return daily.series_since(clean_series(spark, folder), since)


def has_rows_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any clean history exists; stops reading at the first valid load."""
    return tables.has_rows_frame(daily.valid_loads(raw_daily(spark, folder)))


def current_transactions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the folder's deliveries into the current transactions kept at ``table`` (one row per txn_id); return them.

    Without ``table`` a new one is started under the checkpoint folder.
    """
    return transactions.update_transactions(spark, table or scratch_path(spark, "current_transactions"), txns(spark, folder))


def current_transactions_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every transaction, as a lazy DataFrame (nothing written)."""
    return transactions.current_transactions(txns(spark, folder))


def unit_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per unit from current transactions."""
    return transactions.unit_daily_revenue(txns(spark, folder))


def account_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per account from current transactions."""
    return transactions.account_daily_revenue(txns(spark, folder))


def validate_scenario_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Check every request; the rejected ones are written to their own table."""
    checked = requests.validate_scenario_requests(
        tables.read_table(spark, folder, "scenario_requests"))
    checked.where(~F.col("valid")).write.parquet(scratch_path(spark, "rejected_requests"))
    return checked


# History KPIs ---------------------------------------------------------------

def total_revenue(spark, folder):
    """History total per account."""
    return kpis.total_revenue(clean_series(spark, folder))


def average_revenue(spark, folder):
    """Mean over days present per account."""
    return kpis.average_revenue(clean_series(spark, folder))


def peak_day(spark, folder):
    """Highest day per account."""
    return kpis.peak_day(clean_series(spark, folder))


def trough_day(spark, folder):
    """Lowest day per account."""
    return kpis.trough_day(clean_series(spark, folder))


def history_end(spark, folder):
    """Last history day per account."""
    return kpis.history_end(clean_series(spark, folder))


def series_length(spark, folder):
    """Rows and months spanned per account."""
    return kpis.series_length(clean_series(spark, folder))


def series_endpoints(spark, folder):
    """First and last day with values."""
    return kpis.series_endpoints(clean_series(spark, folder))


def cagr(spark, folder):
    """Compound annual growth between first and last day."""
    return kpis.cagr(clean_series(spark, folder))


def kpi_cards_text(spark, folder):
    """Headline history figures as card text."""
    return reports.kpi_cards_text(clean_series(spark, folder))


def horizon_end_dates(spark, folder, months: int = 36):
    """Forecast start and horizon end per account."""
    return forecasts.horizon_end_dates(clean_series(spark, folder), months)


# Periods and growth ---------------------------------------------------------

def monthly_totals(spark, folder):
    """Observed monthly totals."""
    return periods.monthly_totals(clean_series(spark, folder))


def monthly_totals_dense(spark, folder):
    """Every calendar month with empty months as zero."""
    return periods.monthly_totals_dense(clean_series(spark, folder))


def yearly_totals(spark, folder):
    """Observed calendar-year totals."""
    return periods.yearly_totals(clean_series(spark, folder))


def prior_year_month(spark, folder):
    """Each month beside the same month a year earlier."""
    return periods.prior_year_month(clean_series(spark, folder))


def mom_growth(spark, folder):
    """Month-over-month growth over observed months."""
    return periods.mom_growth(clean_series(spark, folder))


def yoy_growth(spark, folder):
    """Year-over-year growth over observed years."""
    return periods.yoy_growth(clean_series(spark, folder))


def latest_growth(spark, folder):
    """Growth of the latest observed month and year."""
    return periods.latest_growth(clean_series(spark, folder))


def latest_mom_dense(spark, folder):
    """Latest month against the calendar month before."""
    return periods.latest_mom_dense(clean_series(spark, folder))


def latest_yoy_same_month(spark, folder):
    """Latest month against the same month a year before."""
    return periods.latest_yoy_same_month(clean_series(spark, folder))


# Windows ----------------------------------------------------------------------

def moving_average_30(spark, folder, n: int = 30):
    """Trailing 30-row mean of daily revenue."""
    return windows.moving_average(clean_series(spark, folder), n=n)


def cumulative_revenue(spark, folder):
    """Running total per account."""
    return windows.cumulative_revenue(clean_series(spark, folder))


# Forecast rows ------------------------------------------------------------------

def latest_plan_run(spark, folder):
    """The supplied run each account's reports use."""
    return forecasts.latest_plan_run(plan(spark, folder))


def attach_cutoff(spark, folder):
    """Past or future flag per supplied forecast row."""
    return _scenario(spark, folder).select("run_id", "ds", "account_id", "history_end", "is_future")


def future_rows(spark, folder):
    """Supplied forecast rows after the history."""
    return forecasts.future_rows(_scenario(spark, folder)).select(
        "run_id", "ds", "account_id", "yhat", "yhat_lower", "yhat_upper")


def fitted_rows(spark, folder):
    """Supplied forecast rows within the history."""
    return forecasts.fitted_rows(_scenario(spark, folder)).select(
        "run_id", "ds", "account_id", "yhat", "yhat_lower", "yhat_upper")


def what_if_scenario(spark, folder, pct: float = 0.0, scale_bounds: bool = False):
    """Scenario column on every forecast row."""
    rows = forecasts.forecast_rows(plan(spark, folder))
    return forecasts.what_if(rows, pct, scale_bounds).select(
        "run_id", "ds", "yhat", "yhat_what_if", "yhat_lower", "yhat_upper")


def tail_rows(spark, folder, n: int = 30):
    """Last n rows per forecast run."""
    rows = forecasts.forecast_rows(plan(spark, folder))
    return windows.tail_rows(rows, n).select("run_id", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_total(spark, folder, pct: float = 0.0):
    """Scenario sum over each run's horizon."""
    return forecasts.forecast_total(_scenario(spark, folder, pct))


def forecast_average(spark, folder, pct: float = 0.0):
    """Mean scenario value per future day."""
    return forecasts.forecast_average(_scenario(spark, folder, pct))


def forecast_peak_day(spark, folder, pct: float = 0.0):
    """Highest future scenario day per run."""
    return forecasts.forecast_peak_day(_scenario(spark, folder, pct))


def forecast_monthly_totals(spark, folder, pct: float = 0.0):
    """Monthly scenario sums over the horizon."""
    return forecasts.forecast_monthly_totals(_scenario(spark, folder, pct))


def forecast_yearly_totals(spark, folder, pct: float = 0.0):
    """Yearly scenario sums over the horizon."""
    return forecasts.forecast_yearly_totals(_scenario(spark, folder, pct))


def forecast_mom_growth(spark, folder, pct: float = 0.0):
    """Monthly growth within the horizon."""
    return forecasts.forecast_mom_growth(_scenario(spark, folder, pct))


def forecast_yoy_growth(spark, folder, pct: float = 0.0):
    """Yearly growth within the horizon."""
    return forecasts.forecast_yoy_growth(_scenario(spark, folder, pct))


def forecast_moving_average_30(spark, folder, pct: float = 0.0, n: int = 30):
    """Trailing 30-row mean of the scenario, reported for the future."""
    return forecasts.forecast_moving_average(_scenario(spark, folder, pct), n).select(
        "run_id", "ds", "yhat_what_if", "ma")


# Accuracy -----------------------------------------------------------------------

def _run_pairs(spark, folder):
    return accuracy.join_actuals(forecasts.forecast_rows(plan(spark, folder)),
                                 clean_series(spark, folder))


def join_actuals(spark, folder):
    """Actuals beside forecast values per run and day."""
    return _run_pairs(spark, folder)


def error_terms(spark, folder):
    """Signed, absolute and squared error per pair."""
    return accuracy.error_terms(_run_pairs(spark, folder)).select(
        "run_id", "ds", "error", "abs_error", "sq_error")


def _run_metrics(spark, folder):
    return accuracy.accuracy_metrics(_run_pairs(spark, folder))


def mae(spark, folder):
    """Mean absolute in-sample error per run."""
    return _run_metrics(spark, folder).select("run_id", "n_pairs", "mae")


def rmse(spark, folder):
    """Root mean squared in-sample error per run."""
    return _run_metrics(spark, folder).select("run_id", "rmse")


def wape(spark, folder):
    """Weighted absolute percentage error per run."""
    return _run_metrics(spark, folder).select("run_id", "wape_pct")


def forecast_bias(spark, folder):
    """Mean signed error per run."""
    return _run_metrics(spark, folder).select("run_id", "bias")


def interval_coverage(spark, folder):
    """Share of actuals inside each run's band."""
    return accuracy.interval_coverage(forecasts.forecast_rows(plan(spark, folder)),
                                      clean_series(spark, folder))


# Timelines ---------------------------------------------------------------------

def cumulative_timeline(spark, folder, pct: float = 0.0):
    """One running curve through history and the forecast horizon."""
    return timeline.cumulative_timeline(clean_series(spark, folder),
                                        _scenario(spark, folder, pct, latest_only=True))


def cumulative_timeline_with_fitted(spark, folder, pct: float = 0.0):
    """The running curve with the whole forecast appended."""
    return timeline.cumulative_timeline(clean_series(spark, folder),
                                        _scenario(spark, folder, pct, latest_only=True),
                                        include_fitted=True)


def timeline_segment(spark, folder, label: str = timeline.FORECAST):
    """One segment of the running curve."""
    return timeline.timeline_segment(cumulative_timeline(spark, folder), label)


# Reports -----------------------------------------------------------------------

def kpi_summary(spark, folder, pct: float = 0.0):
    """Headline KPIs per account."""
    return reports.kpi_summary(clean_series(spark, folder),
                               _scenario(spark, folder, pct, latest_only=True))


def kpi_comparison(spark, folder, pct: float = 0.0):
    """History beside forecast per account."""
    return reports.kpi_comparison(clean_series(spark, folder),
                                  _scenario(spark, folder, pct, latest_only=True))


def accuracy_report(spark, folder):
    """In-sample accuracy per account."""
    return reports.accuracy_report(clean_series(spark, folder),
                                   _scenario(spark, folder, latest_only=True))


def daily_trend(spark, folder, pct: float = 0.0, n: int = 30):
    """Actuals and future scenario with moving averages."""
    return reports.daily_trend(clean_series(spark, folder),
                               _scenario(spark, folder, pct, latest_only=True), n)


def forecast_view(spark, folder, pct: float = 0.0):
    """Fitted past and scenario future for charts."""
    return reports.forecast_view(_scenario(spark, folder, pct, latest_only=True))


def forecast_table(spark, folder, pct: float = 0.0):
    """Each account's chosen forecast horizon with display headers: Date, Predicted Revenue, bounds."""
    return reports.forecast_table(_scenario(spark, folder, pct, latest_only=True))


def plan_accuracy_by_unit(spark, folder):
    """Accuracy of supplied forecasts per unit."""
    return reports.plan_accuracy_by_unit(clean_series(spark, folder),
                                         _scenario(spark, folder, latest_only=True),
                                         tables.read_table(spark, folder, "accounts"))


# Business units ------------------------------------------------------------------

def unit_monthly_growth(spark, folder):
    """Monthly unit revenue and growth."""
    return units.unit_monthly_growth(txns(spark, folder))


def unit_kpi_summary(spark, folder):
    """History KPIs per unit from transactions."""
    return units.unit_kpi_summary(txns(spark, folder))


def segment_monthly_revenue(spark, folder):
    """Monthly revenue per segment and region."""
    return units.segment_monthly_revenue(txns(spark, folder),
                                         tables.read_table(spark, folder, "units"))

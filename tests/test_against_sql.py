"""Each table job against its DuckDB statement over the same Parquet tables."""

import pytest

from frame_helpers import assert_frames_close, duck_views
from revline.forecasting import calendar, seasonality, weekday_trend
from revline.operators import accuracy, forecasts, kpis, periods, timeline, windows
from revline.plans import dashboards, folder_jobs as jobs, forecast_jobs, reports, stream_jobs, units
from revline.sources import daily, requests, transactions

CASES = [
    (jobs.clean_daily_series, daily.CLEAN_DAILY_SERIES_SQL),
    (jobs.quarantine_bad_dates, daily.QUARANTINE_BAD_DATES_SQL),
    (jobs.read_series_since, daily.READ_SERIES_SINCE_SQL),
    (jobs.has_rows_gate, daily.HAS_ROWS_SQL),
    (jobs.scan_revenue_table, daily.SCAN_REVENUE_TABLE_SQL),
    (jobs.current_transactions, transactions.CURRENT_TRANSACTIONS_SQL),
    (jobs.unit_daily_revenue, transactions.UNIT_DAILY_REVENUE_SQL),
    (jobs.account_daily_revenue, transactions.ACCOUNT_DAILY_REVENUE_SQL),
    (jobs.validate_scenario_requests, requests.VALIDATE_SCENARIO_REQUESTS_SQL),
    (jobs.total_revenue, kpis.TOTAL_REVENUE_SQL),
    (jobs.average_revenue, kpis.AVERAGE_REVENUE_SQL),
    (jobs.peak_day, kpis.PEAK_DAY_SQL),
    (jobs.trough_day, kpis.TROUGH_DAY_SQL),
    (jobs.history_end, kpis.HISTORY_END_SQL),
    (jobs.series_length, kpis.SERIES_LENGTH_SQL),
    (jobs.series_endpoints, kpis.SERIES_ENDPOINTS_SQL),
    (jobs.cagr, kpis.CAGR_SQL),
    (jobs.monthly_totals, periods.MONTHLY_TOTALS_SQL),
    (jobs.yearly_totals, periods.YEARLY_TOTALS_SQL),
    (jobs.monthly_totals_dense, periods.MONTHLY_TOTALS_DENSE_SQL),
    (jobs.prior_year_month, periods.PRIOR_YEAR_MONTH_SQL),
    (jobs.mom_growth, periods.MOM_GROWTH_SQL),
    (jobs.yoy_growth, periods.YOY_GROWTH_SQL),
    (jobs.latest_growth, periods.LATEST_GROWTH_SQL),
    (jobs.latest_mom_dense, periods.LATEST_MOM_DENSE_SQL),
    (jobs.latest_yoy_same_month, periods.LATEST_YOY_SAME_MONTH_SQL),
    (jobs.moving_average_30, windows.MOVING_AVERAGE_30_SQL),
    (jobs.cumulative_revenue, windows.CUMULATIVE_REVENUE_SQL),
    (jobs.latest_plan_run, forecasts.LATEST_PLAN_RUN_SQL),
    (jobs.horizon_end_dates, forecasts.HORIZON_END_DATES_SQL),
    (jobs.attach_cutoff, forecasts.ATTACH_CUTOFF_SQL),
    (jobs.future_rows, forecasts.FUTURE_ROWS_SQL),
    (jobs.fitted_rows, forecasts.FITTED_ROWS_SQL),
    (jobs.what_if_scenario, forecasts.WHAT_IF_SCENARIO_SQL),
    (jobs.tail_rows, forecasts.TAIL_ROWS_SQL),
    (jobs.forecast_total, forecasts.FORECAST_TOTAL_SQL),
    (jobs.forecast_average, forecasts.FORECAST_AVERAGE_SQL),
    (jobs.forecast_peak_day, forecasts.FORECAST_PEAK_DAY_SQL),
    (jobs.forecast_monthly_totals, forecasts.FORECAST_MONTHLY_TOTALS_SQL),
    (jobs.forecast_yearly_totals, forecasts.FORECAST_YEARLY_TOTALS_SQL),
    (jobs.forecast_mom_growth, forecasts.FORECAST_MOM_GROWTH_SQL),
    (jobs.forecast_yoy_growth, forecasts.FORECAST_YOY_GROWTH_SQL),
    (jobs.forecast_moving_average_30, forecasts.FORECAST_MOVING_AVERAGE_30_SQL),
    (jobs.join_actuals, accuracy.JOIN_ACTUALS_SQL),
    (jobs.error_terms, accuracy.ERROR_TERMS_SQL),
    (jobs.mae, accuracy.MAE_SQL),
    (jobs.rmse, accuracy.RMSE_SQL),
    (jobs.wape, accuracy.WAPE_SQL),
    (jobs.forecast_bias, accuracy.FORECAST_BIAS_SQL),
    (jobs.interval_coverage, accuracy.INTERVAL_COVERAGE_SQL),
    (jobs.cumulative_timeline, timeline.CUMULATIVE_TIMELINE_SQL),
    (jobs.cumulative_timeline_with_fitted, timeline.CUMULATIVE_TIMELINE_WITH_FITTED_SQL),
    (jobs.timeline_segment, timeline.TIMELINE_SEGMENT_SQL),
    (jobs.unit_monthly_growth, units.UNIT_MONTHLY_GROWTH_SQL),
    (jobs.segment_monthly_revenue, units.SEGMENT_MONTHLY_REVENUE_SQL),
    (jobs.kpi_cards_text, reports.KPI_CARDS_TEXT_SQL),
    (jobs.kpi_summary, reports.KPI_SUMMARY_SQL),
    (jobs.accuracy_report, reports.ACCURACY_REPORT_SQL),
    (jobs.plan_accuracy_by_unit, reports.PLAN_ACCURACY_BY_UNIT_SQL),
    (jobs.daily_trend, reports.DAILY_TREND_SQL),
    (jobs.forecast_view, reports.FORECAST_VIEW_SQL),
    (jobs.forecast_table, reports.FORECAST_TABLE_SQL),
    (jobs.kpi_comparison, reports.KPI_COMPARISON_SQL),
    (jobs.unit_kpi_summary, units.UNIT_KPI_SUMMARY_SQL),
    (forecast_jobs.select_seasonality, seasonality.SELECT_SEASONALITY_SQL),
    (forecast_jobs.future_calendar, calendar.FUTURE_CALENDAR_SQL),
    (forecast_jobs.weekday_trend_forecast, weekday_trend.WEEKDAY_TREND_FORECAST_SQL),
    (dashboards.scenario_totals_by_request, dashboards.SCENARIO_TOTALS_BY_REQUEST_SQL),
    (dashboards.export_forecast_csv, dashboards.EXPORT_FORECAST_CSV_SQL),
    (stream_jobs.stream_unit_daily_revenue, transactions.UNIT_DAILY_REVENUE_SQL),
    (stream_jobs.stream_unit_monthly_revenue, transactions.UNIT_MONTHLY_REVENUE_SQL),
    (stream_jobs.stream_clean_daily_series, daily.CLEAN_DAILY_SERIES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ + "-" + c[0].__module__.split(".")[-1]
                                                 for c in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    got = job(spark, folder)
    con = duck_views(folder)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got.columns == want_cols
    assert_frames_close([tuple(r) for r in got.collect()], res.fetchall())

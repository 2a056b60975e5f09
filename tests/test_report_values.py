"""One hand-worked account and its forecast through every report table and the steps behind them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revline.forecasting import seasonality
from revline.functions import date_parts, format_date, horizon_end
from revline.operators import forecasts, kpis, periods, timeline, windows
from revline.plans import reports
from revline.sources import daily, tables

D = dt.date
# From the first to the last day it is 1,461 days, four years exactly, and revenue grows 16 times.
HISTORY = [(D(2019, 2, 2), 10.0), (D(2022, 2, 10), 50.0), (D(2023, 1, 31), 80.0), (D(2023, 2, 2), 160.0)]
FITTED = [(D(2019, 2, 2), 20.0), (D(2022, 2, 10), 40.0), (D(2023, 1, 31), 90.0), (D(2023, 2, 2), 150.0)]
FUTURE = [(D(2023, 2, 3), 100.0), (D(2023, 2, 4), 60.0), (D(2023, 3, 1), 200.0)]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([(1, *row) for row in reversed(HISTORY)], "account_id bigint, ds date, y double")


@pytest.fixture(scope="module")
def scen(spark, history):
    """The forecast with all values raised by a tenth."""
    rows = [(7, 1, ds, y, y - 5, y + 5, dt.datetime(2023, 2, 3)) for ds, y in FUTURE + FITTED]
    plan = spark.createDataFrame(rows, "run_id bigint, account_id bigint, ds date, yhat double, yhat_lower double, "
                                       "yhat_upper double, created_at timestamp_ntz")
    return forecasts.scenario(plan, history, 10.0)


def rows_of(df, *columns, order="ds"):
    """The columns' rows by ``order``, with numbers rounded to hide how they are summed."""
    return [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
            for r in df.orderBy(order).select(*columns).collect()]


def test_kpi_summary(history, scen):
    (got,) = reports.kpi_summary(history, scen).collect()
    assert got.asDict() == pytest.approx({
        "account_id": 1, "total_revenue": 300.0, "average_revenue": 75.0, "forecast_total": 396.0, "cagr_pct": 100.0,
        "peak_date": D(2023, 2, 2), "peak_value": 160.0, "trough_date": D(2019, 2, 2), "trough_value": 10.0,
        "latest_mom_pct": 100.0, "latest_yoy_pct": 220.0})


def test_daily_trend(history, scen):
    # The forecast's first average takes in the last fitted day: (165 + 110) / 2.
    assert rows_of(reports.daily_trend(history, scen, 2), "ds", "type", "value", "ma") == [
        (D(2019, 2, 2), "Historical", 10.0, None), (D(2022, 2, 10), "Historical", 50.0, 30.0),
        (D(2023, 1, 31), "Historical", 80.0, 65.0), (D(2023, 2, 2), "Historical", 160.0, 120.0),
        (D(2023, 2, 3), "Forecast", 110.0, 137.5), (D(2023, 2, 4), "Forecast", 66.0, 88.0),
        (D(2023, 3, 1), "Forecast", 220.0, 143.0)]


def test_forecast_view_and_table(scen):
    past = [(ds, "Historical", y, None, None) for ds, y in FITTED]
    assert rows_of(reports.forecast_view(scen), "ds", "type", "value", "yhat_lower", "yhat_upper") == past + [
        (D(2023, 2, 3), "Forecast", 110.0, 95.0, 105.0), (D(2023, 2, 4), "Forecast", 66.0, 55.0, 65.0),
        (D(2023, 3, 1), "Forecast", 220.0, 195.0, 205.0)]
    table = reports.forecast_table(scen)
    assert table.columns == ["account_id", "Date", "Predicted Revenue", "Lower Bound", "Upper Bound"]
    assert rows_of(table, *table.columns, order="Date") == [
        (1, D(2023, 2, 3), 110.0, 95.0, 105.0), (1, D(2023, 2, 4), 66.0, 55.0, 65.0), (1, D(2023, 3, 1), 220.0, 195.0, 205.0)]


def test_forecast_parts(history, scen):
    assert rows_of(forecasts.fitted_rows(scen), "ds", "yhat") == FITTED
    assert rows_of(forecasts.forecast_mom_growth(scen), "month", "total", "growth_pct", order="month") == [
        (D(2023, 2, 1), 176.0, None), (D(2023, 3, 1), 220.0, 25.0)]
    assert rows_of(windows.tail_rows(scen, 2), "ds", "yhat") == FUTURE[1:]
    curve = timeline.cumulative_timeline(history, scen)
    assert rows_of(timeline.timeline_segment(curve), "ds", "cumulative_revenue") == [
        (D(2023, 2, 3), 410.0), (D(2023, 2, 4), 476.0), (D(2023, 3, 1), 696.0)]
    assert [r[1] for r in rows_of(timeline.timeline_segment(curve, "Historical"), "ds", "cumulative_revenue")] == [10, 60, 140, 300]


def test_series_shape(history):
    assert kpis.series_length(history).collect() == [(1, 4, 49)]
    assert kpis.series_endpoints(history).collect() == [(1, D(2019, 2, 2), 10.0, D(2023, 2, 2), 160.0)]
    months = {r.month: (r.total, r.prior_year_total) for r in periods.prior_year_month(history).collect()}
    assert len(months) == 49
    assert months[D(2019, 2, 1)] == (10, None)
    assert months[D(2020, 2, 1)] == (0, 10)
    assert months[D(2023, 1, 1)] == (80, 0)
    assert months[D(2023, 2, 1)] == (160, 50)


def test_series_since_a_day(history):
    assert rows_of(daily.series_since(history, "2022-02-10"), "seq", "ds", "y") == [
        (i + 1, *row) for i, row in enumerate(HISTORY[1:])]
    assert daily.series_since(history, None).count() == 4
    assert [r.ds for r in daily.sort_series(history).collect()] == [ds for ds, _ in HISTORY]


def test_seasonal_terms_by_span_and_gap(spark, history):
    days = lambda account, n, step: [(account, D(2023, 1, 1) + dt.timedelta(i * step), 1.0) for i in range(n)]
    # Spans of 13, 14, 729 and 730 days; the last two have a value every 27 or 10 days only.
    made = days(2, 14, 1) + days(3, 15, 1) + days(4, 28, 27) + days(5, 74, 10) + days(6, 1, 1)
    got = seasonality.select_seasonality(history.unionByName(spark.createDataFrame(made, history.schema)))
    assert rows_of(got, "account_id", "span_days", "min_gap_days", "weekly", "yearly", "daily", order="account_id") == [
        (1, 1461, 2, True, True, False), (2, 13, 1, False, False, False), (3, 14, 1, True, False, False),
        (4, 729, 27, False, False, False), (5, 730, 10, False, True, False), (6, 0, None, False, False, False)]


def test_dates(history):
    last = history.where("y = 160")
    assert last.select(*date_parts("ds"), format_date("ds"), horizon_end("ds", 2), horizon_end("ds", F.lit(1))).first()[:] == (
        2023, 2, "2023-02-02", D(2023, 4, 3), D(2023, 3, 4))


def test_reading_tables(spark, history, tmp_path):
    path = str(tmp_path / "series.parquet")
    history.write.parquet(path)
    for source in (tables.scan_table(spark, path), tables.read_table(spark, str(tmp_path), "series")):
        assert rows_of(source, "ds", "y") == HISTORY
    assert tables.has_rows(history) and not tables.has_rows(history.where("y < 0"))
    assert tables.has_rows_frame(history.where("y < 0")).collect() == [(False,)]
    kept = tables.cache_series(history)
    assert kept.storageLevel.useMemory and kept.count() == 4
    kept.unpersist()

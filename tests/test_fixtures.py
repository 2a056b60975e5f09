"""Hand-worked series: gaps, ties, the four growth definitions, a supplied forecast, edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revline.operators import accuracy, forecasts, kpis, periods, timeline, windows
from revline.plans import reports
from revline.sources import daily

D = dt.date
GAPPY = [("2022-01-15", 100.0), ("2022-03-10", 300.0), ("2022-03-20", 100.0),
         ("2022-12-31", 50.0), ("2023-01-15", 300.0), ("2023-03-10", 145.0), ("2023-03-20", 50.0)]


@pytest.fixture(scope="module")
def gappy(spark):
    rows = [(1, D.fromisoformat(d), y) for d, y in GAPPY]
    return spark.createDataFrame(rows, "account_id bigint, ds date, y double")


def one(df, col):
    return df.collect()[0][col]


def test_totals_extremes_and_cagr(gappy):
    assert one(kpis.total_revenue(gappy), "total_revenue") == 1045
    assert math.isclose(one(kpis.average_revenue(gappy), "average_revenue"), 149.2857, abs_tol=1e-4)
    peak = kpis.peak_day(gappy).collect()[0]
    assert (peak.peak_date, peak.peak_value) == (D(2022, 3, 10), 300.0)
    trough = kpis.trough_day(gappy).collect()[0]
    assert (trough.trough_date, trough.trough_value) == (D(2022, 12, 31), 50.0)
    c = kpis.cagr(gappy).collect()[0]
    assert math.isclose(c.years_elapsed, 429 / 365.25)
    assert math.isclose(c.cagr_pct, -44.5753, abs_tol=1e-4)


def test_period_totals_and_growth(gappy):
    monthly = [r.total for r in periods.monthly_totals(gappy).orderBy("month").collect()]
    assert monthly == [100, 400, 50, 300, 195]
    dense = periods.monthly_totals_dense(gappy).collect()
    assert len(dense) == 15 and sum(1 for r in dense if r.total == 0) == 10
    assert [r.total for r in periods.yearly_totals(gappy).orderBy("year_start").collect()] == [550, 495]
    mom = [r.growth_pct for r in periods.mom_growth(gappy).orderBy("month").collect()]
    assert mom[0] is None and [round(v, 4) for v in mom[1:]] == [300.0, -87.5, 500.0, -35.0]
    yoy = [r.growth_pct for r in periods.yoy_growth(gappy).orderBy("year_start").collect()]
    assert yoy[0] is None and round(yoy[1], 4) == -10.0
    # February 2023 totals 0, so the calendar month-over-month change is undefined.
    assert one(periods.latest_mom_dense(gappy), "latest_mom_pct") is None
    assert math.isclose(one(periods.latest_yoy_same_month(gappy), "latest_yoy_pct"), -51.25)


def test_windows(gappy):
    ma = [r.ma for r in windows.moving_average(gappy, n=3).orderBy("ds").collect()]
    assert ma[:2] == [None, None]
    assert [round(v, 4) for v in ma[2:]] == [166.6667, 150.0, 150.0, 165.0, 165.0]
    cum = [r.cumulative_revenue for r in windows.cumulative_revenue(gappy).orderBy("ds").collect()]
    assert cum == [100, 400, 500, 550, 850, 995, 1045]


def test_order_and_text_dates_do_not_matter(spark, gappy):
    # Raw loads made up for the test: shuffled rows, text dates in both accepted forms,
    # padding, an extra column and one unreadable date.
    raw_rows = [(1, f"  {d} ", y, "ledger", dt.datetime(2024, 1, 1)) for d, y in reversed(GAPPY)]
    raw_rows[2] = (1, GAPPY[-3][0] + " 00:00:00", GAPPY[-3][1], "import", dt.datetime(2024, 1, 1))
    raw_rows.append((1, "31/12/2021", 999.0, "manual", dt.datetime(2024, 1, 1)))
    raw = spark.createDataFrame(raw_rows, "account_id bigint, ds string, y double, source string, "
                                          "loaded_at timestamp_ntz")
    clean = daily.clean_daily_series(raw)
    assert sorted(clean.collect()) == sorted(gappy.collect())
    assert daily.quarantine_bad_dates(raw).count() == 1


def test_restated_and_nan_values(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    raw = spark.createDataFrame([
        (1, "2023-01-01", 5.0, "ledger", t1), (1, "2023-01-01", 7.0, "manual", t2),
        (1, "2023-01-01", float("nan"), "manual", t2), (1, "2023-01-02", float("nan"), "ledger", t1),
        (1, "2023-01-03", 3.0, "ledger", t1), (1, "2021-02-30", 1.0, "ledger", t1)],
        "account_id bigint, ds string, y double, source string, loaded_at timestamp_ntz")
    clean = {r.ds: r.y for r in daily.clean_daily_series(raw).collect()}
    assert clean == {D(2023, 1, 1): 7.0, D(2023, 1, 2): None, D(2023, 1, 3): 3.0}
    series = daily.clean_daily_series(raw)
    assert one(kpis.total_revenue(series), "total_revenue") == 10.0
    assert one(kpis.average_revenue(series), "average_revenue") == 5.0
    cum = [r.cumulative_revenue for r in windows.cumulative_revenue(series).orderBy("ds").collect()]
    assert cum == [7.0, None, 10.0]
    assert all(r.ma is None for r in windows.moving_average(series, n=2).collect())


@pytest.fixture(scope="module")
def year_end(spark):
    hist = spark.createDataFrame([(1, D(2023, 12, 29), 100.0), (1, D(2023, 12, 30), 200.0)],
                                 "account_id bigint, ds date, y double")
    rows = [(7, 1, D(2023, 12, 29), 110.0), (7, 1, D(2023, 12, 30), 170.0),
            (7, 1, D(2023, 12, 31), 200.0), (7, 1, D(2024, 1, 1), 300.0), (7, 1, D(2024, 1, 2), 100.0)]
    plan = (spark.createDataFrame(rows, "run_id bigint, account_id bigint, ds date, yhat double")
            .withColumn("yhat_lower", F.col("yhat") - 20).withColumn("yhat_upper", F.col("yhat") + 20)
            .withColumn("created_at", F.lit(dt.datetime(2024, 1, 5)).cast("timestamp_ntz")))
    return hist, plan


def test_supplied_forecast(year_end):
    hist, plan = year_end
    scen = forecasts.scenario(plan, hist, pct=10)
    assert math.isclose(one(forecasts.forecast_total(scen), "forecast_total"), 660)
    assert math.isclose(one(forecasts.forecast_average(scen), "forecast_average"), 220)
    peak = forecasts.forecast_peak_day(scen).collect()[0]
    assert peak.peak_date == D(2024, 1, 1) and math.isclose(peak.peak_value, 330)
    assert [round(r.total, 6) for r in forecasts.forecast_monthly_totals(scen).orderBy("month").collect()] == [220, 440]
    growth = [r.growth_pct for r in forecasts.forecast_yoy_growth(scen).orderBy("year_start").collect()]
    assert growth[0] is None and math.isclose(growth[1], 100)
    ma = [round(r.ma, 4) for r in forecasts.forecast_moving_average(scen, 3).orderBy("ds").collect()]
    assert ma == [176.0, 245.6667, 220.0]
    cum = [r.cumulative_revenue for r in timeline.cumulative_timeline(hist, scen)
           .orderBy("type", "ds").collect()]
    assert sorted(round(v, 6) for v in cum) == [100, 300, 520, 850, 960]
    cum_all = sorted(round(r.cumulative_revenue, 6) for r in
                     timeline.cumulative_timeline(hist, scen, include_fitted=True).collect())
    assert cum_all == [100, 300, 421, 608, 828, 1158, 1268]
    acc = reports.accuracy_report(hist, scen).collect()[0]
    assert (acc.n_pairs, acc.mae, acc.bias) == (2, 20.0, -10.0)
    assert math.isclose(acc.rmse, math.sqrt(500)) and math.isclose(acc.wape_pct, 40 / 300 * 100)
    assert abs(acc.bias) <= acc.mae <= acc.rmse


def test_zero_change_and_scaled_bounds(year_end):
    _, plan = year_end
    rows = forecasts.forecast_rows(plan)
    same = forecasts.what_if(rows, 0).collect()
    assert all(r.yhat_what_if == r.yhat for r in same)
    scaled = forecasts.what_if(rows, 50, scale_bounds=True).collect()
    assert all(math.isclose(r.yhat_upper, (r.yhat + 20) * 1.5) for r in scaled)


def test_single_row_and_empty(spark):
    one_row = spark.createDataFrame([(1, D(2024, 1, 1), 5.0)], "account_id bigint, ds date, y double")
    assert one(kpis.cagr(one_row), "cagr_pct") == 0.0
    latest = periods.latest_month_comparisons(one_row).collect()[0]
    assert (latest.latest_mom_pct, latest.latest_yoy_pct) == (0.0, 0.0)
    assert one(periods.latest_growth(one_row), "latest_mom_pct") is None
    empty = one_row.limit(0)
    assert kpis.total_revenue(empty).count() == 0
    assert kpis.total_revenue(empty).columns == ["account_id", "total_revenue"]


def test_sign_change_and_zero_series(spark):
    df = spark.createDataFrame([(1, D(2023, 1, 1), -5.0), (1, D(2024, 1, 1), 5.0),
                                (2, D(2023, 1, 1), 0.0), (2, D(2023, 2, 1), 0.0)],
                               "account_id bigint, ds date, y double")
    got = {r.account_id: r.cagr_pct for r in kpis.cagr(df).collect()}
    assert got == {1: None, 2: None}
    mom = {r.account_id: r.latest_mom_pct for r in periods.latest_mom_dense(df).collect()}
    assert mom[2] is None


def test_twelve_then_thirteen_months(spark):
    base = [(1, D(2023, m, 1), 10.0) for m in range(1, 13)]
    twelve = spark.createDataFrame(base, "account_id bigint, ds date, y double")
    assert one(periods.latest_yoy_same_month(twelve), "latest_yoy_pct") == 0.0
    thirteen = spark.createDataFrame(base + [(1, D(2024, 1, 1), 15.0)], "account_id bigint, ds date, y double")
    assert math.isclose(one(periods.latest_yoy_same_month(thirteen), "latest_yoy_pct"), 50.0)


def test_keyed_equals_separate(spark, gappy):
    other = gappy.withColumn("account_id", F.lit(2).cast("bigint")).withColumn("y", F.col("y") * 3)
    both = gappy.unionByName(other)
    keyed = {r.account_id: r.total for r in reports.history_kpis(both)
             .select("account_id", F.col("total_revenue").alias("total")).collect()}
    assert keyed == {1: 1045.0, 2: 3135.0}
    monthly = periods.monthly_totals(both).groupBy("account_id").agg(F.sum("total").alias("t"))
    assert {r.account_id: r.t for r in monthly.collect()} == keyed


def test_error_terms_and_interval_coverage(year_end):
    hist, plan = year_end
    pairs = accuracy.error_terms(accuracy.join_actuals(forecasts.forecast_rows(plan), hist))
    assert sorted(r.error for r in pairs.collect()) == [-30.0, 10.0]
    cov = accuracy.interval_coverage(forecasts.forecast_rows(plan), hist).collect()[0]
    assert (cov.n_pairs, cov.n_inside, cov.coverage_pct) == (2, 1, 50.0)


def test_display_formats(spark):
    from revline.functions import format_kpi
    df = spark.createDataFrame([(1234.5, 12.345), (-1234.5, 0.125), (0.125, 2.675)], "a double, p double")
    got = [(r.m, r.q) for r in df.select(format_kpi("a", "money").alias("m"),
                                         format_kpi("p", "percent").alias("q")).collect()]
    # Halves round to even on the stored binary value, as Python's own formatting does.
    assert got == [("$1,234.50", f"{12.345:,.2f}%"), ("$-1,234.50", "0.12%"), ("$0.12", "2.67%")]

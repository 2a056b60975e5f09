"""Plan error by lead time and monthly tracking on hand-worked rows."""

import datetime as dt

import pytest

from frame_helpers import assert_frames_close
from revline.plans import plan_tracking


@pytest.fixture
def folder(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    load = "account_id long, ds string, y double, source string, loaded_at timestamp_ntz"
    plan = "run_id long, account_id long, ds date, yhat double, yhat_lower double, yhat_upper double, created_at timestamp_ntz"
    later = lambda n: dt.date(2024, 1, 10) + dt.timedelta(n)
    rows = [(5, 1, later(n), 10.0, 0.0, 20.0, day(10)) for n in (-1, 0, 1, 2, 31)] + [(6, 2, later(1), 4.0, 0.0, 9.0, day(10))]
    made = {
        "daily_revenue": ([(1, "2024-01-09", 3.0, "ledger", day(10)), (1, "2024-01-10", 9.0, "ledger", day(10))], load),
        "daily_revenue_updates": ([(1, "2024-01-11", 12.0, "ledger", day(12)), (1, "2024-02-10", 7.0, "ledger", day(12)),
                                   (2, "2024-01-11", None, "ledger", day(12))], load),
        "plan_forecasts": (rows + rows[:2] + rows[3:], plan),
        "accounts": ([(1, 70)], "account_id long, unit_id long")}
    for name, (values, schema) in made.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_bias_by_lead_month(spark, folder):
    got = plan_tracking.plan_bias_by_horizon(spark, folder).collect()
    assert_frames_close([tuple(r) for r in got], [
        (1, 1, 1, 2.0, 2.0, 100 * 2 / 12, -2.0), (2, 1, 1, 3.0, 3.0, 100 * 3 / 7, 3.0)])


def test_tracking(spark, folder):
    got = plan_tracking.plan_tracking_report(spark, folder).collect()
    assert_frames_close([tuple(r) for r in got], [
        (70, dt.date(2024, 1, 1), 1, 1, 20.0, 12.0, 20.0, 22.0), (70, dt.date(2024, 2, 1), 1, 0, 10.0, 7.0, -30.0, 7.0),
        (None, dt.date(2024, 1, 1), 0, 1, 4.0, 0.0, None, 4.0)])

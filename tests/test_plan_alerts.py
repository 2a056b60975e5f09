"""Plan alerts: corrections raise, change and withdraw them in any order."""

import datetime as dt
import itertools
import tempfile

import pytest

from frame_helpers import assert_frames_close, duck_views
from revline.plans import stream_jobs

LOAD = "account_id long, ds string, y double, source string, loaded_at timestamp_ntz"
PLAN = "run_id long, account_id long, ds date, yhat double, yhat_lower double, yhat_upper double, created_at timestamp_ntz"


def load(day, y, hour, account=1):
    return (account, f"2024-01-{day:02d}", y, "x", dt.datetime(2024, 3, 1, hour))


# Made-up loads. Day 1: an alert settled by a correction; day 2: from below to above; day 3: on the bound; day 4: raised late;
# day 5: withdrawn by a null; day 6: no bounds; account 2 has no plan.
DELIVERIES = [
    [load(1, 99.0, 1), load(2, 1.0, 1), load(3, 20.0, 1), load(4, 15.0, 1), load(5, 99.0, 1), load(6, 99.0, 1), load(1, 99.0, 1, 2)],
    [load(1, 15.0, 3), load(2, 55.0, 2), load(5, None, 4)],
    [load(1, 77.0, 2), load(4, 5.0, 2), load(2, 55.0, 2), (1, "not a date", 1.0, "x", dt.datetime(2024, 3, 2))],
]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_any_order_and_restarts_give_one_table(spark, order):
    folder, root = tempfile.mkdtemp(prefix="in-", dir="/tmp"), tempfile.mkdtemp(prefix="state-", dir="/tmp")
    run = lambda number, hour, low, high: [(number, 1, dt.date(2024, 1, d), 15.0, None if d == 6 else low, high, dt.datetime(2024, 1, 1, hour))
                                           for d in range(1, 9)]
    # The older run and the one with the smaller number have bands that nothing fits.
    plan = run(7, 1, 500.0, 600.0) + run(8, 2, 500.0, 600.0) + run(9, 2, 10.0, 20.0)
    spark.createDataFrame(plan + plan[-1:], PLAN).write.parquet(f"{folder}/plan_forecasts.parquet")
    for step, which in enumerate(order):
        # Each delivery arrives after a stop.
        spark.createDataFrame(DELIVERIES[which], LOAD).coalesce(1).write.parquet(f"{folder}/daily_revenue_updates-{step}.parquet")
        found = stream_jobs.plan_alerts_from_stream(spark, folder, root)
    want = {(2, 55.0, "above"), (4, 5.0, "below")}
    assert {(r.ds.day, r.y, r.side) for r in found.collect()} == want and found.count() == 2
    assert stream_jobs.plan_alerts_from_stream(spark, folder, root).count() == 2


def test_matches_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = stream_jobs.stream_plan_alerts(spark, folder).collect()
    assert_frames_close([tuple(r) for r in found], duck_views(folder).execute(stream_jobs.PLAN_ALERTS_SQL).fetchall())
    assert found

"""Company, unit and account series from raw transactions."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from frame_helpers import assert_frames_close, duck_views
from revline.plans import company
from revline.sources import lasting

TXN = ("txn_id long, account_id long, unit_id long, booked_at timestamp_ntz, amount decimal(18,2), kind string, channel string, "
       "ingested_at timestamp_ntz, memo string")


def txn(number, account, unit, day, amount, hour=1):
    when = dt.datetime(2024, 1, day, 5)
    return (number, account, unit, when, None if amount is None else Decimal(amount), "sale", None, when + dt.timedelta(hours=hour), None)


def test_levels_by_hand(spark):
    """Made-up sales: a correction, a repeated delivery, an anonymous sale and a day without amounts."""
    rows = [txn(1, 10, 1, 1, "5.00"), txn(1, 10, 1, 1, "7.50", hour=9), txn(2, 10, 1, 2, "1.25"), txn(2, 10, 1, 2, "1.25"),
            txn(3, None, 1, 2, "100.00"), txn(4, 20, 2, 4, None), txn(5, 20, 2, 3, "-2.00")]
    target = tempfile.mkdtemp(prefix="company-", dir="/tmp")
    found = {(r.level, r.series_id): r for r in company.forecast_levels(spark, spark.createDataFrame(rows, TXN), target, 1, 50.0).collect()}
    plain = {k: (r.status, r.n_days, r.history_end.day, str(r.history_total)) for k, r in found.items()}
    assert plain == {("company", None): ("ok", 3, 4, "106.75"), ("unit", 1): ("ok", 2, 2, "108.75"), ("unit", 2): ("too_short", 1, 4, "-2.00"),
                     ("account", 10): ("ok", 2, 2, "8.75"), ("account", 20): ("too_short", 1, 4, "-2.00")}
    assert found["unit", 2].forecast_total is None and found["company", None].forecast_total is not None
    daily = lasting.read(spark, f"{target}/forecast").where("level = 'company'").collect()
    assert len(daily) == 30 and min(r.ds for r in daily) == dt.date(2024, 1, 5)
    assert all(abs(r.yhat_what_if - 1.5 * r.yhat) < 1e-9 and r.yhat_lower <= r.yhat <= r.yhat_upper for r in daily)
    for wrong in ({"months": 0}, {"pct": 101.0}, {"width": 0.5}):
        with pytest.raises(ValueError):
            company.forecast_levels(spark, spark.createDataFrame(rows, TXN), target, **wrong)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_add_up_and_match_sql(spark, data_dir, folder):
    found = company.company_forecast_run(spark, f"{data_dir}/{folder}", months=1).drop("forecast_total").collect()
    total = lambda level: sum(r.history_total for r in found if r.level == level)
    assert total("unit") == total("company") != 0
    assert_frames_close([tuple(r) for r in found], duck_views(f"{data_dir}/{folder}").execute(company.COMPANY_HISTORY_SQL).fetchall())

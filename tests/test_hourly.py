"""Hourly forecasts recover a planted cycle within the day."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from revline.plans import hourly

TXN = "txn_id long, unit_id long, booked_at timestamp_ntz, amount decimal(18,2), ingested_at timestamp_ntz"
START = dt.datetime(2024, 3, 1)


def wave(hour):
    return 500 + 100 * math.sin(2 * math.pi * (hour - 3) / 24)


@pytest.fixture(scope="module")
def txns(spark):
    """Made-up sales: unit 1 with one wave a day over six weeks, booked in two parts an hour; unit 2 with one sale; unit 3 with a gap."""
    rows = [(2 * h + part, 1, START + dt.timedelta(hours=h, minutes=9 * part), Decimal(round(wave(h) / 2, 2)), START) for h in range(1008) for part in (0, 1)]
    rows += [(9000, 2, START, Decimal(5), START), (9001, 3, START, None, START), (9002, 3, START + dt.timedelta(hours=3), Decimal(7), START)]
    rows += [(9002, 3, START + dt.timedelta(hours=3), Decimal(8), START + dt.timedelta(days=1))]
    return spark.createDataFrame(rows, TXN)


def test_every_hour_has_a_value(txns):
    found = {(r.unit_id, r.ds): r.y for r in hourly.hourly_revenue(txns).where("unit_id > 1").collect()}
    assert found == {(2, START): 5.0, **{(3, START + dt.timedelta(hours=h)): (8.0 if h == 3 else 0.0) for h in range(4)}}


def test_the_daily_wave_goes_on(spark, txns):
    rows = {(r.unit_id, r.ds): r for r in hourly.forecast_hours(spark, txns).collect()}
    ahead = [START + dt.timedelta(hours=1008 + i) for i in range(720)]
    assert {ds for unit, ds in rows if unit == 1} == set(ahead) and {unit for unit, _ in rows} == {1, 3}
    assert max(abs(rows[1, ds].yhat - wave(1008 + i)) for i, ds in enumerate(ahead)) < 5
    wide = {(r.unit_id, r.ds): r for r in hourly.forecast_hours(spark, txns, width=0.95).collect()}
    assert all(wide[k].yhat_lower <= r.yhat_lower <= r.yhat <= r.yhat_upper <= wide[k].yhat_upper for k, r in rows.items())

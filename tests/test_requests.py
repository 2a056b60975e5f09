"""Request batches: shared fits per setting equal one fit per request, done the slow way."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from frame_helpers import assert_frames_close
from revline.forecasting import fit, predict, seasonality
from revline.forecasting.config import DASHBOARD
from revline.operators import forecasts
from revline.plans import dashboards
from revline.sources import requests

START = dt.date(2021, 1, 4)


def _history(spark):
    rng = np.random.default_rng(11)
    rows = []
    for acc, level in ((1, 100.0), (2, 500.0)):
        for i in range(500):
            if rng.random() < 0.1:
                continue
            y = level + 0.2 * i + 20 * math.sin(2 * math.pi * i / 7) + rng.normal(0, 3)
            rows.append((acc, START + dt.timedelta(days=i), None if rng.random() < 0.02 else float(y)))
    return spark.createDataFrame(rows, "account_id bigint, ds date, y double")


def _requests(spark):
    # Requests made up for the test, with loosely written modes and two out-of-range settings.
    rows = [(1, None, 2, 0.80, " On", "off", 10.0, None),
            (2, None, 1, 0.95, "on", "OFF", -5.0, None),          # same fit setting as 1
            (3, 2, 3, 0.90, "auto", "auto", 0.0, dt.date(2021, 6, 1)),
            (4, 1, 1, 0.99, "off", "on", 25.0, dt.date(2021, 3, 1)),
            (5, None, 0, 0.80, "on", "on", 0.0, None),             # months out of range
            (6, None, 2, 0.80, "sometimes", "on", 0.0, None)]      # unknown mode
    return spark.createDataFrame(rows, "request_id bigint, account_id bigint, months int, width double, "
                                       "weekly string, yearly string, what_if_pct double, since date")


def _one_request_at_a_time(spark, history, req):
    """Fit and score every valid request separately, without sharing anything."""
    out = None
    for r in requests.valid_requests(req).collect():
        h = history if r.account_id is None else history.where(F.col("account_id") == r.account_id)
        if r.since is not None:
            h = h.where(F.col("ds") >= F.lit(r.since))
        flags = seasonality.select_seasonality(h, r.weekly_mode, r.yearly_mode, "auto")
        models = fit.fit_models(h, DASHBOARD, ("account_id",), flags)
        ends = h.groupBy("account_id").agg(F.max("ds").alias("_end"))
        cal = ends.select("account_id", F.explode(F.sequence(
            F.date_add("_end", 1), F.date_add("_end", r.months * 30))).alias("ds"))
        scored = forecasts.what_if(predict.predict(models, cal, r.width), r.what_if_pct)
        part = scored.select(F.lit(r.request_id).cast("bigint").alias("request_id"), "account_id", "ds",
                             "yhat", "yhat_what_if", "yhat_lower", "yhat_upper")
        out = part if out is None else out.unionByName(part)
    return out


def test_shared_fits_equal_separate_fits(spark):
    history = _history(spark)
    req = _requests(spark)
    valid = requests.valid_requests(req).select(
        "request_id", "account_id", "months", "width", "what_if_pct", "since", "weekly_mode", "yearly_mode")
    got = dashboards.forecast_requests(spark, history, valid)
    want = _one_request_at_a_time(spark, history, req)
    assert {r.request_id for r in got.select("request_id").distinct().collect()} == {1, 2, 3, 4}
    assert_frames_close([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()],
                        rel=1e-7, abs_tol=1e-6)


def test_validation_flags(spark):
    checked = {r.request_id: r for r in requests.validate_scenario_requests(_requests(spark)).collect()}
    assert checked[1].weekly_mode == "on" and checked[1].valid
    assert not checked[5].months_ok and not checked[5].valid
    assert checked[6].weekly_mode is None and not checked[6].valid

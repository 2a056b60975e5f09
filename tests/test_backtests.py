"""Bounds from past errors, and several models of a series in one pass."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.forecasting import fit, solver
from revline.forecasting.config import ModelConfig
from revline.plans import backtests
from revline.sources import lasting

DAY = dt.date(2019, 1, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Made-up series: weekly waves with heavy-tailed noise over five years, one with gaps, one too short to test, one with one value."""
    rng = np.random.default_rng(6)
    rows = []
    for account, days in ((1, 1800), (2, 1750), (3, 1500), (4, 1290), (5, 400), (6, 3)):
        values = 1000 * account + 20 * np.sin(np.arange(days) * 2 * math.pi / 7) + 30 * rng.standard_t(3, days)
        rows += [(account, DAY + dt.timedelta(i), None if account == 3 and i % 5 == 0 or account == 6 and i else float(v))
                 for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "account_id long, ds date, y double").repartition(4).persist()


def test_variants_equal_separate_fits(spark, history):
    asked = [(a, f"{mode} {since}", since, until, mode, "off") for a in (1, 5) for mode in ("on", "auto", "off")
             for since, until in ((None, None), (dt.date(2019, 6, 1), None), (None, dt.date(2019, 12, 1)))]
    variants = spark.createDataFrame([(a, f"{n} {u}", s, u, w, y) for a, n, s, u, w, y in asked],
                                     "account_id long, variant string, since date, until date, weekly string, yearly string")
    got = {(r.account_id, r.variant): r for r in fit.fit_variants(history, variants).collect()}
    assert len(got) == len(asked)
    for since, until in ((None, None), (dt.date(2019, 6, 1), None), (None, dt.date(2019, 12, 1))):
        window = history.where("account_id in (1, 5)")
        window = window.where(F.col("ds") >= since) if since else window.where(F.col("ds") <= until) if until else window
        for mode in ("on", "off"):
            for want in fit.fit_models(window, ModelConfig(weekly=mode, yearly="off")).collect():
                r = got[want.account_id, f"{mode} {since} {until}"]
                assert (r.status, r.n, r.first_ds, r.last_ds) == ("ok", want.n, want.first_ds, want.last_ds)
                assert np.allclose([r.k, r.m, r.sigma, *r.delta, *r.beta_weekly], [want.k, want.m, want.sigma, *want.delta, *want.beta_weekly], atol=1e-7)
            assert len(r.beta_weekly) == (6 if mode == "on" else 0)


def test_each_day_reaches_the_solver_once(history):
    days, y = np.arange(900), np.sin(np.arange(900.0))
    shapes = []
    real = solver.design_matrix
    try:
        solver.design_matrix = lambda t, *a: shapes.append(len(t)) or real(t, *a)
        found = solver.fit_variants(days, y, [solver.Variant(weekly=w, yearly=v) for w in ("on", "off") for v in ("on", "off")]
                                    + [solver.Variant(until=800), solver.Variant(until=500, least_span=730), solver.Variant(since=899)])
    finally:
        solver.design_matrix = real
    assert sorted(shapes) == [801, 900]
    assert [m["status"] for m in found] == ["ok"] * 5 + ["too_short"] * 2


def test_past_forecasts_are_judged_by_others_errors(spark, history):
    target = tempfile.mkdtemp(prefix="backtest-", dir="/tmp")
    report = {r.lead_month: r for r in backtests.backtest(spark, history, target, months=12, width=0.9).collect()}
    expected = {}
    for account in range(1, 7):
        rows = {r.ds: r.y for r in history.where(F.col("account_id") == account).collect()}
        valued = sorted(d for d, y in rows.items() if y is not None)
        start = max(rows) - dt.timedelta(180)
        while (seen := [d for d in valued if d <= start]) and (seen[-1] - seen[0]).days >= 730:
            for d in valued:
                if 1 <= (ahead := (d - start).days) <= 360:
                    expected.setdefault(math.ceil(ahead / 30), []).append(account)
            start -= dt.timedelta(180)
    assert {m: (r.n_accounts, r.n_pairs) for m, r in report.items()} == {m: (len(set(a)), len(a)) for m, a in expected.items()}
    pairs = sum(r.n_pairs for r in report.values())
    assert abs(sum(r.coverage_pct * r.n_pairs for r in report.values()) / pairs - 90) < 3
    assert all(0 < r.wape_pct < 10 for r in report.values())
    forecast = lasting.read(spark, f"{target}/forecast")
    assert {r.account_id: r["count"] for r in forecast.groupBy("account_id").count().collect()} == {a: 360 for a in range(1, 6)}
    assert forecast.where("yhat_lower is null or yhat_lower >= yhat_upper").count() == 0


def test_without_history(spark, history):
    target = tempfile.mkdtemp(prefix="backtest-", dir="/tmp")
    assert backtests.backtest(spark, history.where("account_id > 4"), target, months=1).collect() == []
    assert lasting.read(spark, f"{target}/forecast").count() == 30
    with pytest.raises(ValueError):
        backtests.backtest(spark, history, target, width=0.5)

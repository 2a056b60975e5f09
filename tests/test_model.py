"""The forecasting model: recovery of planted signals, optimality, components and the closed form."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.forecasting import calendar, fit, predict, solver, weekday_trend
from revline.forecasting.config import DASHBOARD, WEEKDAY_TREND

EPOCH = dt.date(1970, 1, 1)
START = dt.date(2020, 1, 1)


def planted(n_days=1461, seed=3, scale=1.0):
    rng = np.random.default_rng(seed)
    i = np.arange(n_days)
    y = (1000 + 0.5 * i + np.maximum(i - 600, 0) + 50 * np.sin(2 * np.pi * i / 7)
         + 200 * np.cos(2 * np.pi * i / 365.25) + rng.normal(0, 10, n_days))
    return i, y * scale


@pytest.fixture(scope="module")
def planted_frame(spark):
    i, y = planted()
    _, y2 = planted(seed=4, scale=3.0)
    rows = [(1, START + dt.timedelta(days=int(k)), float(v)) for k, v in zip(i, y)]
    rows += [(2, START + dt.timedelta(days=int(k)), float(v)) for k, v in zip(i, y2)]
    rows += [(3, START, 5.0), (4, START, None), (4, START + dt.timedelta(days=1), None)]
    return spark.createDataFrame(rows, "account_id bigint, ds date, y double")


def test_recovers_planted_signal():
    i, y = planted()
    days = (START - EPOCH).days + i
    m = solver.fit_series(days, y, True, True, False, 25, True)
    t = (days - days[0]) / (days[-1] - days[0])
    x = solver.design_matrix(t, days.astype(float), np.array(m["changepoints"]),
                             [(7.0, 3), (365.25, 10)])
    w = np.r_[m["m"], m["k"], m["delta"], m["beta_weekly"], m["beta_yearly"]]
    fitted = x @ w * m["y_scale"]
    assert abs(np.sqrt(np.mean((y - fitted) ** 2)) - 10) < 1.5
    n_trend = 2 + len(m["changepoints"])
    trend = x[:, :n_trend] @ w[:n_trend] * m["y_scale"]
    assert abs((trend[-1] - trend[-101]) / 100 - 1.5) < 0.1
    weekly = np.array(m["beta_weekly"]) * m["y_scale"]
    yearly = np.array(m["beta_yearly"]) * m["y_scale"]
    assert abs(math.hypot(weekly[0], weekly[1]) - 50) < 3
    assert abs(math.hypot(yearly[0], yearly[1]) - 200) < 10


def test_fit_satisfies_optimality_conditions():
    i, y = planted(n_days=700, seed=9)
    days = (START - EPOCH).days + i
    t = (days - days[0]) / (days[-1] - days[0])
    cps = solver.changepoint_positions(t, 25)
    x = solver.design_matrix(t, days.astype(float), cps, [(7.0, 3)])
    ys = y / np.max(np.abs(y))
    w, sigma = solver.fit_map(x, ys, len(cps), True)
    s2 = sigma ** 2
    prec = np.full(x.shape[1], 1 / 100.0)
    prec[:2] = 1 / 25.0
    prec[2:2 + len(cps)] = 0
    grad = -(x.T @ (ys - x @ w)) / s2 + prec * w
    lam = 1 / 0.05
    d = w[2:2 + len(cps)]
    gd = grad[2:2 + len(cps)]
    smooth = np.r_[grad[:2], grad[2 + len(cps):]]
    assert np.max(np.abs(smooth)) < 1e-6 * (1 + np.max(np.abs(x.T @ ys)) / s2)
    nz = d != 0
    assert np.allclose(gd[nz], -lam * np.sign(d[nz]), atol=1e-5 * lam)
    assert np.all(np.abs(gd[~nz]) <= lam * (1 + 1e-6))
    rss = float(np.sum((ys - x @ w) ** 2))
    n = len(ys)
    assert math.isclose(s2, (math.sqrt(n * n + 16 * rss) - n) / 8, rel_tol=1e-6)


def test_models_components_and_intervals(spark, planted_frame):
    models = fit.fit_models(planted_frame, DASHBOARD).cache()
    status = {r.account_id: r.status for r in models.collect()}
    assert status == {1: "ok", 2: "ok", 3: "too_short", 4: "too_short"}
    empty = models.where("account_id = 4").first()
    assert empty.n == 0 and empty.delta == [] and empty.k is None
    cal = calendar.future_calendar(planted_frame, 12)
    comps = predict.decompose(models, cal)
    worst = comps.select(F.max(F.abs(F.col("trend") + F.col("weekly") + F.col("yearly")
                                      + F.col("daily") - F.col("yhat")))).first()[0]
    assert worst < 1e-6
    scored = predict.predict(models, cal, 0.80)
    joined = scored.join(planted_frame, ["account_id", "ds"])
    cover = joined.groupBy("account_id").agg(
        F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double"))
        .alias("c")).collect()
    for r in cover:
        assert 0.7 < r.c < 0.9
    # A scaled copy of the signal gets a proportionally scaled fit: series do not interact.
    one_series = fit.fit_models(planted_frame.where("account_id = 1"), DASHBOARD).first()
    together = models.where("account_id = 1").first()
    assert math.isclose(one_series.sigma, together.sigma, rel_tol=1e-9)
    future = scored.where("is_future").groupBy("account_id").count().collect()
    assert {r.account_id: r["count"] for r in future} == {1: 360, 2: 360}
    models.unpersist()


def test_weekday_trend_closed_form_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    days = sorted(rng.choice(400, 150, replace=False))
    rows = [(1, START + dt.timedelta(days=int(d)), float(3 * d + (d % 7) * 10 + rng.normal(0, 5)))
            for d in days]
    df = spark.createDataFrame(rows, "account_id bigint, ds date, y double")
    got = {r.ds: r.yhat for r in weekday_trend.weekday_trend_forecast(df, 1).collect()}
    t = np.array(days, dtype=float) - days[0]
    wd = np.array([(START + dt.timedelta(days=int(d))).weekday() for d in days])
    x = np.column_stack([t] + [(wd == k).astype(float) for k in range(7)])
    y = np.array([r[2] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    for d, tt, w in zip(days, t, wd):
        want = coef[0] * tt + coef[1 + w]
        assert math.isclose(got[START + dt.timedelta(days=int(d))], want, rel_tol=1e-7, abs_tol=1e-6)
    # The general fit in the same configuration gives the same fitted values.
    model = fit.fit_models(df, WEEKDAY_TREND)
    scored = {r.ds: r.yhat for r in predict.decompose(
        model, calendar.future_calendar(df, 1)).collect()}
    for ds, v in got.items():
        assert math.isclose(scored[ds], v, rel_tol=1e-6, abs_tol=1e-4)


def test_normal_quantile_expression(spark):
    from statistics import NormalDist
    ps = [0.001, 0.01, 0.02425, 0.1, 0.5, 0.9, 0.95, 0.975, 0.995, 0.999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(predict.normal_quantile(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert abs(z - NormalDist().inv_cdf(p)) < 1e-8


def test_holdout_accuracy_on_planted_signal(spark, planted_frame):
    from revline.plans.forecast_jobs import holdout_scores
    scored = holdout_scores(spark, planted_frame.where("account_id = 1"), holdout_days=56)
    rows = scored.collect()
    assert len(rows) == 56
    mae = sum(abs(r.y - r.yhat) for r in rows) / len(rows)
    inside = sum(r.yhat_lower <= r.y <= r.yhat_upper for r in rows) / len(rows)
    assert mae < 15          # noise has standard deviation 10, so its mean absolute value is about 8
    assert 0.6 <= inside <= 0.97


def test_seasonal_profiles_match_scored_components(spark, planted_frame):
    models = fit.fit_models(planted_frame.where("account_id = 1"), DASHBOARD).cache()
    profiles = {(r.component, r.ds): r.value for r in predict.seasonal_profiles(models).collect()}
    assert sum(1 for c, _ in profiles if c == "weekly") == 7
    assert sum(1 for c, _ in profiles if c == "yearly") == 365
    days = sorted({ds for _, ds in profiles})
    cal = spark.createDataFrame([(1, d) for d in days], "account_id bigint, ds date")
    scored = {r.ds: r for r in predict.decompose(models, cal).collect()}
    for (component, ds), value in profiles.items():
        assert math.isclose(value, getattr(scored[ds], component), rel_tol=1e-9, abs_tol=1e-9)
    models.unpersist()


def test_rescoring_saved_models_equals_scoring_the_fit(spark, planted_frame):
    import tempfile
    from revline.operators import forecasts
    from revline.plans.forecast_jobs import rescore
    history = planted_frame.where("account_id in (1, 2)")
    fresh = fit.fit_models(history, DASHBOARD).cache()
    path = tempfile.mkdtemp(prefix="models-", dir="/tmp") + "/models"
    fit.save_models(fresh, path)
    saved = fit.load_models(spark, path)
    got = rescore(saved, history, months=2, width=0.9, pct=-15.0)
    cal = calendar.future_calendar(history, 2)
    want = forecasts.what_if(predict.predict(fresh, cal, 0.9), -15.0)
    cols = ["account_id", "ds", "is_future", "yhat", "yhat_what_if", "yhat_lower", "yhat_upper"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())
    fresh.unpersist()

"""Model upkeep refits what changed and nothing else."""

import datetime as dt
import tempfile

import pytest

from revline.forecasting import fit
from revline.plans import model_upkeep
from revline.sources import lasting

LOAD = "account_id long, ds string, y double, source string, loaded_at timestamp_ntz"


def loads(spark, series, hour, start=dt.date(2024, 1, 1)):
    """Made-up loads: each account's daily values from ``start``, all loaded at one hour."""
    at = dt.datetime(2025, 1, 1, hour)
    return spark.createDataFrame([(a, str(start + dt.timedelta(i)), y, "x", at) for a, ys in series.items() for i, y in enumerate(ys)], LOAD)


def statuses(found):
    return {r.account_id: (r.status, r.n_days) for r in found.collect()}


def rows(spark, store):
    return {r.account_id: r for r in lasting.read(spark, f"{store}/models").collect()}


@pytest.fixture(scope="module")
def store(spark):
    path = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    wave = [float(10 + i % 7) for i in range(40)]
    model_upkeep.start_models(spark, path, loads(spark, {1: wave, 2: wave, 3: wave, 4: [5.0], 5: [None, None], 6: [1.0, 2.0], 8: wave}, 1))
    return path


def test_only_changed_series_are_fitted(spark, store, monkeypatch):
    before = rows(spark, store)
    fitted = []
    real = fit.fit_models
    monkeypatch.setattr(fit, "fit_models", lambda series, *a, **k: fitted.append(
        {r[0] for r in series.select("account_id").distinct().collect()}) or real(series, *a, **k))
    new = loads(spark, {1: [10.0, 11.0], 2: [99.0], 4: [5.0, 6.0, 7.0], 6: [1.0, None], 7: [3.0, 4.0, 5.0], 8: [None]}, 2)
    found = model_upkeep.refresh_models(spark, store, new, months=1)
    assert statuses(found) == {1: ("kept", 40), 2: ("refitted", 40), 3: ("kept", 40), 4: ("first", 3), 5: ("too_short", 0),
                               6: ("too_short", 1), 7: ("first", 3), 8: ("refitted", 39)}
    assert fitted == [{2, 4, 7, 8}]
    after = rows(spark, store)
    assert (after[1], after[3]) == (before[1], before[3]) and after[2] != before[2]
    assert set(after) == set(range(1, 9)) and after[6].status == "too_short"
    total = {r.account_id: r.forecast_total for r in found.collect()}
    assert total[6] is None and total[5] is None and 200 < total[1] < 600
    daily = lasting.read(spark, f"{store}/forecast").where("account_id = 8").agg({"ds": "min", "yhat": "count"}).first()
    assert sorted(map(str, daily)) == ["2024-02-10", "30"]
    # The same loads again, older ones, and none at all: nothing is fitted.
    for again in (new, loads(spark, {1: [77.0], 3: [78.0]}, 0), spark.createDataFrame([], LOAD)):
        found = model_upkeep.refresh_models(spark, store, again, months=1)
        assert {s for s, _ in statuses(found).values()} == {"kept", "too_short"}
    assert all(not names for names in fitted[1:]) and rows(spark, store) == after


def test_a_run_that_stopped_is_made_up_for(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    model_upkeep.start_models(spark, path, loads(spark, {1: [1.0, 2.0, 3.0], 2: [1.0, 2.0, 3.0]}, 1))
    with monkeypatch.context() as broken:
        broken.setattr(fit, "fit_models", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            model_upkeep.refresh_models(spark, path, loads(spark, {1: [7.0]}, 2), months=1)
    found = model_upkeep.refresh_models(spark, path, spark.createDataFrame([], LOAD), months=1)
    assert statuses(found) == {1: ("refitted", 3), 2: ("kept", 3)}


def test_models_fitted_elsewhere_are_taken_over(spark):
    path = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    old = loads(spark, {1: [1.0, 2.0, 3.0]}, 1)
    other = fit.short_models(spark.createDataFrame([(1, 3)], "account_id long, n long"))
    model_upkeep.start_models(spark, path, old, other)
    model_upkeep.refresh_models(spark, path, old, months=1)
    assert rows(spark, path)[1].status == "too_short"
    with pytest.raises(ValueError, match="no models"):
        model_upkeep.refresh_models(spark, path + "-none", old)

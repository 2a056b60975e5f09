"""Seasonal terms chosen by the forecast of each account's last days."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.forecasting import fit, predict
from revline.forecasting.config import ModelConfig
from revline.plans import tuning
from revline.sources import lasting

DAY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Made-up series: weekly waves, yearly waves, both, none, all zero, too short to test, one value, last year without values."""
    rng = np.random.default_rng(2)
    rows = []
    for account, days, weekly, yearly in ((1, 1300, 1, 0), (2, 1300, 0, 1), (3, 1300, 1, 1), (4, 1300, 0, 0), (5, 900, 0, 0),
                                          (6, 729, 1, 0), (7, 1, 0, 0), (8, 1000, 1, 0), (9, 730, 1, 0)):
        t = np.arange(days)
        y = 500 + 90 * weekly * np.sin(t * 2 * math.pi / 7) + 90 * yearly * np.sin(t * 2 * math.pi / 365.25) + rng.normal(0, 9, days)
        y = y * (account != 5)
        rows += [(account, DAY + dt.timedelta(i), None if account == 8 and i >= 600 or account == 1 and i % 9 == 0 else float(v))
                 for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "account_id long, ds date, y double").repartition(4).persist()


def test_planted_terms_are_chosen(spark, history):
    target = tempfile.mkdtemp(prefix="tuned-", dir="/tmp")
    scores = tuning.tune(spark, history, target, months=2).collect()
    chosen = {r.account_id: (r.weekly, r.yearly) for r in scores if r.chosen}
    # 730 days are 364 days apart before the test year's start, one too few.
    assert sorted(r.account_id for r in scores) == [a for a in (1, 2, 3, 4, 5) for _ in range(4)]
    # A term without a planted wave may help by luck, by less than the noise.
    assert chosen[1][0] and chosen[2][1] and chosen[3] == (True, True) and chosen[5] == (False, False)
    assert sum(r.chosen for r in scores) == 5
    assert all(r.mae == min(o.mae for o in scores if o.account_id == r.account_id) for r in scores if r.chosen)
    assert {r.n_days for r in scores if r.account_id != 1} == {365}

    forecast = lasting.read(spark, f"{target}/forecast")
    assert {r.account_id: r["count"] for r in forecast.groupBy("account_id").count().collect()} == {a: 60 for a in (1, 2, 3, 4, 5, 6, 8, 9)}
    models = {r.account_id: r for r in lasting.read(spark, f"{target}/models").collect()}
    terms = {a: (bool(r.beta_weekly), bool(r.beta_yearly)) for a, r in models.items()}
    assert all(terms[a] == on for a, on in chosen.items())
    assert terms[6] == (True, False) and models[7].status == "too_short" and models[6].n == 729


def test_errors_equal_those_of_separate_fits(history):
    one = history.where("account_id = 3")
    got = {(r.weekly, r.yearly): r.mae for r in tuning.score_settings(one, 200).collect()}
    until = DAY + dt.timedelta(1299 - 200)
    for (weekly, yearly), mae in got.items():
        on = lambda term: "on" if term else "off"
        model = fit.fit_models(one.where(F.col("ds") <= until), ModelConfig(weekly=on(weekly), yearly=on(yearly)))
        wanted = predict.decompose(model, one.where(F.col("ds") > until)).agg(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
        assert math.isclose(mae, wanted, rel_tol=1e-6)


def test_other_accounts_and_scale_do_not_matter(history):
    choice = lambda rows: {(r.account_id, r.weekly, r.yearly) for r in tuning.score_settings(rows).collect() if r.chosen}
    assert choice(history.where("account_id in (2, 4)").withColumn("y", F.col("y") * 37)) \
        == {c for c in choice(history) if c[0] in (2, 4)}


def test_wrong_settings_and_no_rows(spark, history):
    target = tempfile.mkdtemp(prefix="tuned-", dir="/tmp")
    assert tuning.tune(spark, history.where("account_id > 99"), target).collect() == []
    assert lasting.read(spark, f"{target}/forecast").count() == 0
    for wrong in ({"months": 0}, {"test_days": 0}):
        with pytest.raises(ValueError):
            tuning.tune(spark, history, target, **wrong)

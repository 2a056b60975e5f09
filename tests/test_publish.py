"""Publishing dashboard panels as a whole or not at all."""

import os
import tempfile

import pytest

from revline.plans import publish, reports
from revline.sources import daily


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return daily.clean_daily_series(spark.read.parquet(f"{data_dir}/odd/daily_revenue.parquet")).persist()


def test_panels_hold_what_they_promise(spark, history):
    target = tempfile.mkdtemp(prefix="board-", dir="/tmp")
    found = {r.panel: r for r in publish.publish_panels(spark, history, target, months=2, width=0.95).collect()}
    accounts = history.select("account_id").distinct().count()
    modelled = history.where("y is not null").groupBy("account_id").count().where("count > 1")
    rows = {name: (r.n_accounts, r.n_rows) for name, r in found.items()}
    days, n = history.count(), modelled.count()
    charted = history.join(modelled, "account_id").count() + 60 * n
    assert rows == {"core_kpis": (accounts, accounts), "cumulative_revenue": (accounts, days), "historical_data": (accounts, days),
                    "forecast_chart": (n, charted), "time_series_components": (n, charted), "forecast_table": (n, 60 * n),
                    "forecast_csv": (n, 60 * n), "model_performance": (n, n)}
    assert all(r.path.startswith(f"{target}/") and r.path.endswith(name) for name, r in found.items() if name != "forecast_csv")
    table = spark.read.parquet(found["forecast_table"].path)
    assert table.columns == ["account_id", "Date", "Predicted Revenue", "Lower Bound", "Upper Bound"]


def test_a_failed_run_leaves_the_published_panels(spark, history, monkeypatch):
    target = tempfile.mkdtemp(prefix="board-", dir="/tmp")
    few = history.where("account_id % 3 = 0")
    before = publish.publish_panels(spark, few, target, months=1).collect()
    with monkeypatch.context() as broken:
        broken.setattr(reports, "accuracy_report", lambda *a: few.selectExpr("raise_error('made to fail') as account_id"))
        with pytest.raises(Exception, match="made to fail"):
            publish.publish_panels(spark, few, target, months=3)
    assert publish.published_panels(spark, target).collect() == before
    assert all(spark.read.parquet(r.path).count() == r.n_rows for r in before if r.panel != "forecast_csv")
    later = publish.publish_panels(spark, few, target, months=3).collect()
    assert publish.published_panels(spark, target).collect() == later != before


@pytest.mark.parametrize("wrong", [{"months": 61}, {"width": 0.79}, {"pct": -100.5}, {"weekly": "auto"}, {"yearly": "yes"}])
def test_settings_out_of_range_write_nothing(spark, history, wrong):
    target = tempfile.mkdtemp(prefix="board-", dir="/tmp")
    with pytest.raises(ValueError):
        publish.publish_panels(spark, history, target, **wrong)
    assert os.listdir(target) == []


def test_empty_history_writes_nothing(spark, history):
    target = tempfile.mkdtemp(prefix="board-", dir="/tmp")
    assert publish.publish_panels(spark, history.limit(0), target).collect() == []
    assert os.listdir(target) == [] and publish.published_panels(spark, target).collect() == []

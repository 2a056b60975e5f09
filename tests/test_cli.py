"""The command-line runner writes a job's result where it is told."""

import tempfile

import pytest

from revline.__main__ import available_jobs, main


def test_lists_jobs_over_a_folder():
    jobs = available_jobs()
    assert {"kpi_summary", "fit_models", "scenario_request_batch", "stream_unit_daily_revenue"} <= set(jobs)
    assert "clean_series" not in jobs and "stream_of" not in jobs


def test_runs_a_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/result"
    assert main(["total_revenue", f"{data_dir}/sf0.001", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["account_id", "total_revenue"]
    assert back.count() > 0


def test_settings_reach_the_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert main(["publish_dashboard", f"{data_dir}/sf0.001", f"{out}/list", "--set", f"target={out}/board", "--set", "months=2",
                 "--set", "yearly=off", "--set", "pct=10"]) == 0
    panels = {r.panel: r.path for r in spark.read.parquet(f"{out}/list").collect()}
    assert panels["forecast_csv"].startswith(f"{out}/board/") and panels["forecast_csv"].endswith("/forecast_2_months")
    parts = spark.read.parquet(panels["time_series_components"])
    assert parts.where("yearly != 0").count() == 0 and parts.where("weekly != 0").count() > 0
    shown = spark.read.option("header", True).csv(panels["forecast_csv"])
    both = shown.join(parts.where("is_future"), ["account_id", "ds"])
    assert both.count() == shown.count() > 0
    assert both.where("abs(yhat_what_if - 1.1 * yhat) > 1e-6 * abs(yhat)").count() == 0


def test_unknown_settings_are_refused(capsys):
    with pytest.raises(SystemExit):
        main(["total_revenue", "/nowhere", "/nowhere", "--set", "colour=red"])
    assert "no setting 'colour'" in capsys.readouterr().err

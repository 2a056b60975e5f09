"""Whole jobs agree with the reports they are built from."""

import math

from pyspark.sql import functions as F

from frame_helpers import assert_frames_close
from revline.plans import dashboards, folder_jobs, forecast_jobs

HISTORY_COLUMNS = ["account_id", "total_revenue", "average_revenue", "cagr_pct", "peak_date",
                   "peak_value", "trough_date", "trough_value", "latest_mom_pct", "latest_yoy_pct"]


def test_kpi_dashboard_history_figures_equal_the_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = dashboards.kpi_dashboard_run(spark, folder, months=3)
    report = folder_jobs.kpi_summary(spark, folder)
    assert_frames_close([tuple(r) for r in run.select(*HISTORY_COLUMNS).collect()],
                        [tuple(r) for r in report.select(*HISTORY_COLUMNS).collect()])
    rows = run.collect()
    assert {r.status for r in rows} <= {"ok", "too_short"}
    assert all(r.n_pairs is None or abs(r.bias) <= r.mae <= r.rmse * (1 + 1e-12) for r in rows)


def test_model_versus_plan_uses_the_plan_horizon(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = forecast_jobs.forecast_vs_plan(spark, folder, months=3)
    plan_side = {(r.account_id, r.month): r.plan_total
                 for r in got.where(F.col("plan_total").isNotNull()).collect()}
    runs = folder_jobs.latest_plan_run(spark, folder).select("account_id", "run_id")
    want = (folder_jobs.forecast_monthly_totals(spark, folder).join(runs, "run_id")
            .select("account_id", "month", "total").collect())
    assert len(plan_side) == len(want)
    for r in want:
        assert math.isclose(plan_side[(r.account_id, r.month)], r.total, rel_tol=1e-9, abs_tol=1e-6)
    model_rows = got.where(F.col("model_total").isNotNull()).count()
    assert model_rows > 0

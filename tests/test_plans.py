"""Physical plans keep the properties the design relies on: pruned scans and few shuffles."""

import contextlib
import io
import re

from revline.forecasting import calendar, predict
from revline.operators import kpis, periods, windows
from revline.plans import folder_jobs, forecast_jobs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(kpis.total_revenue(folder_jobs.clean_series(spark, f"{data_dir}/sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "source" not in schema and "loaded_at" in schema
    text = plan_text(folder_jobs.unit_daily_revenue(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "memo" not in schema and "kind" not in schema


def test_per_account_steps_reuse_one_partitioning(spark, data_dir):
    clean = folder_jobs.clean_series(spark, f"{data_dir}/sf0.001")
    report = windows.moving_average(periods.mom_growth(clean).withColumnRenamed("total", "y")
                                    .withColumnRenamed("month", "ds"), n=3)
    text = plan_text(report)
    # One shuffle for the map-side-combined reduction by (account, day) and one
    # for partitioning the clean series by account; the monthly totals, the
    # growth window and the moving average add none.
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 2


def test_transactions_are_limited_before_the_shuffle(spark, data_dir):
    text = plan_text(folder_jobs.current_transactions_frame(spark, f"{data_dir}/sf0.001"))
    ops = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    first_exchange = ops.index("Exchange")
    assert "WindowGroupLimit" in ops[:first_exchange]


def test_predictions_hand_over_only_what_bounds_need(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    days = calendar.future_calendar(folder_jobs.clean_series(spark, folder), 1)
    text = plan_text(predict.predict(forecast_jobs.fit_models(spark, folder), days))
    made = re.search(r"^\(\d+\) MapInArrow.*?^Arguments: (.*?)$", text, flags=re.M | re.S).group(1)
    assert re.findall(r"(\w+)#\d+", made)[-5:] == ["account_id", "ds", "is_future", "spread", "yhat"]

"""Streams over tables stored as folders, exact money beside nulls, and both sides of the comparison."""

import datetime as dt
from decimal import Decimal

import pytest

from frame_helpers import assert_frames_close
from revline.operators import forecasts
from revline.plans import reports, stream_jobs
from revline.sources import sinks
from revline.streaming import transactions, versioned

TXNS = "txn_id long, account_id long, unit_id long, booked_at timestamp_ntz, amount decimal(18,2), ingested_at timestamp_ntz"


@pytest.fixture
def txns(spark):
    """Made-up deliveries of neighbouring ids: a very large amount, a null one, corrections and a missing unit."""
    day = lambda n: dt.datetime(2024, 1, n, 12)
    rows = [(1, 1, 7, day(1), Decimal("99999999999999.99"), day(1)), (2, 1, 7, day(1), None, day(1)),
            (3, 1, None, day(1), Decimal("0.01"), day(1)), (3, 1, None, day(1), Decimal("0.02"), day(2)),
            (4, 1, 8, day(2), Decimal("5.00"), day(2)), (4, 1, 7, day(3), Decimal("6.00"), day(4)),
            (4, 1, 8, day(2), Decimal("5.00"), day(2)), (5, 1, 9, day(2), None, day(2))]
    return spark.createDataFrame(rows, TXNS)


EXPECTED = {(7, dt.date(2024, 1, 1), Decimal("99999999999999.99")), (None, dt.date(2024, 1, 1), Decimal("0.02")),
            (7, dt.date(2024, 1, 3), Decimal("6.00")), (9, dt.date(2024, 1, 2), None)}


def test_stream_over_a_folder_of_part_files(spark, txns, tmp_path):
    txns.repartition(3).write.parquet(f"{tmp_path}/in/revenue_txns.parquet")
    got = stream_jobs.unit_revenue_from_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    assert {tuple(r) for r in got.collect()} == EXPECTED


def test_changes_fold_alike_with_and_without_new_bases(spark, txns, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 2)
    txns.repartition(8, "ingested_at", "txn_id").write.parquet(f"{tmp_path}/in/revenue_txns.parquet")
    source = stream_jobs.stream_of(spark, f"{tmp_path}/in", "revenue_txns", max_files=1)
    transactions.run_revenue_stream(spark, source, f"{tmp_path}/state").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/state/day/base").count() > 0
    assert {tuple(r) for r in transactions.read_revenue_table(spark, f"{tmp_path}/state").collect()} == EXPECTED


def test_clean_stream_reads_its_own_table_only(spark, tmp_path):
    schema = "account_id long, ds string, y double, source string, loaded_at timestamp_ntz"
    load = lambda y, n: spark.createDataFrame([(1, "2024-01-01", y, "ledger", dt.datetime(2024, 1, n))], schema)
    load(1.0, 2).write.parquet(f"{tmp_path}/in/daily_revenue.parquet")
    load(9.0, 9).write.parquet(f"{tmp_path}/in/daily_revenue_updates.parquet")
    got = stream_jobs.clean_series_from_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    assert [tuple(r) for r in got.collect()] == [(1, dt.date(2024, 1, 1), 1.0)]


def test_comparison_has_both_sides_for_every_forecast(spark):
    day = lambda n: dt.date(2024, 1, n)
    history = spark.createDataFrame([(1, day(1), 2.0), (1, day(2), 4.0), (3, day(1), 1.0)],
                                    "account_id long, ds date, y double")
    # Account 1 has only fitted rows, account 2 no history, account 3 no forecast.
    plan = spark.createDataFrame(
        [(10, 1, day(1), 3.0, 1.0, 5.0, dt.datetime(2024, 1, 3)), (20, 2, day(5), 7.0, 1.0, 9.0, dt.datetime(2024, 1, 3))],
        "run_id long, account_id long, ds date, yhat double, yhat_lower double, yhat_upper double, created_at timestamp_ntz")
    got = reports.kpi_comparison(history, forecasts.scenario(plan, history, 0.0, latest_only=True)).select(
        "account_id", "type", "total", "average", "peak_date", "peak_value").collect()
    assert_frames_close([tuple(r) for r in got], [
        (1, "Historical", 6.0, 3.0, day(2), 4.0), (1, "Forecast", 0.0, None, None, None),
        (2, "Historical", 0.0, None, None, None), (2, "Forecast", 7.0, 7.0, day(5), 7.0)])


@pytest.mark.parametrize("days, months", [(10, 1), (87, 3), (90, 3)])
def test_export_folder_names_whole_months(spark, tmp_path, days, months):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(i), 1.0, 0.0, 2.0) for i in range(days)]
    frame = spark.createDataFrame(rows, "account_id long, ds date, yhat_what_if double, yhat_lower double, yhat_upper double")
    path, = sinks.export_forecast_csv(frame, str(tmp_path))
    assert path.endswith(f"/forecast_{months}_months") and sinks.read_forecast_csv(spark, [path]).count() == days

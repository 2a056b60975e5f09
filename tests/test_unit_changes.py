"""Yearly drivers and restated months, by hand and against SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from frame_helpers import assert_frames_close, duck_views
from revline.plans import unit_changes

TXN = "txn_id long, account_id long, unit_id long, booked_at timestamp_ntz, amount decimal(18,2), ingested_at timestamp_ntz"


def txn(number, account, booked, amount, arrived, unit=1):
    at = lambda text: dt.datetime.fromisoformat(text)
    return number, account, unit, at(booked), None if amount is None else Decimal(amount), at(arrived)


def test_drivers_by_hand(spark):
    """Made-up sales of one unit: account 1 grows, 2 shrinks, 3 is lost, the anonymous ones are new; 5 is active without an amount."""
    sales = [(1, "2022-05-01", "10.00"), (1, "2023-05-01", "15.50"), (2, "2022-01-01", "9.00"), (2, "2023-12-31", "2.00"), (3, "2022-07-01", "4.00"),
             (None, "2023-02-01", "1.00"), (None, "2023-03-01", "2.00"), (5, "2022-03-01", "0.00"), (5, "2023-03-01", None)]
    rows = [txn(i, a, day, y, day) for i, (a, day, y) in enumerate(sales)]
    row, = unit_changes.yearly_drivers(spark.createDataFrame(rows, TXN)).collect()
    assert [str(v) for v in row[:-1]] == ["1", "2023", "23.00", "3.00", "-4.00", "5.50", "-7.00", "20.50", "1", "1"]
    assert row.growth_pct == pytest.approx(-2.5 / 23 * 100)


def test_restatements_by_hand(spark):
    """Made-up deliveries around the end of January."""
    rows = [txn(1, 1, "2024-01-05", "10.00", "2024-01-05"),
            txn(2, 1, "2024-01-06", "20.00", "2024-01-06"), txn(2, 1, "2024-01-06", "25.00", "2024-02-01"),  # corrected just after the close
            txn(3, 1, "2024-01-31", "5.00", "2024-02-02"), txn(3, 1, "2024-01-31", "5.00", "2024-02-02"),  # late, delivered twice
            txn(4, 1, "2024-01-07", "7.00", "2024-01-07"), txn(4, 1, "2024-02-07", "7.00", "2024-03-07"),  # moved to February
            txn(5, 1, "2024-01-08", None, "2024-01-08"), txn(6, 1, "2024-01-09", "3.00", "2024-01-09"), txn(6, 1, "2024-01-09", "4.00", "2024-01-10")]
    found = {r.month.month: [str(v) for v in r[2:7]] for r in unit_changes.month_restatements(spark.createDataFrame(rows, TXN)).collect()}
    assert found == {1: ["41.00", "44.00", "1", "5.00", "-2.00"], 2: ["0.00", "7.00", "0", "0.00", "7.00"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(unit_changes.growth_drivers, unit_changes.GROWTH_DRIVERS_SQL),
                                      (unit_changes.closed_month_restatements, unit_changes.CLOSED_MONTH_RESTATEMENTS_SQL)])
def test_matches_sql(spark, data_dir, folder, job, sql):
    found = job(spark, f"{data_dir}/{folder}").collect()
    assert_frames_close([tuple(r) for r in found], duck_views(f"{data_dir}/{folder}").execute(sql).fetchall())
    assert found

"""Properties over generated series: order and partitioning do not matter, laws between metrics hold."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revline.operators import accuracy, kpis, periods
from revline.plans import reports
from revline.sources import daily, transactions

BASE = dt.date(2022, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda v: round(v, 2)))
series_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 800), values),
                       min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


def frame(spark, rows, parts=1):
    data = [(a, BASE + dt.timedelta(days=d), y) for a, d, y in rows]
    return spark.createDataFrame(data, "account_id bigint, ds date, y double").repartition(parts)


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=series_rows)
def test_results_ignore_order_and_partitioning(spark, rows):
    one = reports.history_kpis(frame(spark, rows, 1))
    many = reports.history_kpis(frame(spark, list(reversed(rows)), 5))
    for ra, rb in zip(collect_sorted(one), collect_sorted(many)):
        assert all(close(x, y) if isinstance(x, float) else x == y for x, y in zip(ra, rb))


@SETTINGS
@given(rows=series_rows)
def test_period_totals_add_up(spark, rows):
    df = frame(spark, rows, 3)
    total = {r.account_id: r.total_revenue for r in kpis.total_revenue(df).collect()}
    for unit_totals in (periods.monthly_totals(df), periods.yearly_totals(df),
                        periods.monthly_totals_dense(df)):
        summed = {r.account_id: r.t for r in unit_totals.groupBy("account_id")
                  .agg(F.sum("total").alias("t")).collect()}
        assert summed.keys() == total.keys()
        assert all(close(summed[k], total[k]) for k in total)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 400), st.floats(-1e4, 1e4, allow_nan=False),
                               st.floats(-1e4, 1e4, allow_nan=False)),
                     min_size=1, max_size=50, unique_by=lambda r: r[0]))
def test_bias_mae_rmse_law(spark, rows):
    pairs = spark.createDataFrame([(1, BASE + dt.timedelta(days=d), y, yh) for d, y, yh in rows],
                                  "run_id bigint, ds date, y double, yhat double")
    m = accuracy.accuracy_metrics(pairs).collect()[0]
    assert abs(m.bias) <= m.mae * (1 + 1e-12) + 1e-9
    assert m.mae <= m.rmse * (1 + 1e-12) + 1e-9


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(1, 40), st.integers(0, 5), st.integers(0, 60),
                               st.one_of(st.none(), st.integers(-10**6, 10**6))),
                     min_size=1, max_size=80))
def test_merging_deliveries_in_any_order(spark, data):
    # Deliveries made up for the test: (txn, version, day, amount in cents).
    rows = [(t, 1, dt.datetime(2023, 1, 1) + dt.timedelta(days=day),
             None if a is None else Decimal(a) / 100, "sale", None,
             dt.datetime(2023, 3, 1) + dt.timedelta(hours=v), None) for t, v, day, a in data]
    # Rows equal in (txn_id, ingested_at) are identical copies in real deliveries.
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[6]), r)
    rows = list(seen.values())
    schema = ("txn_id bigint, unit_id bigint, booked_at timestamp_ntz, amount decimal(18,2), "
              "kind string, channel string, ingested_at timestamp_ntz, memo string")
    cols = list(transactions.TXN_COLUMNS)

    def deliveries(part):
        return (spark.createDataFrame(part, schema)
                .withColumn("account_id", F.lit(None).cast("bigint")).select(*cols))

    half = len(rows) // 2
    df, first, second = deliveries(rows), deliveries(rows[:half]), deliveries(rows[half:])
    once = transactions.current_transactions(df)
    late_first = transactions.merge_deliveries(transactions.current_transactions(second), first)
    early_first = transactions.merge_deliveries(transactions.current_transactions(first), second)
    want = collect_sorted(once)
    assert collect_sorted(late_first) == want
    assert collect_sorted(early_first) == want
    assert len(want) == len({r[0] for r in rows})


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 200), st.floats(-1e5, 1e5, allow_nan=False)),
                     min_size=1, max_size=40))
def test_to_series_sums_per_day(spark, rows):
    facts = spark.createDataFrame([(1, dt.datetime(2023, 1, 1) + dt.timedelta(hours=h), v)
                                   for h, v in rows], "k bigint, at timestamp_ntz, v double")
    series = daily.to_series(facts, "at", "v", ("k",))
    got = {r.ds: r.y for r in series.collect()}
    want = {}
    for h, v in rows:
        day = (dt.datetime(2023, 1, 1) + dt.timedelta(hours=h)).date()
        want[day] = want.get(day, 0.0) + v
    assert got.keys() == want.keys()
    assert all(math.isclose(got[d], want[d], rel_tol=1e-9, abs_tol=1e-6) for d in want)
    assert daily.to_series(facts, "at", "v", ("k",), sum_per_day=False).count() == len(rows)

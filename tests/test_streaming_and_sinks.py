"""Streams split into several deliveries and stopped midway; CSV export round trip."""

import os
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from frame_helpers import assert_frames_close
from revline.operators import forecasts
from revline.plans import stream_jobs
from revline.sources import daily, sinks, tables, transactions


def _split_by(df, col, parts, folder, table):
    """Write ``df`` as ``parts`` files in ``col`` order, oldest first."""
    tie = "txn_id" if "txn_id" in df.columns else "account_id"
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(col, tie)))
    for k in range(1, parts + 1):
        part_dir = tempfile.mkdtemp(prefix="part-", dir="/tmp")
        ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("overwrite").parquet(part_dir)
        src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
        os.link(os.path.join(part_dir, src), os.path.join(folder, f"{table}-{k:03d}.parquet"))


def test_transaction_stream_with_restart_equals_batch(spark, data_dir):
    txns = tables.read_table(spark, f"{data_dir}/sf0.001", "revenue_txns")
    first, second = tempfile.mkdtemp(prefix="in-", dir="/tmp"), tempfile.mkdtemp(prefix="in-", dir="/tmp")
    # Deliveries in arrival order: the first run sees half of them, the restart the rest.
    ordered = txns.withColumn("_k", F.row_number().over(Window.orderBy("ingested_at", "txn_id")))
    n = ordered.count()
    early = ordered.where(F.col("_k") <= n // 2).drop("_k")
    late = ordered.where(F.col("_k") > n // 2).drop("_k")
    _split_by(early, "ingested_at", 3, first, "revenue_txns")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream_jobs.unit_revenue_from_stream(spark, first, root, "day")
    # New deliveries land in the same place; the next run resumes from the state.
    _split_by(late, "ingested_at", 3, second, "revenue_txns")
    for name in os.listdir(second):
        os.link(os.path.join(second, name), os.path.join(first, name.replace("-", "-9")))
    got = stream_jobs.unit_revenue_from_stream(spark, first, root, "day")
    want = transactions.unit_daily_revenue(txns)
    assert_frames_close([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    # The same stream kept the monthly table from the same state.
    from revline.streaming import transactions as stream_txns
    monthly = stream_txns.read_revenue_table(spark, root, "unit_id", "month")
    current = transactions.current_transactions(txns, ("unit_id", "booked_at", "amount"))
    want_monthly = transactions.monthly_revenue_by(current, ("unit_id",)).drop("n_txns")
    assert_frames_close([tuple(r) for r in monthly.collect()], [tuple(r) for r in want_monthly.collect()])
    # Running again with nothing new changes nothing.
    again = stream_jobs.unit_revenue_from_stream(spark, first, root, "day")
    assert again.count() == want.count()


def test_clean_series_stream_with_restart_equals_batch(spark, data_dir):
    raw = tables.read_table(spark, f"{data_dir}/odd", "daily_revenue")
    ordered = raw.withColumn("_k", F.row_number().over(Window.orderBy("loaded_at", "account_id", "ds")))
    n = ordered.count()
    early = ordered.where(F.col("_k") <= n // 2).drop("_k")
    late = ordered.where(F.col("_k") > n // 2).drop("_k")
    folder, staging = tempfile.mkdtemp(prefix="in-", dir="/tmp"), tempfile.mkdtemp(prefix="in-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    _split_by(early, "loaded_at", 2, folder, "daily_revenue")
    stream_jobs.clean_series_from_stream(spark, folder, root)
    # Later loads land in the same place; the next run resumes from the state.
    _split_by(late, "loaded_at", 2, staging, "daily_revenue")
    for name in os.listdir(staging):
        os.link(os.path.join(staging, name), os.path.join(folder, name.replace("-", "-9")))
    got = stream_jobs.clean_series_from_stream(spark, folder, root)
    want = daily.clean_daily_series(raw)
    assert_frames_close([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    from revline.streaming import daily_loads
    assert daily_loads.read_quarantine(spark, root).count() == daily.quarantine_bad_dates(raw).count()


def test_csv_export_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    history = daily.clean_daily_series(tables.read_table(spark, folder, "daily_revenue"))
    scen = forecasts.scenario(tables.read_table(spark, folder, "plan_forecasts"), history, 5.0,
                              latest_only=True)
    horizon = scen.where("is_future")
    root = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    paths = sinks.export_forecast_csv(horizon, root)
    assert all(re.search(r"/forecast_\d+_months$", p) for p in paths)
    for p in paths:
        for dirpath, _, files in os.walk(p):
            for f in files:
                if f.endswith(".csv"):
                    text = open(os.path.join(dirpath, f)).read()
                    assert text.splitlines()[0] == "ds,yhat_what_if,yhat_lower,yhat_upper"
                    assert not re.search(r"\d[eE][+-]?\d", text)
    back = sinks.read_forecast_csv(spark, paths)
    want = horizon.select("account_id", "ds", "yhat_what_if", "yhat_lower", "yhat_upper")
    assert_frames_close([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()],
                        rel=1e-9, abs_tol=1e-9)


def test_rerun_of_a_batch_changes_nothing(spark):
    from revline.streaming import transactions as stream_txns
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    day = 19000
    first = spark.createDataFrame([(1, day, 1000, 1, 1), (1, day + 1, 500, 1, 1)], stream_txns.CHANGE_SCHEMA)
    # A correction: the second transaction moves from day+1 to day+2 with a new amount.
    second = spark.createDataFrame([(1, day + 1, -500, -1, -1), (1, day + 2, 700, 1, 1)],
                                   stream_txns.CHANGE_SCHEMA)
    stream_txns._apply_changes(spark, first, 0, root, "unit_id", ("day",))
    stream_txns._apply_changes(spark, second, 1, root, "unit_id", ("day",))
    once = collect_rows(stream_txns.read_revenue_table(spark, root))
    # The same batch executed again after a failure.
    stream_txns._apply_changes(spark, second, 1, root, "unit_id", ("day",))
    assert collect_rows(stream_txns.read_revenue_table(spark, root)) == once
    assert [(r[1].isoformat(), float(r[2])) for r in once] == [("2022-01-08", 10.0), ("2022-01-10", 7.0)]


def collect_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_neighbouring_transactions_share_state_rows(spark):
    """A call of the stateful function costs milliseconds, so thousands of transactions must not need one each or nearly so."""
    from revline.streaming import transactions as stream_txns
    folder, root = tempfile.mkdtemp(prefix="in-", dir="/tmp"), tempfile.mkdtemp(prefix="state-", dir="/tmp")
    # Made-up deliveries: each transaction comes twice, the second time one unit dearer.
    spark.range(8000).selectExpr(
        "id % 4000 AS txn_id", "1L AS unit_id", "timestamp_ntz'2024-01-05 10:00:00' AS booked_at", "CAST(1 + id div 4000 AS decimal(18,2)) AS amount",
        "timestamp_ntz'2024-01-06 00:00:00' + make_dt_interval(0, 0, 0, id) AS ingested_at").write.parquet(f"{folder}/revenue_txns.parquet")
    query = stream_txns.run_revenue_stream(spark, stream_jobs.stream_of(spark, folder, "revenue_txns"), root)
    query.awaitTermination()
    assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.stateOperators) <= 8
    assert [tuple(map(str, r)) for r in stream_txns.read_revenue_table(spark, root).collect()] == [("1", "2024-01-05", "8000.00")]


def test_deliveries_reach_the_state_in_few_rows():
    import numpy as np
    import pyarrow as pa
    from revline.streaming import transactions as stream_txns
    ids = np.random.default_rng(3).permutation(np.repeat(np.arange(-3000, 3000), 2))
    table = pa.table({name: ids * (k + 1) for k, name in enumerate(stream_txns._VERSION)})
    packed = pa.Table.from_batches(stream_txns._pack_blocks(iter(table.to_batches(max_chunksize=500))))
    assert packed.num_rows <= 7 + len(ids) // stream_txns.PIECE
    for block, versions in zip(*(c.to_pylist() for c in packed.columns)):
        assert set(stream_txns._unpacked([versions], stream_txns._VERSION)[:, 0] >> stream_txns.BLOCK_BITS) == {block}
    back = stream_txns._unpacked(packed["versions"].to_pylist(), stream_txns._VERSION)
    assert np.array_equal(back, np.sort(ids)[:, None] * np.arange(1, 7))


def test_export_spreads_series_over_tasks(spark):
    rows = spark.range(40).selectExpr("id AS account_id", "date'2024-01-01' AS ds", "id / 3 AS yhat", "0D AS yhat_lower", "1e9 AS yhat_upper")
    usual = spark.conf.get(sinks.LISTING_TASKS)
    paths = sinks.export_forecast_csv(rows, tempfile.mkdtemp(prefix="export-", dir="/tmp"), "yhat", months=1)
    tasks = {f[:10] for _, _, files in os.walk(paths[0]) for f in files if f.startswith("part-")}
    assert len(tasks) > 1
    assert sinks.read_forecast_csv(spark, paths, "yhat").count() == 40
    assert spark.conf.get(sinks.LISTING_TASKS) == usual

"""Tables that are updated at one path."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revline.sources import daily, lasting, transactions

LOAD = "account_id long, ds string, y double, source string, loaded_at timestamp_ntz"


def runs(path):
    return {part: run for run in os.listdir(f"{path}/data") for part in os.listdir(f"{path}/data/{run}") if part.startswith("part=")}


def load(spark, *rows):
    """Made-up loads: (account, day, value, hour of loading)."""
    return spark.createDataFrame([(a, d, y, "x", dt.datetime(2024, 5, 1, h)) for a, d, y, h in rows], LOAD)


def test_an_update_writes_only_the_parts_it_touches(spark):
    path = tempfile.mkdtemp(prefix="lasting-", dir="/tmp")
    daily.merge_loads(spark, path, load(spark, (1, "2024-01-05", 1.0, 1), (1, "2024-02-05", 2.0, 1), (2, "2024-02-06", 3.0, 5)))
    first = runs(path)
    assert set(first) == {"part=2024-01", "part=2024-02"}
    # A later value replaces the old one, an earlier one doesn't, and other months stay as they are.
    daily.merge_loads(spark, path, load(spark, (1, "2024-02-05", 9.0, 2), (2, "2024-02-06", 8.0, 4), (2, "2024-03-01", 4.0, 4)))
    second = lasting.latest(spark, path)[1]["parts"]
    assert second["2024-01"] == first["part=2024-01"] and second["2024-02"] == second["2024-03"] != second["2024-01"]
    values = {(r.account_id, str(r.ds)): r.y for r in lasting.read(spark, path).collect()}
    assert values == {(1, "2024-01-05"): 1.0, (1, "2024-02-05"): 9.0, (2, "2024-02-06"): 3.0, (2, "2024-03-01"): 4.0}
    assert lasting.read(spark, path, 1).count() == 3


def test_no_changes_and_no_rows(spark):
    path = tempfile.mkdtemp(prefix="lasting-", dir="/tmp")
    assert lasting.read(spark, path) is None
    none = spark.createDataFrame([], LOAD)
    assert daily.merge_loads(spark, path, none) == 1 and lasting.read(spark, path).collect() == []
    assert daily.merge_loads(spark, path, none) == 1


def test_a_failed_update_leaves_the_table(spark):
    path = tempfile.mkdtemp(prefix="lasting-", dir="/tmp")
    lasting.replace(spark, path, spark.range(3), colour="red")
    with pytest.raises(Exception):
        lasting.replace(spark, path, spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    # A list that a crash cut short doesn't count, and its number isn't used again.
    open(f"{path}/versions/000002.json", "w").write('{"parts": {')
    assert lasting.read(spark, path).count() == 3 and lasting.latest(spark, path)[1]["colour"] == "red"
    assert lasting.replace(spark, path, spark.range(4)) == 3
    assert lasting.read(spark, path).count() == 4


def test_deliveries_in_any_order_give_one_table(spark, data_dir):
    txns = spark.read.parquet(f"{data_dir}/odd/revenue_txns.parquet")
    halves = [txns.where(F.col("ingested_at") < "2022-01-01"), txns.where(F.col("ingested_at") >= "2022-01-01")]
    want = sorted(map(str, transactions.current_transactions(txns).collect()))
    for order in (halves, halves[::-1], [txns, halves[0]]):
        path = tempfile.mkdtemp(prefix="lasting-", dir="/tmp")
        for part in order:
            found = transactions.update_transactions(spark, path, part, block=64)
        assert sorted(map(str, found.collect())) == want


def test_a_replaced_table_is_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="lasting-", dir="/tmp")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "64k")
    try:
        lasting.replace(spark, path, spark.range(0, 100_000, 1, 1).select("id", F.rand(1).alias("y")))
    finally:
        for size in sizes:
            spark.conf.unset(size)
    per_file = [r["count"] for r in lasting.read(spark, path).groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 100_000 and len(per_file) > 1 and max(per_file) < 50_000

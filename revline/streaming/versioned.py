"""Tables kept as changes per micro-batch, written from ``foreachBatch`` and safe to re-run.

A micro-batch may be executed again after a failure with the same batch id. It therefore
writes into a partition named by that id, with dynamic partition overwrite: running it
again replaces exactly what it wrote before. A batch writes only its own changes, so its
cost follows its own rows; readers fold the changes of all committed batches into the
table. Every COMPACT_EVERY batches the folded table is written as a new base, from which
later reads start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
COMPACT_EVERY = 50

#: Turns the changes of several batches (with their batch id) into one row per key.
Fold = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id`` under ``path``, replacing a previous attempt."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (all batches when None), or None if none exist."""
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if batch_id is None else df.where(F.col(BATCH) < F.lit(int(batch_id)))


def last_commit(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The latest committed batch id (before ``before`` when given)."""
    commits = read_before(spark, f"{root}/commits", before)
    if commits is None:
        return None
    row = commits.agg(F.max(BATCH)).first()
    return None if row is None else row[0]


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    write_batch(spark.range(1).select(F.lit(True).alias("done")), f"{root}/commits", batch_id)


def add_changes(spark: SparkSession, changes: DataFrame, root: str, batch_id: int, fold: Fold) -> None:
    """Write and commit one batch's changes, and now and then a new base."""
    write_batch(changes, f"{root}/changes", batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch(folded(spark, root, fold, batch_id), f"{root}/base", batch_id)
    commit(spark, root, batch_id)


def folded(spark: SparkSession, root: str, fold: Fold, upto: int | None = None) -> DataFrame | None:
    """The table after batch ``upto`` (the last committed one when None); None before the first."""
    upto = last_commit(spark, root) if upto is None else upto
    if upto is None:
        return None
    batch = F.col(BATCH)
    rows = read_before(spark, f"{root}/changes", upto + 1)
    bases = read_before(spark, f"{root}/base", upto)
    start = None if bases is None else bases.agg(F.max(BATCH)).first()[0]
    if start is not None:
        rows = rows.where(batch > start).unionByName(bases.where(batch == start))
    return fold(rows)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk, checkpointed) unless a provider is configured.

    Keyed state grows with the data; the default provider would hold all of it
    in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)

"""Deal documents into shards of a limited size by extendible hashing.

A directory is indexed by the first bits of a row hash. Starting from one bucket
that holds everything, only buckets over the byte limit are split on their next
bit, so several directory entries can share one small bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.session import scratch_path

MAX_BITS = 60


def _prefix(bits: int):
    """The first ``bits`` bits of the row hash, as a number."""
    return F.shiftrightunsigned(F.col("_hash"), 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Directory (``entry``, ``shard``, ``full``) over rows (``_hash``, ``_bytes``), and its number of bits.

    Bits are added until each bucket fits or holds a single hash value, which no
    further bit can divide (``full`` is then true). Entries grow with the number of
    shards, not with the number of rows.
    """
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(total / limit, 1)))) + 2
    while True:
        counted = sizes.groupBy(_prefix(bits).alias("entry")).agg(
            F.sum("_bytes").alias("bytes"), (F.min("_hash") == F.max("_hash")).alias("one"))
        if bits >= MAX_BITS or not counted.where((F.col("bytes") > limit) & ~F.col("one")).take(1):
            break
        bits = min(bits + 2, MAX_BITS)
    path = scratch_path(sizes.sparkSession, "bucket-sizes")
    counted.write.parquet(path)
    counted = sizes.sparkSession.read.parquet(path)
    # Every entry with each of its ancestors, from the whole table down to itself.
    steps = counted.select("entry", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")) \
        .withColumn("node", F.expr(f"shiftright(entry, {bits} - depth)"))
    fits = steps.groupBy("depth", "node").agg(F.sum("bytes").alias("held")).where(F.col("held") <= limit)
    chosen = steps.join(fits, ["depth", "node"]).groupBy("entry").agg(F.min("depth").alias("depth"))
    depth = F.coalesce(F.col("depth"), F.lit(bits))
    # The letter keeps names apart when folders are read back: as numbers, 010 and 0010 would be one shard.
    code = F.when(depth == 0, "all").otherwise(F.concat(F.lit("b"), F.expr(
        f"lpad(bin(shiftright(entry, {bits} - coalesce(depth, {bits}))), coalesce(depth, {bits}), '0')")))
    return counted.join(chosen, "entry", "left").select("entry", code.alias("shard"), F.isnull("depth").alias("full")), bits


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  limit: int = 8 << 20) -> DataFrame:
    """``docs`` with ``shard`` (name) and ``shard_bytes`` (UTF-8 bytes of the text) added.

    The texts of a shard hold at most ``limit`` bytes. A text over the limit gets a
    shard of its own. Copies of one row share all hash bits; when they overfill a
    bucket they are dealt on in turn. Null and empty texts count no bytes. Columns of
    ``docs`` with these two names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "shard_bytes")
    sized = docs.withColumns({
        "_hash": F.xxhash64(id_col, text_col),
        "_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")})
    path = scratch_path(spark, "row-sizes")
    sized.select("_hash", "_bytes").write.parquet(path)
    directory, bits = build_directory(spark.read.parquet(path).where(F.col("_bytes") <= limit), limit)
    where = scratch_path(spark, "directory")
    directory.write.parquet(where)
    directory = spark.read.parquet(where)
    dealt = sized.withColumn("entry", F.when(F.col("_bytes") <= limit, _prefix(bits))).join(directory, "entry", "left")
    alone = F.concat(F.lit("single-"), F.hex("_hash"), F.lit("-"), F.monotonically_increasing_id())
    dealt = dealt.withColumn("shard", F.coalesce("shard", alone))
    if directory.where("full").take(1):
        # Rows of one task only are put in turn, so no group grows beyond a task's share. Rows over half the
        # limit stand alone; the others close a shard once half of it is filled, so none exceeds the limit.
        turn = Window.partitionBy("_hash", "_task").orderBy("_bytes").rowsBetween(Window.unboundedPreceding, -1)
        copies = dealt.where("full").withColumn("_task", F.spark_partition_id())
        size = F.greatest(F.col("_bytes"), F.lit(1))
        number = F.when(size * 2 > limit, F.count("*").over(turn)).otherwise(
            F.floor(F.coalesce(F.sum(size).over(turn), F.lit(0)) / F.lit(limit / 2)).cast("long"))
        copies = copies.withColumn("shard", F.concat_ws("-", "shard", "_task", number)).drop("_task")
        dealt = dealt.where("full is null or not full").unionByName(copies)
    return dealt.withColumnRenamed("_bytes", "shard_bytes").select(*docs.columns, "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, *, text_col: str = "text", task_bytes: int = 64 << 20, **options) -> DataFrame:
    """Write ``docs`` to one folder ``shard=<name>`` for each shard under ``path``; return what stands there.

    Each task writes whole shards, about ``task_bytes`` of text in all. Null texts are written as they are; an empty
    table gives no folders and no rows. For the other options see :func:`assign_shards`.
    """
    spark = docs.sparkSession
    dealt = assign_shards(docs, text_col=text_col, **options)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // task_bytes))
    dealt.repartition(tasks, "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to its shard; return each document's shard and size as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return write_shards(docs, scratch_path(spark, "shards")).select("doc_id", "shard", "shard_bytes")

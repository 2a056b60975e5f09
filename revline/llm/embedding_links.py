"""Group near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors are scaled to unit length and rounded to 8-bit integers. The rounding error of
each vector is known, so an integer product brackets the true cosine. Only pairs whose
bracket holds the threshold are computed again in double precision; all others are
decided by the integers, and no link is lost or made up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm.components import connected_components, merge_labels
from revline.llm.vectors import matrix, usable
from revline.session import scratch_path, ship_package

TILE = 4096
STRIP = 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit form, its step per vector, and the length of the rounding error."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(1) / 127
    whole = np.rint(unit / step[:, None])
    # Matrix products of small whole numbers are exact in single precision up to this many dimensions.
    kind = np.float32 if unit.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    return unit, whole.astype(kind), step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool):
    """Yield index pairs (i, j) with cosine of at least ``threshold``; with ``same``, only those with i < j."""
    a, qa, step_a, off_a = quantised(left)
    b, qb, step_b, off_b = (a, qa, step_a, off_a) if same else quantised(right)
    for top in range(0, len(a), STRIP):
        rows = slice(top, top + STRIP)
        near = qa[rows] @ qb.T
        near *= step_b.astype(qb.dtype)
        # |true - near| is at most off_a + (1 + off_a) * off_b; the small constant covers float rounding.
        slack = off_a[rows] + (1 + off_a[rows]) * off_b.max() + 1e-5
        # Few places hold: NumPy finds them several times faster in a flat array than by row and column.
        i, j = np.divmod(np.flatnonzero(near >= ((threshold - slack) / step_a[rows])[:, None].astype(near.dtype)), len(b))
        if same:
            i, j = i[j > i + top], j[j > i + top]
        sure = near[i, j] * step_a[i + top] >= threshold + slack[i]
        i += top
        for part in np.array_split(np.flatnonzero(~sure), len(sure) // 200_000 + 1):
            sure[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]]) >= threshold
        yield i[sure], j[sure]


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        block, vectors = table["block"].to_numpy(), matrix(table["v"])
        first, last = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        one = table["i"][0].as_py() == table["j"][0].as_py()
        links, parent = np.zeros(len(node), "int64"), np.arange(len(node))
        if one or block.min() < block.max():
            for i, j in tile_links(vectors[first], vectors[last], threshold, one):
                i, j = first[i], last[j]
                links += np.bincount(i, copies[j], len(node)).astype("int64")
                links += np.bincount(j, copies[i], len(node)).astype("int64")
                parent = merge_labels(parent, i, j)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": node[parent[linked]]})
    return run


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
                    threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """Number of links and component of every vector: the id, ``n_links``, ``component_id``, ``kept``.

    Two vectors link when their cosine is at least ``threshold``. Equal vectors are
    compared once and their links counted for each. Blocks of about ``tile`` vectors meet
    pairwise in tasks of their own, which return counts and a spanning forest, never all
    pairs. Vectors that are null, zero, or hold null or non-finite numbers, and vectors of
    different lengths, link with nothing. Rows that repeat an id count as one vector with
    all their links.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(
        usable(v) & F.exists(v, lambda x: x != 0), v).alias("v"))
    path = scratch_path(spark, "embedding-classes")
    rows.where("v is not null and id is not null").groupBy("v").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")).write.parquet(path)
    classes = spark.read.parquet(path)
    blocks = max(1, math.ceil(classes.count() / tile))
    dealt = classes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("node", "copies", "v", "block", F.size("v").alias("size"),
                F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found_path = scratch_path(spark, "embedding-links")
    dealt.groupBy("size", "i", "j").applyInArrow(_compare(threshold), "node long, links long, root long") \
        .write.parquet(found_path)
    found = spark.read.parquet(found_path)
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(components, "node", "left") \
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    # The join sorts by the hashes and compares vectors only where these are equal.
    hashed = F.xxhash64("v").alias("hash")
    return rows.select("*", hashed).join(named.select("*", hashed), ["hash", "v"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Exact top-k search by inner product with cover trees over queries and data.

Each task holds one block of data and one block of queries and builds a cover tree for
both. The two trees are descended together: a data branch is left out for a group of
queries when even its best possible score, by the covering radii of both, is below the
worst k-th score of the group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.llm.vectors import matrix, usable
from revline.session import ship_package

DATA_BLOCK = 2048
QUERY_BLOCK = 1024
DEPTH = 8


@dataclass
class CoverTree:
    """Levels of nested centres. A centre stays one on all later levels; the last level has every point.

    ``parents[k][i]`` is the centre on level k that covers point i, ``radii[k][i]`` the
    distance from centre i to the farthest point it covers on level k.
    """

    parents: list[np.ndarray]
    radii: list[np.ndarray]


def build_tree(points: np.ndarray, depth: int = DEPTH) -> CoverTree:
    """Halve the covering distance from level to level; points left after ``depth`` levels all become centres."""
    n, norms = len(points), np.einsum("nd,nd->n", points, points)
    away = lambda i: np.sqrt(np.maximum(norms + norms[i] - 2 * (points @ points[i]), 0))
    parent, distance = np.zeros(n, "int64"), away(0)
    parents, radii, reach = [], [], distance.max()
    for _ in range(depth):
        level = np.zeros(n)
        np.maximum.at(level, parent, distance)
        parents.append(parent.copy())
        radii.append(level)
        reach /= 2
        # In many dimensions points keep apart: once most are centres, the last level takes them all.
        if reach <= 0 or len(np.unique(parent)) * 4 > n:
            break
        while distance.max() > reach:
            centre = int(distance.argmax())
            d = away(centre)
            # Only points of the same branch move, so that branches stay nested.
            nearer = (d < distance) & (parents[-1] == parents[-1][centre])
            parent[nearer], distance[nearer] = centre, d[nearer]
            parent[centre], distance[centre] = centre, 0
            if len(np.unique(parent[::8])) * 16 > n:
                break
    parents.append(np.arange(n))
    radii.append(np.zeros(n))
    return CoverTree(parents, radii)


def search(queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and data rows of the ``k`` best for each query, ties to the smaller row; -1 where there are fewer.

    ``own[i]`` is the range of rows that query i leaves out, as (start, end).
    """
    n, nothing = len(data), np.iinfo("int64").min
    best = np.full((len(queries), k), nothing)
    tree, groups = build_tree(data), build_tree(queries)
    lengths = np.linalg.norm(data, axis=1)

    def score(members, rows):
        # One whole number orders by score, then by smaller row.
        keys = np.rint(queries[members] @ data[rows].T).astype("int64") * n + (n - 1 - rows)
        start, end = own[members].T
        keys[(rows >= start[:, None]) & (rows < end[:, None])] = nothing
        both = np.concatenate([best[members], keys], 1)
        best[members] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]

    def descend(members: np.ndarray, level: int, centre: int, radius: float, nodes: np.ndarray, seen: np.ndarray):
        """``nodes``: data centres of ``level`` still open for this group; those in ``seen`` have their scores."""
        fresh = nodes[~seen[nodes]]
        if len(fresh):
            score(members, fresh)
            seen = seen.copy()
            seen[fresh] = True
        if level + 1 >= len(tree.parents):
            return
        worst = best[members, :].min()
        reach = tree.radii[level][nodes]
        top = data[nodes] @ queries[centre] + radius * lengths[nodes] + (np.linalg.norm(queries[centre]) + radius) * reach
        nodes = nodes[(worst == nothing) | (np.ceil(top + 1e-6 * np.abs(top)) >= worst // n)]
        under = np.zeros(n, bool)
        under[nodes] = True
        below = np.unique(tree.parents[level + 1][under[tree.parents[level]]])
        split = min(level + 1, len(groups.parents) - 2)
        if split <= level or len(members) <= 32:
            return descend(members, level + 1, centre, radius, below, seen)
        of = groups.parents[split][members]
        for child in np.unique(of):
            descend(members[of == child], level + 1, child, groups.radii[split][child], below, seen)

    descend(np.arange(len(queries)), 0, 0, groups.radii[0][0], np.unique(tree.parents[0]), np.zeros(n, bool))
    best = -np.sort(-best, axis=1)
    return best // n, np.where(best == nothing, -1, n - 1 - best % n)


def _search_block(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, vectors, asks = table["id"].to_numpy(), matrix(table["v"]), table["query"].to_numpy(zero_copy_only=False)
        held, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(held) or not len(asked):
            return pa.table({"row": pa.array([], "int64"), "query_id": pa.array([], "int64"),
                             "vec_id": pa.array([], "int64"), "score": pa.array([], "int64")})
        own = np.stack([np.searchsorted(ids[held], ids[asked], side) for side in ("left", "right")], 1)
        scores, rows = search(vectors[asked], vectors[held], own, k)
        at, _ = there = np.nonzero(rows >= 0)
        return pa.table({"row": table["row"].to_numpy()[asked][at], "query_id": ids[asked][at],
                         "vec_id": ids[held][rows[there]], "score": scores[there]})
    return run


def top_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                 k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of highest integer inner product for each query: query_id, rank, vec_id, score.

    Components become floor(``scale`` * x). Ties go to the smaller id, and a query's own
    row is left out. Vectors that are null, or hold null or non-finite numbers, and rows
    without an id take no part; vectors meet those of their own length only. Scores must stay
    below 2 to the power 50.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector_col)
    rows = vectors.where(usable(v) & F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("query"))
    n, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    data_blocks, query_blocks = max(1, math.ceil(n / DATA_BLOCK)), max(1, math.ceil(asked / QUERY_BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    data = rows.withColumn("query", F.lit(False)).withColumn("d", block(data_blocks)).withColumn("q", every(query_blocks))
    queries = rows.where("query").withColumn("d", every(data_blocks)).withColumn("q", block(query_blocks))
    found = data.unionByName(queries).withColumn("size", F.size("v")).groupBy("size", "d", "q").applyInArrow(
        _search_block(k), "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0)

"""Connected components of link graphs: inside one block with NumPy, across blocks with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.session import scratch_path


def merge_labels(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]`` for all i; ``parent`` maps each node to its smallest member.

    Every root hooks to the smallest root it is linked with, so a few vectorised
    passes suffice however many links a dense group has.
    """
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) for every node of ``links`` (a, b).

    Alternates two kinds of star operations until every node points at its
    component's smallest node. Joins on a hub can be split by adaptive execution,
    since nothing above them needs the hub's rows together. Each round is written
    under the checkpoint folder, so lost executors cost one round at most.
    """
    spark = links.sparkSession
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before = None
    while True:
        path = scratch_path(spark, "components")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        own = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(own, "a").select(
            F.explode(F.array(F.struct(a, F.col("m").alias("b")), F.struct(b.alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*").where(a != b)

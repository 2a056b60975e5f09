"""Operators on embeddings against direct computations over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.llm import embedding_links, tree_search
from revline.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near copies around the threshold, equal ones, scaled ones and unusable ones."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    made = [c / np.linalg.norm(c) + rng.normal(size=8) * s for c in centres for s in (0, 0, .05, .1, .12, .15, .2)]
    made += [made[0] * 0.5, made[1] * -1, np.zeros(8), np.full(8, np.nan), np.r_[np.inf, np.zeros(7)]]
    found = [(i, [float(x) for x in np.float32(v)], 0, 1) for i, v in enumerate(made)]
    return found + [(900, None, 0, 1), (901, [], 0, 1), (902, [1.0, None], 0, 1), (903, [1.0, 2.0], None, 1)]


def usable(v):
    return v is not None and len(v) == 8 and np.isfinite(np.array(v, float)).all()


@pytest.mark.parametrize("tile", [7, 4096])
def test_groups_match_all_pairs(spark, rows, tile):
    good = {i: np.array(v, float) for i, v, *_ in rows if usable(v) and np.any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.9] for i in unit}
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        group |= {i: min([group[i], *(group[j] for j in near)]) for i, near in links.items()}
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, SCHEMA), tile=tile).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
        (i, len(links.get(i, [])), g, i == g) for i, g in group.items()}


def test_equal_vectors_meet_by_their_hash(spark):
    made = [(4, [1.0, 0.0]), (2, [1.0, -0.0]), (7, [1.0, 0.0]), (7, [0.0, 1.0]), (9, None), (9, None), (None, [0.0, 1.0])]
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        found = embedding_links.link_embeddings(spark.createDataFrame(made, "vec_id long, embedding array<float>"))
        got = sorted(map(tuple, found.collect()), key=str)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    assert got == sorted([(4, 2, 2, False), (2, 2, 2, True), (7, 2, 2, False), (7, 0, 7, True), (9, 0, 9, True), (9, 0, 9, True),
                          (None, 0, 7, None)], key=str)
    # Sorting by whole vectors costs most of such a join.
    assert "SortMergeJoin [hash" in plan


def test_search_matches_full_scan(spark, rows, monkeypatch):
    monkeypatch.setattr(tree_search, "DATA_BLOCK", 20)
    monkeypatch.setattr(tree_search, "QUERY_BLOCK", 9)
    whole = {i: np.floor(np.array(v, float) * 256) for i, v, *_ in rows if usable(v)}
    expected = set()
    for q in (i for i in whole if i % 3 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    frame = spark.createDataFrame(rows, SCHEMA).where("vec_id < 903")
    assert {tuple(r) for r in tree_search.top_products(frame, F.col("vec_id") % 3 == 0).collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_links.link_embeddings(none).collect() == []
    assert tree_search.top_products(none, F.lit(True)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(3, 3), (70, 5), (70, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 5 for i in [*range(5, 60), 70]}

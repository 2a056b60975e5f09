"""Stages of the corpus pipeline over small made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from revline.llm.mixing import mix_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    made = [(1, text), (1, text), (2, text), (3, text + " more"), (4, "something else"), (5, None), (None, text)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in made], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 4: 1, 5: 1, None: 1}


def test_documents_stand_in_the_mixture_as_often_as_drawn(spark):
    made = [(i, f"text {i}", "en" if i % 9 else None, "a" if i % 20 else "b", 1) for i in range(200)]
    docs = spark.createDataFrame(made, SCHEMA)
    drawn = {r.doc_id: r.copies for r in mix_documents(docs).collect() if r.copies}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == drawn and max(drawn.values()) > 1


def test_own_columns_come_through_unchanged(spark, tmp_path):
    """Made-up documents with columns that the stages use for their own results."""
    names = ("score", "topic", "weight", "expected", "copies", "decoded")
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(("sea", "sun", "tree", "road", "house")) + str(rng.randrange(50)) for _ in range(30)), "en", "a", 1,
             *(f"{name} {i}" for name in names)) for i in range(60)]
    spark.createDataFrame(rows + [(90, None, None, None, None, *["own"] * 6)], SCHEMA + "".join(f", {n} string" for n in names)) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in found}) > 40
    for r in found:
        assert [r[n] for n in names] == (["own"] * 6 if r.doc_id == 90 else [f"{n} {r.doc_id}" for n in names])
        assert len(r.piece_ids) > 30 or r.doc_id == 90


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

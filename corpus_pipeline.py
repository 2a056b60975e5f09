"""Prepare a corpus for training: drop poor texts and near copies, mix sources, encode.

Each stage takes the documents that the one before it kept and returns a DataFrame; its
result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm.jaccard_join import link_documents
from revline.llm.mixing import mix_documents
from revline.llm.piece_codec import encode_pieces, read_model
from revline.llm.quality import fit_quality, score_quality
from revline.session import scratch_path


def beside_own(docs: DataFrame, added: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, where columns of ``docs`` with names that the work adds itself come out as they went in.

    They are put aside under other names meanwhile. The added columns are named ``new_...`` afterwards.
    """
    aside = {name: f"own_{name}" for name in added if name in docs.columns}
    done = work(docs.withColumnsRenamed(aside)).withColumnsRenamed({name: f"new_{name}" for name in added})
    return done.withColumnsRenamed({own: name for name, own in aside.items()})


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model scores below one half.

    Null texts are scored as empty ones. Without labels every document scores one half and stays.
    """
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = beside_own(docs, ("score",), lambda d: score_quality(d, model))
    return scored.where("new_score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and of repeated rows the first."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    first = link_documents(docs).where("component_id = doc_id").select("doc_id").distinct() \
        .join(rows.groupBy("doc_id").agg(F.min("_row").alias("_row")), "doc_id").withColumn("_kept", F.lit(True))
    return rows.join(first, ["doc_id", "_row"], "left").where("_kept or doc_id is null").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw a mixture with evened-out sources, languages and topics.

    A document stands in it as often as it was drawn: rare kinds several times, common ones once or not at all.
    """
    times = F.explode(F.array_repeat(F.lit(True), F.col("new_copies").cast("int")))
    mixed = beside_own(docs, ("topic", "weight", "expected", "copies"), mix_documents)
    return mixed.select(*docs.columns, times.alias("_drawn")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its piece ids, ``piece_ids`` (a column of that name is lost); null and empty texts have none."""
    encoded = beside_own(docs.drop("piece_ids"), ("decoded",), lambda d: encode_pieces(d, read_model()))
    return encoded.drop("new_decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("mixture", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

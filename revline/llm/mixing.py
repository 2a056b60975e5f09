"""Mix a corpus to target shares of sources, languages and topics by iterative proportional fitting."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.session import scratch_path

SHARE_POWER = 0.5
#: Fitting gives up when this many passes have not made the largest change of a weight smaller by a fifth.
PATIENCE = 10
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic by form: empty, tabular, promotional (exclamations), brief, long or prose."""
    size = F.greatest(F.length(text), F.lit(1))
    marks = lambda mark: (size - F.length(F.replace(text, F.lit(mark), F.lit("")))) / size
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty") \
        .when(marks("|") > 0.02, "tabular").when(marks("!") > 0.05, "promotional") \
        .when(size < 500, "brief").when(size > 5000, "long").otherwise("prose")


def count_tokens(text: Column) -> Column:
    """Words and single marks in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]")), F.lit(0))


def _check_targets(targets: Mapping[str, Mapping[str, float]]) -> None:
    """Raise ValueError for shares that no corpus can have."""
    for name, shares in targets.items():
        if name not in DIMENSIONS:
            raise ValueError(f"targets are for {', '.join(DIMENSIONS)}, not for {name!r}")
        if not all(share >= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(f"target shares of {name} must not be negative or add up to more than 1")


def fit_weights(cells: DataFrame, power: float = SHARE_POWER, tolerance: float = 0.01,
                targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Weight per cell of (source, lang, topic) with ``tokens``, so that weighted tokens meet every target share.

    ``targets`` gives shares by dimension and value, such as ``{"lang": {"en": 0.6}}``. The values
    it leaves out divide the rest: each by its token share raised to ``power``, where 1 keeps
    the corpus as it is and 0 gives every value the same share. ValueError is raised for shares
    of values without tokens, and for a rest that no value is left to take.
    Each pass scales the weights to one dimension after the other, until a pass changes none by
    more than ``tolerance``. Targets that contradict each other can't be reached, or only by weights without
    bound: further passes then hardly help. ValueError is raised if shares were given; without any, a warning tells how far off the
    evened shares are, as where every source has a language of its own. Cells without tokens keep weight 1, or 0 if a
    share of 0 is asked for.
    """
    targets = targets or {}
    _check_targets(targets)
    fitted = cells.select(*DIMENSIONS, F.col("tokens").cast("double").alias("tokens"), F.lit(0.0).alias("off"))
    total = fitted.agg(F.sum("tokens")).first()[0] or 0.0
    fitted = fitted.withColumns({"mass": F.col("tokens"), "barred": F.lit(False)})
    for name in DIMENSIONS:
        shares = targets.get(name) or {}
        asked = F.try_element_at(F.create_map(*(F.lit(x) for v, share in shares.items() for x in (v, float(share)))),
                                 F.col(name)) if shares else F.lit(None).cast("double")
        held = fitted.groupBy(name).agg(F.sum("tokens").alias("held")).where("held > 0")
        parts = held.where(asked.isNull()).agg(F.sum(F.pow("held", F.lit(power)))).first()[0]
        rest = max(1 - sum(shares.values()), 0.0)
        if shares and total:
            absent = {v for v, share in shares.items() if share} - {r[0] for r in held.where(asked > 0).collect()}
            if absent:
                raise ValueError(f"no tokens for the target shares of {name}: {sorted(absent)}")
            if parts is None and rest > 1e-9:
                raise ValueError(f"target shares of {name} cover all values but add up to less than 1")
        held = F.sum("tokens").over(Window.partitionBy(name))
        fitted = fitted.withColumns({
            f"to_{name}": F.when(held > 0, F.coalesce(
                asked * total, F.pow(held, F.lit(power)) * (rest * total / (parts or 1.0)))).otherwise(F.lit(0.0)),
            "barred": F.col("barred") | F.coalesce(asked == 0, F.lit(False))})
    changes: list[float] = []
    while not changes or changes[-1] > tolerance:
        if len(changes) > PATIENCE and changes[-1] > 0.8 * changes[-1 - PATIENCE]:
            problem = f"target shares contradict each other: after {len(changes)} passes one still changes weights by {changes[-1]:.1%}"
            if any(targets.values()):
                raise ValueError(problem)
            warnings.warn(problem, stacklevel=2)
            break
        fitted = fitted.withColumn("off", F.lit(0.0))
        for name in DIMENSIONS:
            fitted = fitted.withColumn("got", F.sum("mass").over(Window.partitionBy(name)))
            scale = F.when(F.col("got") > 0, F.col(f"to_{name}") / F.col("got")).otherwise(F.lit(1.0))
            # A share whose cells were all emptied by other targets can no longer be met.
            lost = (F.col("got") <= 0) & (F.col(f"to_{name}") > 0)
            fitted = fitted.withColumns({"mass": F.col("mass") * scale, "off": F.greatest(
                "off", F.when(lost, F.lit(1.0)).otherwise(F.abs(scale - 1)))})
        fitted = fitted.checkpoint()
        changes.append(fitted.agg(F.max("off")).first()[0] or 0.0)
    return fitted.select(*DIMENSIONS, "tokens", F.when(F.col("tokens") > 0, F.col("mass") / F.col("tokens"))
                         .when(F.col("barred"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("weight"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", *, power: float = SHARE_POWER, rate: float = 1.0, seed: int = 7,
                  targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``weight``, ``expected`` and ``copies`` added (columns of these names are replaced).

    ``expected`` is the weight times ``rate``: how often the document should occur in
    the mixture. ``copies`` is that number rounded up or down at random with the
    right mean, from a hash of the row, so a rerun draws the same sample and repeated
    rows share their draw. Null sources and languages are values of their own.
    ``targets`` gives shares of tokens by ``source``, ``lang`` and ``topic``, as in ``fit_weights``.
    """
    kept = docs.drop("topic", "weight", "expected", "copies")
    named = kept.withColumns({
        "topic": topic_of(F.col(text_col)),
        "_source": F.coalesce(F.col(source_col).cast("string"), F.lit("\x00")),
        "_lang": F.coalesce(F.col(lang_col).cast("string"), F.lit("\x00"))})
    cells = named.groupBy(F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic") \
        .agg(F.sum(count_tokens(F.col(text_col))).alias("tokens")).checkpoint()
    named_targets = {name: {"\x00" if value is None else value: share for value, share in shares.items()}
                     for name, shares in (targets or {}).items()}
    # Read back from a table, weights have a known size: few are broadcast, so that no text is shuffled to meet them.
    path = scratch_path(docs.sparkSession, "mixture-weights")
    fit_weights(cells, power, targets=named_targets).select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"), "topic", "weight").write.parquet(path)
    weights = docs.sparkSession.read.parquet(path)
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return named.join(weights, ["_source", "_lang", "topic"]) \
        .withColumn("expected", F.col("weight") * rate) \
        .withColumn("copies", F.floor(F.col("expected") + draw).cast("long")) \
        .select(*kept.columns, "topic", "weight", "expected", "copies")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and number of copies in the mixture of every document."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "source", "lang", "topic", "weight", "expected", "copies")

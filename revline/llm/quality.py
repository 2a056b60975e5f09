"""Score text quality with a generalised additive model with pairwise interactions.

Each text property has a lookup table over its bins, and the most useful pairs of
properties have one over both. Boosting learns the tables: it visits them in turns, fits
a shallow tree to what is left unexplained and adds a small part of it. A score is the
logistic function of the sum of one entry from each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm.memory import give_back
from revline.session import ship_package

FEATURES = ("bytes", "capitals", "digits", "spaces", "line_ends", "stops", "bars", "marks", "other_letters",
            "word_length", "distinct_words", "distinct_lines", "marked_words", "capital_words")
#: At most so many labelled rows are drawn, by a hash of their ids, to fit the model.
SAMPLE_ROWS = 20_000
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,|'-"]


def text_features(text: str | None) -> list[float]:
    """The numbers in FEATURES for one whole text: mostly shares, so that length alone decides little."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts, size = np.bincount(data, minlength=256), max(len(data), 1)
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(len(words), 1)
    capitals = counts[65:91].sum()
    return [np.log1p(len(data)), capitals / size, counts[48:58].sum() / size, counts[32] / size, counts[10] / size,
            (counts[44] + counts[46]) / size, counts[124] / size, counts[_MARKS].sum() / size,
            counts[128:].sum() / size, len(data) / n, len(set(words)) / n ** 0.9, len(set(lines)) / len(lines),
            counts[_MARKS].sum() / n, capitals / n]


@dataclass
class AdditiveModel:
    """Bin edges per feature and the learned tables; ``pairs`` use every ``coarse``-th edge."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = self.base + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g, h):
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Best piecewise constant step over ordered bins, split greedily into ``leaves`` ranges."""
    cuts = [0, len(g)]
    cg, ch = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gain = _gain(cg[at] - cg[a], ch[at] - ch[a]) + _gain(cg[b] - cg[at], ch[b] - ch[at]) \
                    - _gain(cg[b] - cg[a], ch[b] - ch[a])
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (cg[b] - cg[a]) / (ch[b] - ch[a] + 1.0)
    return step


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best step over a grid cut once along each axis, and its gain."""
    cg, ch = (np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (g, h))
    low = lambda c: c[1:-1, 1:-1]
    parts = lambda c: (low(c), c[1:-1, -1:] - low(c), c[-1:, 1:-1] - low(c),
                       c[-1, -1] - c[1:-1, -1:] - c[-1:, 1:-1] + low(c))
    sums = list(zip(parts(cg), parts(ch)))
    gain = sum(_gain(a, b) for a, b in sums) - _gain(cg[-1, -1], ch[-1, -1])
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.zeros(g.shape)
    for (a, b), where in zip(sums, (np.s_[:i + 1, :j + 1], np.s_[:i + 1, j + 1:], np.s_[i + 1:, :j + 1], np.s_[i + 1:, j + 1:])):
        step[where] = a[i, j] / (b[i, j] + 1.0)
    return float(gain[i, j]), step


def fit_additive(x: np.ndarray, y: np.ndarray, *, bins: int = 32, rounds: int = 60, pairs: int = 6,
                 rate: float = 0.15) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1); without rows every score is 0.5."""
    model = AdditiveModel([np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1)
                           for c in x.T])
    model.tables = [np.zeros(bins) for _ in model.edges]
    if not len(y):
        return model
    share = np.clip(y.mean(), 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    at, total = model.bins(x), np.full(len(y), model.base)

    def rest():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(at[:, i], w, bins) for w in rest())
            step = rate * _tree(g, h)
            table += step
            total += step[at[:, i]]
    small, side = at // model.coarse, -(-bins // model.coarse)
    grid = lambda i, j: [np.bincount(small[:, i] * side + small[:, j], w, side * side).reshape(side, side) for w in rest()]
    ranked = sorted(combinations(range(len(model.edges)), 2), key=lambda p: -_quarters(*grid(*p))[0])
    model.pairs = {p: np.zeros((side, side)) for p in ranked[:pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _quarters(*grid(i, j))[1]
            table += step
            total += step[small[:, i], small[:, j]]
    return model


def held_out(id_col: str | Column) -> Column:
    """Whether a document is kept from training: a third of the ids, by checksum."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on labelled documents that are not held out.

    ``labels`` has ``id_col`` and ``quality`` (0 or 1; null is no label). With more than ``sample_rows`` of them, ids are
    drawn by their hash, by one limit for labels and documents, so that only texts that may be drawn are reduced to
    features; at most ``sample_rows`` rows reach the fit.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        found = texts.map(text_features, na_action=None)
        give_back()
        return found

    known = labels.where(F.col("quality").isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col("quality").cast("double").alias("y"))
    count = known.count()
    place = F.xxhash64(F.col("id").cast("string"))
    # A twentieth below the bound, as the number of ids under a limit varies.
    drawn = F.lit(True) if count <= sample_rows else F.pmod(place, F.lit(1 << 30)) < int(0.95 * sample_rows / count * (1 << 30))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(~held_out("id") & drawn) \
        .select("id", features("text").alias("x")).join(known.where(drawn), "id") \
        .orderBy(place, "id").limit(sample_rows).select("x", "y").toPandas()
    x = np.array(rows.x.tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows.y.to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) added or replaced; null texts count as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))
        give_back()
        return pd.Series(model.score(x))

    return docs.withColumn("score", score(text_col))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

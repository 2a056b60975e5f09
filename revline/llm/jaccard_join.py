"""Group documents by the Jaccard similarity of their word n-grams, skipping what set relations decide.

Two similar sets share one of their first n-grams in any common order. The order here puts
n-grams that many documents hold last, so the index lists under the first ones stay
short. Two relations between sets then save most comparisons:

* Lists are cut into bands of set size, and positions bound the overlap that is still
  possible, so whole stretches of a list are skipped.
* A list is first compared with one document of each band. Documents that prove similar
  to it belong to its group already, so only pairs that no such answer joins are
  compared afterwards. The result is exact: each pair that could link is either
  compared or in one group before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.llm.components import connected_components
from revline.llm.memory import tidied
from revline.llm.rolling import RollingHash, mix
from revline.session import scratch_path, ship_package

#: Counters of the frequency table: a fixed size, whatever the size of the corpus.
SLOT_BITS = 20
CHUNK = 1 << 14
#: Bits of a stop that tell n-grams of one rank apart. Stops travel with every n-gram, so they are kept short.
STOP_BITS = 17
DESCRIPTION = "id long, n long, f1 long, f2 long, odd binary, chunk int, counts binary"


class Shingler:
    """Hashes of the distinct word n-grams of whole texts, 64 bits each."""

    def __init__(self, words: int = 5):
        self.words, self.hash = words, RollingHash()

    def __call__(self, text: str | None) -> np.ndarray:
        # Bytes: only A-Z change case and only ASCII white space separates words.
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, "uint64")
        data = np.frombuffer(b" ".join(words), np.uint8)
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        size = min(self.words, len(words))
        return np.unique(self.hash(data, starts[:len(words) - size + 1], ends[size - 1:]))


def _texts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view("int64")


def parities(s: np.ndarray) -> bytes:
    """One bit for each class of n-grams: whether the set holds an odd number of them. Larger sets have more classes."""
    bits = max(6, len(s).bit_length())
    odd = np.bincount((s >> np.uint64(64 - bits)).astype("int64"), minlength=1 << bits) & 1
    return np.packbits(odd.astype("uint8")).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Number of n-grams, at least, that only one of two sets holds: common ones cancel out in the parities."""
    a, b = (np.unpackbits(np.frombuffer(x, "uint8")) for x in (a, b))
    size = min(len(a), len(b))
    # Neighbouring classes of the larger set are joined, until both sets have equally many.
    a, b = (np.bitwise_xor.reduce(x.reshape(size, -1), axis=1) for x in (a, b))
    return int(np.count_nonzero(a != b))


def _describe(words: int):
    """Per document the size, fingerprint and parities of its set; per task the counters of all its n-grams."""
    names = ["id", "n", "f1", "f2", "odd", "chunk", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, counts = Shingler(words), np.zeros(1 << SLOT_BITS, "uint32")
        for whole in tidied(batches):
            for batch in _texts(whole):
                sets = [shingle(t) for t in batch.column(1).to_pylist()]
                at = np.concatenate(sets) >> np.uint64(64 - SLOT_BITS)
                np.add.at(counts, at.astype("int64"), np.uint32(1))
                n = len(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], "int64"),
                    pa.array([int(_signed(s.sum(keepdims=True, dtype="uint64"))[0]) for s in sets], "int64"),
                    pa.array([int(_signed(np.bitwise_xor.reduce(mix(s), keepdims=True))[0]) if len(s) else 0
                              for s in sets], "int64"),
                    pa.array([parities(s) for s in sets], "binary"), pa.nulls(n, "int32"), pa.nulls(n, "binary")], names)
        chunks = [k for k in range(len(counts) // CHUNK) if counts[k * CHUNK:(k + 1) * CHUNK].any()]
        if chunks:
            n = len(chunks)
            yield pa.RecordBatch.from_arrays([
                *[pa.nulls(n, "int64")] * 4, pa.nulls(n, "binary"), pa.array(chunks, "int32"),
                pa.array([counts[k * CHUNK:(k + 1) * CHUNK].tobytes() for k in chunks], "binary")], names)
    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(CHUNK, "uint64")
    for counts in table["counts"].to_pylist():
        total += np.frombuffer(counts, "uint32")
    return pa.table({"chunk": table["chunk"][:1], "counts": pa.array([total.tobytes()], "binary")})


def frequency_classes(described: DataFrame) -> np.ndarray:
    """For each counter how far it stands above the usual one, in quarter doublings: one byte each.

    Sums over all documents. The driver gets this one table of fixed size.
    """
    chunks = described.where("chunk is not null").select("chunk", "counts").groupBy("chunk") \
        .applyInArrow(_add_counts, "chunk int, counts binary").collect()
    total = np.zeros(1 << SLOT_BITS)
    for row in chunks:
        total[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, "uint64")
    usual = np.median(total) + 4 * np.sqrt(np.median(total)) + 4
    return np.minimum(np.log2(np.maximum(total / usual, 1)) * 4, 127).astype("uint8")


def _prefixes(words: int, percent: int, classes):
    """The first n-grams of each set in the common order, enough that similar sets share one, and about where they stop."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, rank = Shingler(words), classes.value
        for whole in tidied(batches):
            for batch in _texts(whole):
                sets = [shingle(t) for t in batch.column(1).to_pylist()]
                first, stops = [], []
                for s in sets:
                    ranks = rank[(s >> np.uint64(64 - SLOT_BITS)).astype("int64")]
                    order = np.argsort(ranks, kind="stable")[:len(s) - -(-percent * len(s) // 100) + 1]
                    first.append(_signed(s[order] if len(s) else s))
                    stops.append(int(ranks[order[-1]]) << STOP_BITS | int(s[order[-1]]) >> 64 - STOP_BITS if len(s) else 0)
                ends = np.cumsum([0, *map(len, first)], dtype="int32")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([int(_signed(s.sum(keepdims=True, dtype="uint64"))[0]) for s in sets], "int64"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first))),
                    pa.array(stops, "int64")], ["id", "f1", "grams", "stop"])
    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, those whose gram others share, with the first node of their band; equal rows count once.

    Keeps two rows and one node between batches, so a list of any length streams through.
    """
    held, head, last = None, None, None
    for batch in tidied(batches):
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)
        if len(rows):
            new = np.r_[last is None or (rows[0] != last).any(), (rows[1:] != rows[:-1]).any(1)]
            last, rows = rows[-1], rows[new]
        if held is not None:
            rows = np.concatenate([held, rows])
        if not len(rows):
            continue
        gram = np.r_[True, rows[1:, 0] != rows[:-1, 0]]
        band = gram | np.r_[True, rows[1:, 1] != rows[:-1, 1]]
        start = np.maximum.accumulate(np.where(band, np.arange(len(rows)), 0))
        first = rows[start, 2]
        if head is not None and rows[0, 0] == head[0]:
            gram[0] = False
            if rows[0, 1] == head[1]:
                first[start == 0] = head[2]
        many = ~gram | np.r_[~gram[1:], False]
        held = None if many[-1] else rows[-1:]
        head = (*rows[-1, :2], first[-1]) if many[-1] else None
        out = rows[many]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*out.T, first[many])],
                                         ["gram", "band", "node", "n", "at", "stop", "first"])


def _differ_little(percent: int):
    """Keep the pairs (a, b) whose sets may be similar enough by their parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tidied(batches):
            a, b, n_a, n_b, odd_a, odd_b = batch.columns
            both = n_a.to_numpy() + n_b.to_numpy()
            apart = np.array([least_difference(x.as_py(), y.as_py()) for x, y in zip(odd_a, odd_b)], "int64")
            keep = pa.array((both - apart) * (100 + percent) >= 2 * both * percent)
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])
    return run


def _verify(words: int, percent: int):
    """Keep the pairs (a, b) whose sets are similar enough; neighbouring rows share ``a``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, last, left = Shingler(words), None, None
        for whole in tidied(batches):
            for batch in _texts(whole):
                a, b, text_a, text_b = batch.columns
                good = []
                for i, node in enumerate(a.to_pylist()):
                    if node != last:
                        last, left = node, shingle(text_a[i].as_py())
                    right = shingle(text_b[i].as_py())
                    both = len(left) + len(right) - len(np.union1d(left, right))
                    good.append(100 * both >= percent * (len(left) + len(right) - both))
                keep = pa.array(good, "bool")
                yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])
    return run


def _reach(one: str, other: str) -> Column:
    """Bound of the overlap of two sets, whose columns end in ``one`` and ``other``."""
    a, b = F.col(f"stop{one}"), F.col(f"stop{other}")
    return F.when(a < b, F.col(f"reach{one}")).when(a > b, F.col(f"reach{other}")) \
        .otherwise(F.greatest(f"reach{one}", f"reach{other}"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   words: int = 5, percent: int = 80) -> DataFrame:
    """Set size and component of every document: the id, ``n_shingles``, ``component_id``.

    Words are separated by ASCII white space and compared without regard to A-Z case. A set holds the
    distinct runs of ``words`` words, or the whole text when it has fewer. Two documents
    link when their sets' intersection is at least ``percent`` of the union; a component is
    named by its smallest id. Null and empty texts link with nothing. Equal sets are
    compared once. Rows that repeat an id count as one document with all their links; rows
    without an id stay alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "shingle-sets")
    texts.mapInArrow(_describe(words), DESCRIPTION).write.parquet(path)
    described = spark.read.parquet(path)
    sets = described.where("chunk is null").drop("chunk", "counts")
    classes = sets.where("n > 0 and id is not null").groupBy("n", "f1", "f2").agg(F.min("id").alias("node"))

    rank = spark.sparkContext.broadcast(frequency_classes(described))
    grams = texts.where("id is not null").mapInArrow(_prefixes(words, percent, rank), "id long, f1 long, grams array<long>, stop long")
    # A little wider than the largest ratio of similar sets' sizes, so that these lie in neighbouring bands at most.
    band = F.floor(F.log("n") / F.log(F.lit(100.01 / percent))).cast("long")
    entries = grams.join(classes.select(F.col("node").alias("id"), "f1", "n"), ["id", "f1"]) \
        .select(F.col("id").alias("node"), "n", "stop", F.posexplode("grams").alias("at", "gram")) \
        .select("gram", "node", "n", F.col("at").cast("long").alias("at"), "stop")
    lists_path = scratch_path(spark, "gram-lists")
    entries.repartition("gram").select("gram", band.alias("band"), "node", "n", "at", "stop") \
        .sortWithinPartitions("gram", "band", "node", "n", "at", "stop") \
        .mapInArrow(_lists, "gram long, band long, node long, n long, at long, stop long, first long").write.parquet(lists_path)
    lists = spark.read.parquet(lists_path)

    def written(frame: DataFrame, name: str) -> DataFrame:
        # A table of known size lets the planner choose the join that suits it.
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # Of two sets, the one whose start stops first in the common order shares only n-grams of the lists from its
    # start with the other. So its n-grams that no list holds bound the overlap; _reach() applies that.
    started = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    bounds = written(
        lists.groupBy("node", "n", "stop").agg(F.count("*").alias("shared"))
        .select("node", "n", "stop", (F.col("n") - started + F.col("shared")).alias("reach")), "set-bounds")

    def of_pairs(table: DataFrame, pairs: DataFrame) -> DataFrame:
        wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted-ids")
        return table.join(wanted, "id", "left_semi")

    def beside(pairs: DataFrame, table: DataFrame) -> DataFrame:
        """The pairs with the table's columns for both documents. What both tables have (the id, the set's size) must be equal."""
        # Joins on a document of many pairs can be split: nothing above needs its rows together.
        for side in ("b", "a"):
            own = table.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns])
            pairs = pairs.join(own, [c for c in own.columns if c in pairs.columns])
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar. Parities are fetched for those only that the bounds leave possible, and texts
        for those only that the parities leave possible too."""
        near = written(beside(pairs, bounds.withColumnRenamed("node", "id")).where(
            _reach("_a", "_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
            .select("a", "b", "n_a", "n_b"), "near-pairs")
        odd = written(of_pairs(sets.select("id", "n", "odd"), near).distinct(), "wanted-parities")
        possible = written(beside(near, odd).select("a", "b", "n_a", "n_b", "odd_a", "odd_b")
                           .mapInArrow(_differ_little(percent), "a long, b long"), "possible-pairs")
        known = written(of_pairs(texts, possible), "wanted-texts")
        return written(beside(possible, known).select("a", "b", "text_a", "text_b")
                       .mapInArrow(_verify(words, percent), "a long, b long"), "similar-pairs")

    tried = lists.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    groups = connected_components(verified(tried))
    return _finish(sets, classes, lists, bounds, groups, verified, percent, id_col)


def _finish(sets, classes, lists, bounds, groups, verified, percent, id_col):
    """Compare what the first answers left open, and name every document's component."""
    spark = sets.sparkSession
    path = scratch_path(spark, "open-lists")
    grouped = lists.drop("first").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    grouped.write.parquet(path)
    grouped = spark.read.parquet(path)
    several = grouped.groupBy("gram").agg((F.min("component") < F.max("component")).alias("open")).where("open")
    # The window's order serves the join after it as well.
    left = grouped.join(several.select("gram"), "gram", "left_semi") \
        .withColumn("before", F.lag("gram").over(Window.partitionBy("node", "n", "stop").orderBy("at", "gram"))) \
        .join(bounds, ["node", "n", "stop"])
    near = left.select("gram", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"), *[
        F.col(c).alias(f"{c}_b") for c in ("node", "n", "at", "stop", "reach", "component", "band", "before")])
    n, m = F.col("n"), F.col("n_b")
    # Both sets' n-grams from this one on, and those that others have, must be enough for the overlap asked for.
    ahead = F.least(n - F.col("at"), m - F.col("at_b"), _reach("", "_b"))
    pairs = left.join(near, ["gram", "band"]).where(
        (F.col("component") != F.col("component_b")) & ((F.col("band_b") > F.col("band")) | (F.col("node") < F.col("node_b")))
        # Sets that share the n-gram before this one too have met in its list.
        & F.coalesce(F.col("before") != F.col("before_b"), F.lit(True))
        & (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (ahead * (100 + percent) >= (n + m) * percent)) \
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    # Each group found so far is one star, which keeps its links few and shallow.
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    everything = connected_components(stars.unionByName(verified(pairs)))
    named = classes.join(everything, "node", "left").select(
        "n", "f1", "f2", F.coalesce("component", "node").alias("component_id"))
    return sets.join(named, ["n", "f1", "f2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))

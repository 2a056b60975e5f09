"""Find phrases whose words stand together far more often than chance would have it.

A phrase is never more frequent than the words and pairs of words in it. So words are counted first, then pairs
of frequent words, and texts are cut wherever a pair is rare. What remains gives one suffix of up to ``most_words``
words for each place where a phrase can begin. Equal suffixes of one block of text are counted together and then
routed by their leading words: each task gets one range of the sorted suffixes. There a multikey quicksort
parts them three ways, word by word; the part that equals the pivot holds all places of one phrase, so its size
is the phrase's count, and parts below the least count are given up at once.

Ranges hold about equally many suffixes whatever their words, so a very frequent word spreads over several.
Phrases at a range's borders may go on in the next one; their shares are added up in the end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.llm.rolling import mix
from revline.session import scratch_path, ship_package

BREAK = b"."  # stands for every mark that ends a piece of text
TO_BREAK = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
JOINT = "\t"  # stands between the words of a phrase; words never hold it
FILTER_BITS = 1 << 26


def text_blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[tuple[str, bytes]]:
    """(group, texts) in blocks of about ``block`` bytes, ASCII letters made small and piece ends unified.

    Texts of one group are joined by piece ends, and very long ones cut there, so no phrase is lost.
    """
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.lower().translate(TO_BREAK)
            start = 0
            while len(text) - start > block and (end := text.rfind(BREAK, start, start + block)) > start:
                yield group, text[start:end]
                start = end
            held.setdefault(group, []).append(text[start:])
            size += len(text) - start
            if size >= block:
                yield from ((g, BREAK.join(t)) for g, t in held.items())
                held, size = {}, 0
    yield from ((g, BREAK.join(t)) for g, t in held.items())


def numbered_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The text's different words, and every word's number among them; -1 where a piece ends."""
    coded = pa.array(text.replace(BREAK, b" . ").split(), pa.binary()).dictionary_encode()
    numbers = coded.indices.to_numpy()
    end = pc.index(coded.dictionary, pa.scalar(BREAK, pa.binary())).as_py()
    return coded.dictionary, np.where(numbers == end, -1, numbers)


def words_of(group: str, text: bytes) -> pa.RecordBatch:
    """Different words with their counts in this text."""
    words, numbers = numbered_words(text)
    counts = np.bincount(numbers[numbers >= 0], minlength=len(words))
    some = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array([group] * len(some), pa.string()), words.take(pa.array(some)), pa.array(counts[some])],
                                      ["grp", "phrase", "f"])


def bitmap(bits: DataFrame) -> bytes:
    """A bitmap of fixed size (8 MB) in which every number of the column ``bit``, taken modulo its length, is set."""
    bit = F.expr(f"pmod(bit, {FILTER_BITS})")
    parts = bits.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.expr("bit % 32768")).alias("bits")).collect()
    whole = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        whole[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def _is_set(known: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bits = bits.astype("int64") % FILTER_BITS
    return known[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def frequent_pairs(group: str, text: bytes, words: np.ndarray, pairs: np.ndarray | None = None) -> tuple:
    """(different words, word numbers, places, codes): places where two frequent words follow each other.

    ``words`` and ``pairs`` are bitmaps of the frequent ones. Others can share a bit; they only cost time.
    """
    names, numbers = numbered_words(text)
    start = zlib.crc32(f"{group}{JOINT}".encode())
    marks = np.array([zlib.crc32(w, start) for w in names.to_pylist()] + [0], "uint64")
    frequent = _is_set(words, marks)
    frequent[-1] = False
    places = np.flatnonzero(frequent[numbers[:-1]] & frequent[numbers[1:]])
    codes = mix(marks[numbers[places]] << np.uint64(32) | marks[numbers[places + 1]]) >> np.uint64(32)
    if pairs is not None:
        kept = _is_set(pairs, codes)
        places, codes = places[kept], codes[kept]
    return names, numbers, places, codes


def pairs_of(group: str, text: bytes, words: np.ndarray) -> pa.RecordBatch:
    """Codes of the pairs of frequent words with their counts in this text."""
    codes, counts = np.unique(frequent_pairs(group, text, words)[3], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(codes.astype("uint32").view("int32")), pa.array(counts.astype("int32"))], ["bit", "f"])


def suffixes_of(group: str, text: bytes, words: np.ndarray, pairs: np.ndarray, most_words: int) -> pa.RecordBatch:
    """Different suffixes made of frequent pairs with their counts in this text.

    They are sorted: neighbours begin with the same words, so they take less room where they are stored and moved.
    """
    names, numbers, places, _ = frequent_pairs(group, text, words, pairs)
    follows = np.zeros(len(numbers) + most_words, bool)
    follows[places] = True
    numbers = np.concatenate([numbers, np.full(most_words, -1)])
    columns, open_ = [numbers[places]], np.ones(len(places), bool)
    for k in range(1, most_words):
        open_ = open_ & follows[places + k - 1]
        columns.append(np.where(open_, numbers[places + k], -1))
    keys = [f"w{k}" for k in range(most_words)]
    found = pa.table([pa.array(c.astype("int32")) for c in columns], keys).group_by(keys, use_threads=False) \
        .aggregate([([], "count_all")]).combine_chunks()
    parts = [names.take(pc.if_else(pc.less(found[key], 0), None, found[key]).combine_chunks()) for key in keys]
    joined = pc.binary_join_element_wise(*parts, JOINT.encode(), null_handling="skip")
    order = pc.sort_indices(joined)
    return pa.RecordBatch.from_arrays([pa.array([group] * len(joined), pa.string()), joined.take(order),
                                       found["count_all"].combine_chunks().take(order)], ["grp", "suffix", "f"])


def count_phrases(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """(phrase, count) of every phrase of two and more words that begins at least ``least`` weighted rows.

    ``words`` has a row of word numbers for each suffix, filled up with -1. Multikey quicksort: rows are parted
    into those below, equal to and above a pivot word; the equal ones go on with their next word.
    """
    todo = [(np.arange(len(words)), 0)]
    while todo:
        rows, depth = todo.pop()
        while len(rows) and weights[rows].sum() >= least:
            here = words[rows, depth]
            pivot = here[len(here) // 2]
            below, above, equal = rows[here < pivot], rows[here > pivot], rows[here == pivot]
            if pivot >= 0 and (count := int(weights[equal].sum())) >= least:
                if depth:
                    yield tuple(words[equal[0], :depth + 1].tolist()), count
                if depth + 1 < words.shape[1]:
                    todo.append((equal, depth + 1))
            if len(below) > len(above):
                below, above = above, below
            todo.append((below, depth))
            rows = above


def _borders(suffix: bytes) -> set[bytes]:
    """All phrases that rows before the first or after the last one of a range may also begin with."""
    return {suffix[:m.start()] for m in re.finditer(rb"[\x00-\x09]|\Z", suffix)}


def _merged(rows: list[pa.RecordBatch]) -> pa.Table:
    found = pa.Table.from_batches(rows).group_by(["grp", "suffix"], use_threads=False).aggregate([("f", "sum")])
    return found.rename_columns(["grp", "suffix", "f"])


def range_phrases(suffixes: pa.Table, least: int) -> Iterator[tuple[str, bytes, int]]:
    """(group, phrase, count) of one range's frequent phrases, and of all that may go on in the ranges beside it."""
    for group in pc.unique(suffixes["grp"]).to_pylist():
        rows = suffixes.filter(pc.equal(suffixes["grp"], group))
        parts = pc.split_pattern(rows["suffix"].combine_chunks(), JOINT.encode())
        coded = parts.flatten().dictionary_encode()
        lengths = np.diff(parts.offsets.to_numpy())
        table = np.full((len(lengths), int(lengths.max())), -1, "int32")
        table[np.arange(table.shape[1]) < lengths[:, None]] = coded.indices.to_numpy()
        weights, words = rows["f"].to_numpy(), coded.dictionary.to_pylist()
        ends = pc.min_max(rows["suffix"]).as_py()
        border = {b for b in _borders(ends["min"]) | _borders(ends["max"]) if b.count(b"\t")}
        for phrase, count in count_phrases(table, weights, least):
            if (joined := b"\t".join(words[w] for w in phrase)) not in border:
                yield group, joined, count
        number = {w: i for i, w in enumerate(words)} if border else {}
        for phrase in border:
            wanted = [number.get(w, -2) for w in phrase.split(b"\t")]
            if len(wanted) <= table.shape[1] and (count := int(weights[(table[:, :len(wanted)] == wanted).all(axis=1)].sum())):
                yield group, phrase, count


def phrase_counts(texts: DataFrame, *, most_words: int = 5, least: int = 100, range_bytes: int = 32 << 20,
                  block_bytes: int = 8 << 20) -> tuple[DataFrame, DataFrame]:
    """``grp, phrase, f`` of every word and phrase standing ``least`` times or more, and ``grp, n`` with all words' number.

    ``texts`` has the columns ``grp`` and ``text`` without nulls. Words are joined by tabs.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("grp", F.col("text").cast("binary").alias("text"))
    store = scratch_path(spark, "phrases")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (words_of(*block) for block in text_blocks(batches, block_bytes))

    as_text = F.col("phrase").cast("string").alias("phrase")
    (texts.mapInArrow(count_words, "grp string, phrase binary, f long").groupBy("grp", as_text).agg(F.sum("f").alias("f"))
     .groupBy("grp", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase")).agg(F.sum("f").alias("f"))
     .write.parquet(f"{store}/words"))
    words = spark.read.parquet(f"{store}/words")
    totals = words.groupBy("grp").agg(F.sum("f").alias("n"))
    words = words.where("phrase is not null")
    word_bits = spark.sparkContext.broadcast(bitmap(
        words.select(F.crc32(F.concat_ws(JOINT, "grp", "phrase").cast("binary")).alias("bit"))))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(word_bits.value, np.uint8)
        return (pairs_of(*block, known) for block in text_blocks(batches, block_bytes))

    pairs = texts.mapInArrow(count_pairs, "bit int, f int").groupBy("bit").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    pair_bits = spark.sparkContext.broadcast(bitmap(pairs))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(bits.value, np.uint8) for bits in (word_bits, pair_bits)]
        return (suffixes_of(*block, *known, most_words) for block in text_blocks(batches, block_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > 1_000_000:
                # Different blocks of text bring the same suffixes; adding them up keeps a range small.
                held = _merged(held).to_batches()
                size = 0
        if held and (rows := list(range_phrases(_merged(held), least))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["grp", "phrase", "f"])

    texts.mapInArrow(suffixes, "grp string, suffix binary, f long").write.parquet(f"{store}/suffixes")
    found = spark.read.parquet(f"{store}/suffixes")
    size = found.agg(F.sum(F.octet_length("suffix") + 8)).first()[0] or 0
    ranges = found.repartitionByRange(max(1, -(-size // range_bytes)), "grp", "suffix")
    phrases = (ranges.mapInArrow(count, "grp string, phrase binary, f long").groupBy("grp", as_text)
               .agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    phrases.unionByName(words).write.parquet(f"{store}/counts")
    return spark.read.parquet(f"{store}/counts"), totals


def score_phrases(counts: DataFrame, totals: DataFrame, covered: int = 100) -> DataFrame:
    """``grp, phrase, a, l, r, n, score`` of every phrase that no longer one covers.

    A phrase is cut in two at the place where its parts explain it best, that is where ``1000 a n / (l r)``, rounded
    down, is lowest: ``a`` counts the phrase, ``l`` and ``r`` its parts, ``n`` all words. A longer phrase
    covers those inside it that it accounts for by ``covered`` percent or more.
    """
    words = counts.withColumn("words", F.split("phrase", JOINT)).withColumn("size", F.size("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), JOINT)
    k = F.col("k")
    cuts = (words.where("size > 1").select("grp", "phrase", F.col("f").alias("a"), "words", "size",
                                           F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("grp", "phrase", "a", "k", joined(F.lit(1), k).alias("left"), joined(k + 1, F.col("size") - k).alias("right")))
    part = lambda side, name: counts.select("grp", F.col("phrase").alias(side), F.col("f").alias(name))
    exact = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact("a", 16) * exact("n", 16), exact("l", 18) * exact("r", 18))
    best = (cuts.join(part("left", "l"), ["grp", "left"]).join(part("right", "r"), ["grp", "right"]).join(totals, "grp")
            .withColumn("score", score)
            .groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    start, length = F.col("start"), F.col("length")
    inside = (words.where("size > 2").select("grp", "f", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - length + 1)).alias("start"))
              .groupBy("grp", joined(start, length).alias("phrase")).agg(F.max("f").alias("longer")))
    return (best.join(inside, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
            .select("grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_phrases(docs: DataFrame, *, group_col: str = "lang", text_col: str = "text", most_words: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """Each group's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``, see :func:`score_phrases`.

    Rows without a group count as ``und``; null and blank texts have no words. Repeated rows count each time.
    Ties go to the more frequent phrase, then to the first in byte order. An empty table gives no rows, and no
    other column is read.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    found = score_phrases(*phrase_counts(texts, most_words=most_words, least=least)) \
        .withColumn("phrase", F.translate("phrase", JOINT, " "))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("grp").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language's documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))

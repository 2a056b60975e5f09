"""Rearrange texts for fill-in-the-middle training: a model sees both ends and learns to write the middle.

Cuts are given in code points, but texts arrive as UTF-8 bytes. Each text is cut into chunks where
a rolling hash of its last bytes says so, hence equal passages fall into equal chunks wherever they
stand. A chunk's summary (its code points, and whether a marker stands in it or could begin or end
at its borders) is computed once per worker and found again by the chunk's own bytes. Summaries add up
to those of the text, and their running counts lead straight to the chunk that a cut falls into.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.session import ship_package

RESULT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
WINDOW_STEPS = 5  # 2**5 bytes decide whether a chunk ends
BLOCK = 1 << 20


@dataclass(frozen=True)
class Rearrangement:
    """How texts are rearranged.

    ``marked`` percent of the texts are cut; of these ``suffix_first`` percent begin with the
    suffix (``spm``), the others with the prefix (``psm``). ``seed`` and the document's id decide.
    A marker's first character stands nowhere else in any marker, so none can arise where a part
    of a text meets a marker.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    marked: int = 90
    suffix_first: int = 20
    seed: int = 1

    def __post_init__(self):
        markers = (self.prefix, self.suffix, self.middle)
        if "" in markers or any(a[0] in b[1:] for a in markers for b in markers):
            raise ValueError("the first character of a marker may not stand inside any of them")
        if sum(a.startswith(b) for a in markers for b in markers) > 3:
            raise ValueError("no marker may begin with another one")

    def draws(self, number: int | None) -> tuple[int, int, int, int]:
        """Four numbers below 2**32 that depend on the seed and the document's id alone."""
        key = f"{self.seed}:{'' if number is None else number}"
        return struct.unpack(">4I", sha256(key.encode()).digest()[:16])


def chunk_ends(data: bytes, mean_bits: int = 10) -> list[int]:
    """Where chunks of about ``2**mean_bits`` bytes end; never inside a character."""
    letters = np.random.default_rng(11).integers(0, 1 << 32, 256, "uint32")
    ends, overlap = [], 1 << WINDOW_STEPS
    for start in range(0, len(data), BLOCK):
        first = max(0, start - overlap)
        found = np.frombuffer(data, np.uint8, min(len(data), start + BLOCK) - first, first)
        rolled = letters[found]
        for step in range(WINDOW_STEPS):
            # Doubling: the hash of 2k bytes is that of the last k plus the shifted one of the k before.
            wide = 1 << step
            rolled[wide:] = rolled[wide:] + (rolled[:-wide] << np.uint32(wide))
        at = np.flatnonzero(rolled >> np.uint32(32 - mean_bits) == 0) + first + 1
        ends.extend(at[at > start].tolist())
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    return [at for at in ends if at < len(data) and not inside(at)] + [len(data)]


class ChunkCounter:
    """Summaries of chunks, kept by content. Past ``limit`` bytes the store starts afresh, which changes speed only."""

    def __init__(self, markers: tuple[bytes, ...], limit: int = 64 << 20):
        self.pattern = re.compile(b"|".join(map(re.escape, markers)))
        self.border = max(map(len, markers)) - 1
        self.known: dict[bytes, tuple[int, bool, bytes, bytes]] = {}
        self.limit, self.held = limit, 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        """(code points, whether a marker stands inside, first bytes, last bytes)."""
        found = self.known.get(chunk)
        if found is None:
            found = (len(chunk.decode()), bool(self.pattern.search(chunk)), chunk[:self.border], chunk[-self.border:])
            if self.held > self.limit:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk) + 200
        return found

    def count(self, data: bytes) -> tuple[list[int], list[int], bool]:
        """Chunk ends in bytes and in code points (both from 0), and whether the text holds a marker."""
        ends, sizes, marked, tail = [0, *chunk_ends(data)], [0], False, b""
        for a, b in zip(ends, ends[1:]):
            size, inside, first, last = self.summary(data[a:b])
            marked = marked or inside or bool(self.pattern.search(tail + first))
            tail = last if b - a >= self.border else (tail + last)[-self.border:]
            sizes.append(size)
        return ends, list(accumulate(sizes)), marked


def _byte_of(data: bytes, ends: list[int], counts: list[int], cut: int) -> int:
    """The byte at which code point number ``cut`` begins."""
    chunk = bisect_right(counts, cut) - 1
    if counts[chunk] == cut:
        return ends[chunk]
    whole = data[ends[chunk]:ends[chunk + 1]]
    return ends[chunk] + len(whole.decode()[:cut - counts[chunk]].encode())


def rearranged(number: int | None, data: bytes, counter: ChunkCounter, how: Rearrangement) -> tuple:
    """(id, code points, form, prefix and middle code points, output) of one text."""
    ends, counts, marked = counter.count(data)
    n = counts[-1]
    one, two, three, four = how.draws(number)
    if not data or marked or three % 100 >= how.marked:
        return number, n, "plain", None, None, data
    first, second = sorted((one % (n + 1), two % (n + 1)))
    a, b = _byte_of(data, ends, counts, first), _byte_of(data, ends, counts, second)
    before, middle, after = how.prefix.encode() + data[:a], how.middle.encode() + data[a:b], how.suffix.encode() + data[b:]
    form = "spm" if four % 100 < how.suffix_first else "psm"
    return number, n, form, first, second - first, (after + before if form == "spm" else before + after) + middle


def fill_in_middle(docs: DataFrame, how: Rearrangement = Rearrangement(), *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``: one row per document.

    ``output`` is the text as it goes into training. ``form`` is ``plain`` (unchanged, both
    counts null) for texts that are empty or hold a marker and for those not drawn. Null texts
    count as empty. Rows with equal ids, or with none, draw the same numbers, each for its own text. No other
    column is read.
    """
    ship_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounter(tuple(m.encode() for m in (how.prefix, how.suffix, how.middle)))
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                numbers, texts = (c.to_pylist() for c in whole.slice(start, 1000).columns)
                rows = [rearranged(i, t, counter, how) for i, t in zip(numbers, texts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(apply, RESULT)
    return found.withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column, how: Rearrangement = Rearrangement()) -> Column:
    """The original text, rebuilt from what :func:`fill_in_middle` made of it."""
    markers = "|".join(f"\\Q{m}\\E" for m in (how.prefix, how.suffix, how.middle))
    part = F.split(output, markers, 4)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document; returns its form, its cuts and digests of the output and of the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))

"""Write token ids as length-delimited binary records and read them back by an offset index.

A data file is a series of records:

    length of the payload        8 bytes, little-endian
    masked checksum of these 8   4 bytes
    payload                      document number (8 bytes), bytes per id (1 byte: 2 or 4), then the ids
    masked checksum of payload   4 bytes
    end mark                     1 byte, a line feed

Spark's own writer commits the files, so a lost executor or a repeated task leaves
no half-written record. Ids take two bytes each in records where all of them are below 65,536. The index is a table of its own with the file, offset, length
and number of ids of every record, for readers that visit records in shuffled order.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revline.llm.piece_codec import read_model
from revline.llm.rolling import PartTable, in_slices
from revline.session import scratch_path, ship_package

HEAD = struct.Struct("<QI")
INDEX = "doc_id long, file string, offset long, length long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(number: int, ids: bytes) -> bytes:
    """One record; ``ids`` are little-endian unsigned 32-bit integers."""
    numbers = np.frombuffer(ids, "<u4")
    width = 2 if not len(numbers) or numbers.max() < 1 << 16 else 4
    payload = struct.pack("<qB", number, width) + numbers.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload)), b"\n"))


def frames(data: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """(offset, document number, ids as 32-bit integers) of each record; stops with an error at a damaged one."""
    at, view = 0, memoryview(data)
    while at < len(data):
        size, check = HEAD.unpack_from(data, at)
        end = at + HEAD.size + size
        if check != masked(view[at:at + 8]) or end + 5 > len(data):
            raise ValueError(f"damaged record length at byte {at}")
        payload = view[at + HEAD.size:end]
        if struct.unpack_from("<I", data, end)[0] != masked(payload):
            raise ValueError(f"damaged record at byte {at}")
        number, width = struct.unpack_from("<qB", payload)
        yield at, number, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")
        at = end + 5


def _cuts() -> np.ndarray:
    """Where the tokenizer cuts in any case: around white space, and between ASCII letters, digits and marks.

    An apostrophe can belong to the letters behind it, so it stays with its neighbours.
    """
    kind = np.array([0 if b in b" \t\n\r\x0b\x0c" else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                     for b in range(128)] + [4] * 128)
    a, b = kind[:, None], kind[None, :]
    loose = (np.arange(256) == ord("'")) | (kind == 4)
    return (a != b) & ((a == 0) | (b == 0) | ~(loose[:, None] | loose[None, :]))


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops case and white space; each distinct part is encoded once.

    Texts that hold strings of special tokens go through the library whole.
    """

    def __init__(self, model: bytes):
        self.library = Tokenizer.from_buffer(model)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.table = PartTable(_cuts(), self._part, ("<u4",))

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: bytes) -> tuple[bytes]:
        # Letters of ASCII pass the tokenizer's earlier steps unchanged, so its model can take them directly.
        if part.isalpha():
            return array("I", [token.id for token in self.library.model.tokenize(part.decode())]).tobytes(),
        return self._whole(part.decode()) if part.strip() else b"",

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        special = {i: t for i, t in enumerate(texts) if any(s in t for s in self.special)}
        plain = [b"" if i in special else t.encode().lower() for i, t in enumerate(texts)]
        out = [ids.tobytes() for some in in_slices(plain) for ids in self.table(some)[0]]
        for i, text in special.items():
            out[i] = self._whole(text)
        return out


_ENCODERS: dict[bytes, WordEncoder] = {}


def encoder_for(model: bytes) -> WordEncoder:
    """The worker's encoder for a tokenizer file, built once."""
    if model not in _ENCODERS:
        _ENCODERS[model] = WordEncoder(model)
    return _ENCODERS[model]


def index_rows(name: str, data: bytes) -> list[tuple]:
    """(document, file, offset, length, ids, checksum of the ids as 32-bit integers) of every record of a file."""
    found = [(at, number, len(ids), zlib.crc32(ids)) for at, number, ids in frames(data)]
    ends = [at for at, *_ in found[1:]] + [len(data)]
    return [(number, name.rpartition("/")[2], at, end - at, n, crc) for (at, number, n, crc), end in zip(found, ends)]


def write_records(docs: DataFrame, model: bytes, path: str, *, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = 2, part_bytes: int = 16 << 20) -> None:
    """Encode every text, append ``end_id`` and write the records under ``path`` in ascending id order.

    Null and empty texts hold the end id alone. Rows without an id come first, under
    the number -1. Files hold about ``part_bytes`` of text each; repeated ids stand side by side.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder_for(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                numbers, texts = whole.slice(start, 1000).to_pydict().values()
                # The writer adds the end mark.
                yield pa.RecordBatch.from_arrays([pa.array(
                    [frame(n, ids + end)[:-1] for n, ids in zip(numbers, coder.encode_all(texts))], pa.binary())], ["record"])

    ordered = rows.repartitionByRange(max(1, -(-size // part_bytes)), "id", F.xxhash64("text")) \
        .sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", "\n").text(path)


def build_index(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read all records under ``path``, check them, and write and return their index."""
    ship_package(spark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.to_pydict().values()):
                if rows := index_rows(name, data):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [
                        "doc_id", "file", "offset", "length", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files.select("path", "content").mapInArrow(scan, INDEX).write.parquet(index_path)
    return spark.read.parquet(index_path)


def record_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: how many ids stand before each record, counted over all files by their part number."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = files.select("file", F.coalesce(F.sum("held").over(
        Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.join(before, "file").withColumn(
        "start", F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).drop("before")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as records, read the files back and return each record's place and checksum."""
    path = scratch_path(spark, "token-records")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_records(docs, read_model(name="word_bpe_49k.json"), f"{path}/data")
    index = record_positions(build_index(spark, f"{path}/data", f"{path}/index"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")

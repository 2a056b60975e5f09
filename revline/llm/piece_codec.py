"""Encode texts to the ids of a SentencePiece BPE model and back, in linear time per text.

For each prefix of a text there is exactly one piece that can end its encoding. The
table of these last pieces is filled from left to right: an automaton gives the
pieces that end at a position, and a pair test tells whether a candidate can follow
the piece that ends where it starts. Reading the table backwards gives the encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revline.llm.memory import tidied
from revline.llm.rolling import PartTable, in_slices
from revline.session import ship_package

SPACE = "▁"
NEVER = 1 << 60
#: Words kept in each of a worker's tables; their size changes speed only.
TABLE_SIZE = 200_000


class Memo(dict):
    """A table that fills itself from ``make``; when full, what was not used for longest gives way."""

    def __init__(self, make, size: int = TABLE_SIZE):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
        pieces = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if not special(i)}
        self.ids = {p: i for p, i in pieces.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.runs = {len(p) for p in pieces if set(p) == {SPACE}}
        # Equal scores occur among runs of spaces only, which _spaces() handles.
        worded = sorted((p for p in pieces if len(p) == 1 or set(p) != {SPACE}), key=lambda p: -sp.get_score(pieces[p]))
        self.rank = {p: k for k, p in enumerate(worded) if len(p) > 1}
        self.halves: dict[str, tuple[str, str]] = {}
        joined = {p[i:i + 2] for p in self.rank for i in range(len(p) - 1)}
        self.parts = self._cutter(joined)
        automaton = ahocorasick.Automaton()
        for char in {c for p in worded for c in p}:
            automaton.add_word(char, (char, 1))
        for piece in worded:
            if len(piece) > 1 and self._reachable(piece):
                automaton.add_word(piece, (piece, len(piece)))
        automaton.make_automaton()
        self.automaton = automaton
        self.space = array("i", [self.ids[SPACE]]).tobytes()
        self.fits: dict[tuple[str, str], bool] = {}
        self.segments = Memo(self._segment)
        self.texts = Memo(self._text)
        self.table = PartTable(self._cuts(joined), self._part, ("<i4", "u1"))
        self.names = {i: "" if sp.is_control(i) else " ⁇ " for i in range(sp.vocab_size())}
        self.names |= {i: p.replace(SPACE, " ") for p, i in pieces.items()}
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}

    def _reachable(self, piece: str) -> bool:
        """Whether merging ``piece`` alone rebuilds it; remembers the two parts of its last merge."""
        parts = list(piece)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], NEVER))
            if parts[best] + parts[best + 1] not in self.rank:
                return False
            if len(parts) == 2:
                self.halves[piece] = tuple(parts)
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return True

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` leaves exactly these two pieces.

        Goes back through the merges on both sides of the border, the latest first,
        and looks for a merge across it that would have come earlier.
        """
        rank, x, y, x_gone, y_gone = self.rank, left, right, NEVER, NEVER
        while True:
            across = rank.get(x + y, NEVER)
            if across < x_gone and across <= y_gone:
                return False
            x_born, y_born = (rank[x] if len(x) > 1 else -1), (rank[y] if len(y) > 1 else -1)
            if x_born > y_born:
                x_gone, x = x_born, self.halves[x][1]
            elif y_born >= 0:
                y_gone, y = y_born, self.halves[y][0]
            else:
                return True

    @staticmethod
    def _cutter(joined: set[str]) -> re.Pattern:
        """Pattern of the parts that can be encoded alone: no piece holds both characters at a cut.

        Cuts come before a space and, unless ``joined`` has such a pair, around line
        ends and between a letter and the mark behind it.
        """
        letter = re.compile(r"[^\W\d_]")
        marks = {p[1] for p in joined if letter.match(p[0]) and not letter.match(p[1])}
        tail = f"(?:[{re.escape(''.join(sorted(marks)))}][^{SPACE}\n]*)?" if marks else ""
        if any("\n" in p for p in joined):
            return re.compile(f"{SPACE}?[^{SPACE}]+|{SPACE}")
        return re.compile(rf"\n+|{SPACE}?[^{SPACE}\w\n]*[^\W\d_]+{tail}|{SPACE}?[^{SPACE}\n]+|{SPACE}")

    @staticmethod
    def _cuts(joined: set[str]) -> np.ndarray:
        """The same rule for bytes, a blank standing for a space piece; other alphabets are cut at blanks only."""
        cuts = np.zeros((256, 256), bool)
        for a in range(128):
            for b in range(128):
                cuts[a, b] = (chr(a) + chr(b)).replace(" ", SPACE) not in joined
        cuts[128:, 32] = not any(p[1] == SPACE != p[0] for p in joined)
        return cuts

    def _part(self, part: bytes) -> tuple[bytes, bytes]:
        ids = self._segment(part.decode().replace(" ", SPACE))
        return ids, self._text(ids).encode()

    def code_all(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """Ids of every text, and the texts decoded from them."""
        ready = [self.model.normalize(t) if t else "" for t in texts]
        simple = [t if SPACE * 2 not in t else "" for t in ready]
        ids, back = [], []
        for some in in_slices([t.replace(SPACE, " ").encode() for t in simple]):
            found, decoded = self.table(some)
            ids += found
            back += [d.tobytes().decode().removeprefix(" ") for d in decoded]
        for i, text in enumerate(ready):
            if text != simple[i]:
                parts = self.encode_parts(texts[i])
                ids[i], back[i] = np.frombuffer(b"".join(parts), "<i4"), self.decode_parts(parts)
        return ids, back

    def _pieces(self, text: str) -> list[str]:
        last: list[str | None] = [None] * len(text)
        fits, at = self.fits, 0
        for end, (piece, size) in self.automaton.iter(text):
            if last[end] is not None:
                continue
            if end < size:
                last[end] = piece
                continue
            while at < end:  # characters that no piece holds stand alone
                last[at] = last[at] or text[at]
                at += 1
            pair = (last[end - size], piece)
            good = fits.get(pair)
            if good is None:
                if len(fits) >= 4 * TABLE_SIZE:
                    fits.clear()
                good = fits[pair] = self._compatible(*pair)
            if good:
                last[end] = piece
        out, end = [], len(text) - 1
        while end >= 0:
            piece = last[end] or text[end]
            out.append(piece)
            end -= len(piece)
        return out[::-1]

    def _segment(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self._pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return array("i", ids).tobytes()

    def _spaces(self, left: int) -> bytes:
        """Ids of ``left`` spaces in a row."""
        # Among merges of equal score the leftmost comes first.
        done: list[int] = []
        size = min(left, 1)
        left -= size
        while size:
            if done and done[-1] + size in self.runs:
                size += done.pop()
            elif left and size + 1 in self.runs:
                size, left = size + 1, left - 1
            else:
                done.append(size)
                size = min(left, 1)
                left -= size
        ids = [self.ids[SPACE * n] for n in done]
        return array("i", ids).tobytes()

    def encode_parts(self, text: str) -> list[bytes]:
        """Ids of the parts of a text in order, as little-endian 32-bit integers."""
        text = self.model.normalize(text)
        start, *runs = re.split(f"({SPACE}{{2,}})", text) if SPACE * 2 in text else (text,)
        out = list(map(self.segments.__getitem__, self.parts.findall(start)))
        for spaces, rest in zip(runs[::2], runs[1::2]):
            # The word behind takes the last space if it merges with it; the others join among themselves.
            first, *more = map(self.segments.__getitem__, self.parts.findall(SPACE + rest))
            alone = first[:4] == self.space
            out += [self._spaces(len(spaces) - 1 + alone) + first[4 * alone:], *more]
        return out

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.encode_parts(text)), "<i4").tolist()

    def _text(self, ids: bytes) -> str:
        numbers = array("i", ids)
        if self.byte_of.keys().isdisjoint(numbers):
            return "".join(map(self.names.__getitem__, numbers))
        out, held = [], bytearray()
        for i in numbers:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(_characters(held))
                held = bytearray()
            out.append(self.names[i])
        return "".join(out) + _characters(held)

    def decode_parts(self, parts: list[bytes]) -> str:
        """The text of ids that come part by part, as ``encode_parts`` gives them."""
        return "".join(map(self.texts.__getitem__, parts)).removeprefix(" ")

    def decode(self, ids: list[int]) -> str:
        return self._text(np.array(ids, "<i4").tobytes()).removeprefix(" ")


def _characters(held: bytes) -> str:
    """UTF-8 text of a run of bytes; each byte that is part of no character gives one replacement mark."""
    try:
        return bytes(held).decode()
    except UnicodeDecodeError as error:
        good = bytes(held[:error.start]).decode()
        return good + "�" + _characters(held[error.start + 1:])


_CODECS: dict[bytes, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The worker's codec for a model, built once."""
    if model not in _CODECS:
        _CODECS[model] = PieceCodec(model)
    return _CODECS[model]


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``piece_ids`` (array of int) and ``decoded`` (their text).

    Whole texts are encoded without begin or end ids. Null and empty texts have no ids
    and decode to an empty text. Columns of ``docs`` with these two names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*({"piece_ids", "decoded"} - {text_col}))
    text_at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for whole in tidied(batches):
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                ids, decoded = codec.code_all(batch.column(text_at).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype="int32")
                values = pa.array(np.concatenate(ids), pa.int32())
                rest = [c for i, c in enumerate(batch.columns) if i != text_at]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.ListArray.from_arrays(pa.array(ends), values),
                     pa.array(decoded, pa.string())], names=names)

    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([*kept, T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    names = schema.names
    return docs.mapInArrow(run, schema)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Bytes of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids of each document, and digests of its ids and of the text decoded from them."""
    coded = encode_pieces(docs.select("doc_id", "text"), model)
    joined = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to pieces and decode it again."""
    return piece_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_model())

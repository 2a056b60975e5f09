"""Fill-in-the-middle texts against a direct computation over characters."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from revline.llm import middle_fill
from revline.llm.middle_fill import Rearrangement


def expected(number, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    before, middle, after = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{before}<S>{after}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, markers whole and in part, characters of every width, shared and very long passages."""
    rng = random.Random(2)
    passage = "".join(rng.choice("ab é漢😀\n") for _ in range(9000))
    texts = [None, "", " ", "x", "é", "😀", "a<P>b", "a<P", "<<S>>", "S><M", "\x00\x00", "漢" * 3000, "ab" * 4000]
    texts += ["".join(rng.choice("<PSM>") for _ in range(9)) for _ in range(40)]
    texts += [passage[rng.randrange(4000):rng.randrange(4000, 9000)] for _ in range(80)]
    texts += [passage * 60, passage * 20 + "<M>" + passage]
    return list(enumerate(texts)) + [(3, "x"), (None, "without a number"), (None, None)]


def test_outputs_and_restored_texts(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    found = middle_fill.fill_in_middle(docs.repartition(3)).withColumn(
        "restored", middle_fill.restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in row)
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found), key=key)
    want = sorted(((i, *expected(i, t), t or "") for i, t in rows), key=key)
    assert got == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_markers_that_touch_chunk_borders(monkeypatch):
    """Chunks of a few bytes, so that most markers lie across several of them."""
    ends = middle_fill.chunk_ends
    monkeypatch.setattr(middle_fill, "chunk_ends", lambda data: ends(data, 1))
    counter = middle_fill.ChunkCounter((b"<P>", b"<S>", b"<M>"), limit=2000)
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("<<PPSM>>é") for _ in range(rng.randrange(1, 40)))
        chunks, counts, marked = counter.count(text.encode())
        assert counts[-1] == len(text) and chunks[-1] == len(text.encode())
        assert marked == any(m in text for m in ("<P>", "<S>", "<M>"))
        cut = rng.randrange(len(text) + 1)
        assert middle_fill._byte_of(text.encode(), chunks, counts, cut) == len(text[:cut].encode())


def test_equal_passages_share_chunks():
    rng = random.Random(3)
    passage = bytes(rng.choice(b"abcdefgh ") for _ in range(50_000))
    chunks = lambda data: {data[a:b] for a, b in zip([0, *middle_fill.chunk_ends(data)], middle_fill.chunk_ends(data))}
    one, two = chunks(b"first " + passage), chunks(b"another beginning " + passage)
    assert len(one & two) > 0.9 * len(one) > 20


def test_own_markers_and_shares(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string")
    how = Rearrangement("[pre]", "[suf]", "[mid]", marked=100, suffix_first=100, seed=7)
    found = middle_fill.fill_in_middle(docs, how).collect()
    assert all(r.form == "spm" and r.output.startswith("[suf]") and "[mid]" in r.output for r in found)
    for markers in (("", "a", "b"), ("<P>", "<P>", "<M>"), ("ab", "ba", "c"), ("<P", "<P>", "<M>")):
        with pytest.raises(ValueError):
            Rearrangement(*markers)


def test_empty_table(spark):
    assert middle_fill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []

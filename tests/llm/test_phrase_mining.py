"""Phrases and their scores against a direct count over all places."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from revline.llm import phrase_mining


def expected(rows, least, top):
    phrases, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, 6):
                    if i + size <= len(words):
                        phrases.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in phrases.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, marks, odd white space, control characters, one phrase in a third of all rows."""
    rng = random.Random(8)
    vocabulary = ["the", "of", "New", "york", "CITY", "é", "É", "a\x01", "a", "a\x00b", "\u00a0", "漢字", "b"] + [f"w{i}" for i in range(30)]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", "! "]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(joints) for _ in range(n))
    made = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randrange(60))) for _ in range(250)]
    made += [("en", "The quick brown fox jumps. " + text(4))] * 120
    return made + [("en", None), (None, None), ("fr", ""), ("en", " .. "), ("en", text(9000))]


@pytest.mark.parametrize("least, top, sizes", [(4, 2000, {"range_bytes": 2000, "block_bytes": 3000}), (12, 7, {})])
def test_phrases_match_a_direct_count(spark, rows, monkeypatch, least, top, sizes):
    docs = spark.createDataFrame([(l, t, 1, "x") for l, t in rows], "lang string, text string, n int, phrase string")
    counts = phrase_mining.phrase_counts
    # Small ranges and blocks, so that phrases lie across the borders of many.
    monkeypatch.setattr(phrase_mining, "phrase_counts", lambda texts, **how: counts(texts, **sizes, **how))
    found = phrase_mining.mine_phrases(docs.repartition(3), least=least, top=top)
    want = expected(rows, least, top)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 6


def test_suffixes_of_a_text_are_sorted():
    every = np.full(phrase_mining.FILTER_BITS // 8, 255, np.uint8)
    found = phrase_mining.suffixes_of("en", b"to be or not to be. to be or not. \xc3\xa9 a", every, every, 3).to_pydict()
    assert list(zip(found["suffix"], found["f"])) == [
        (b"be\tor\tnot", 2), (b"not\tto\tbe", 1), (b"or\tnot", 1), (b"or\tnot\tto", 1), (b"to\tbe", 1), (b"to\tbe\tor", 2),
        (b"\xc3\xa9\ta", 1)]
    assert phrase_mining.suffixes_of("en", b" . ", every, every, 3).num_rows == 0


def test_quicksort_counts_weighted_rows():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 4, (400, 4))
    words[np.arange(4) >= rng.integers(2, 5, 400)[:, None]] = -1
    weights = rng.integers(1, 5, 400)
    direct = Counter()
    for row, weight in zip(words.tolist(), weights.tolist()):
        for size in range(2, 5):
            if row[size - 1] >= 0:
                direct[tuple(row[:size])] += weight
    assert dict(phrase_mining.count_phrases(words, weights, 9)) == {p: n for p, n in direct.items() if n >= 9}


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 10**12 + 39, 10**12 + 61, 3 * 10**12 + 7, 10**15 + 37
    counts = spark.createDataFrame([("en", "x\ty", a), ("en", "x", l), ("en", "y", r)], "grp string, phrase string, f long")
    totals = spark.createDataFrame([("en", n)], "grp string, n long")
    assert phrase_mining.score_phrases(counts, totals).first().score == 1000 * a * n // (l * r)


def test_no_texts(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
    blank = spark.createDataFrame([("en", None), ("en", " ")], "lang string, text string")
    assert phrase_mining.mine_phrases(blank).collect() == []

"""Operators on texts against direct computations over small made-up rows."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revline.llm import jaccard_join, license_scan, mixing, page_text, piece_codec, quality, sharding, token_records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, copies, near copies, shared passages, licence lines, a very long text."""
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "One  two", "ONE two", "é İstanbul K 'tis 12,5 <|endoftext|>", "x" * 5000]
    base = words(rng, 120)
    texts += [base] * 5
    for _ in range(25):
        changed = base.split()
        for _ in range(rng.randrange(1, 6)):
            changed[rng.randrange(len(changed))] = f"new{rng.randrange(99)}"
        texts.append(" ".join(changed))
    passage = words(rng, 60)
    texts += [words(rng, rng.randrange(5, 300)) + " " + passage for _ in range(20)]
    texts += [f"{words(rng, 9)}\nReleased under the MIT-License, or the Apache license. {words(rng, 9)} general public license"
              for _ in range(3)]
    texts += ["Permission is hereby granted, free of charge, to any person obtaining one copy of this software and "
              "associated documentation files", words(rng, 40_000)]
    found = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), None, "x") for i, t in enumerate(texts)]
    return found + [found[20], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components(ids, linked):
    group = {i: i for i in ids}
    for a, b in linked:
        x, y = sorted((group[a], group[b]))
        group = {i: x if g == y else g for i, g in group.items()}
    return group


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    got = jaccard_join.link_documents(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), expected[i]) for i, s in sets.items()}
    assert len({g for g in expected.values()}) < len(sets) - 10


@pytest.mark.parametrize("seed", range(4))
def test_similarity_near_the_threshold(spark, seed):
    rng = random.Random(seed)
    made = []
    for _ in range(40):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(5, 50))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.choice([0, -1, rng.randrange(len(copy))])] = f"n{rng.randrange(9)}"
            made.append(" ".join(copy[rng.randrange(0, 3):]))
    sets = dict(enumerate(map(shingles, made)))
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets, linked)


def test_parities_tell_large_sets_apart():
    rng = np.random.default_rng(3)
    for size, other, shared in [(5000, 5000, 3500), (5000, 4000, 3000), (700, 900, 650), (40, 33, 30), (9, 0, 0), (9, 9, 9)]:
        every = rng.integers(0, 1 << 63, size + other - shared, "uint64") * np.uint64(2)
        sets = every[:size], every[size - shared:]
        found = jaccard_join.least_difference(*map(jaccard_join.parities, sets))
        assert found <= size + other - 2 * shared
        if size > 1000:
            # Sets that share this little can't be similar, and their texts need not be compared.
            assert 180 * (size + other - found) < 160 * (size + other)


def test_repeated_rows_stand_once_in_a_list():
    names = ["gram", "band", "node", "n", "at", "stop"]
    made = [(1, 2, 7, 9, 0, 5)] * 3 + [(2, 2, 7, 9, 1, 5)] * 2 + [(2, 2, 8, 9, 0, 6)] * 2 + [(2, 3, 9, 12, 0, 6), (3, 1, 7, 9, 2, 5)]
    expected = [(2, 2, 7, 9, 1, 5, 7), (2, 2, 8, 9, 0, 6, 7), (2, 3, 9, 12, 0, 6, 9)]
    for size in range(1, len(made) + 1):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in zip(*made[k:k + size])], names)
                   for k in range(0, len(made), size)]
        assert [tuple(r.values()) for b in jaccard_join._lists(iter(batches)) for r in b.to_pylist()] == expected


def test_repeated_ids_have_the_links_of_all_their_texts(spark):
    rng = random.Random(6)
    one, two, other = (words(rng, 60) for _ in range(3))
    made = [(5, one), (5, two), (5, two), (7, two + " end"), (3, "start " + one), (9, other), (9, None), (None, one), (11, "")]
    got = jaccard_join.link_documents(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert len(got) == len(made)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (5, 56, 3), (7, 57, 3), (3, 57, 3), (9, 56, 9), (9, 0, 9), (None, 56, None), (11, 0, 11)}


def test_license_phrases_match_sql(docs, rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows if r[0] is not None][:-1])
    expected = set(con.execute(license_scan.LICENSE_PHRASES_SQL).fetchall())
    got = license_scan.scan_licenses(docs).collect()
    assert len(got) == len(rows)
    names = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {tuple(r[n] for n in names) for r in got if r.doc_id is not None} == expected
    notice = [r for r in got if r.labels == "mit" and not r.base_labels]
    assert len(notice) == 1 and 0.7 <= notice[0].score < 1 and notice[0].spans[0].first_word == 0
    assert all(r.score == 0 for r in got if not r.labels)


def test_pieces_match_the_library(docs, rows):
    model = piece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in piece_codec.encode_pieces(docs, model).collect()}
    for number, text, *_ in rows:
        ids = library.encode(text or "")
        assert got[number].piece_ids == ids and got[number].decoded == library.decode(ids)


def test_codec_on_random_strings():
    model = piece_codec.read_model()
    codec, library = piece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    for _ in range(3000):
        text = "".join(rng.choice(pieces if rng.random() < 0.7 else [" ", "  ", "\n", "▁", "é", "\x00", "😀"])
                       for _ in range(rng.randrange(1, 12)))
        ids = library.encode(text)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids)
    assert codec.decode([200, 3, 131, 1500]) == library.decode([200, 3, 131, 1500])


def test_records_round_trip(spark, docs, rows, tmp_path):
    model = piece_codec.read_model(name="word_bpe_49k.json")
    token_records.write_records(docs, model, f"{tmp_path}/data", part_bytes=50_000)
    index = token_records.record_positions(token_records.build_index(spark, f"{tmp_path}/data", f"{tmp_path}/index"))
    library, start = Tokenizer.from_buffer(model), 0
    found = index.orderBy("file", "offset").collect()
    assert len({r.file for r in found}) > 2
    assert [r.doc_id for r in found] == sorted(-1 if r[0] is None else r[0] for r in rows)
    texts = {-1 if r[0] is None else r[0]: r[1] for r in rows}
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        data = np.array(ids, "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(data))
        with open(f"{tmp_path}/data/{r.file}", "rb") as file:
            file.seek(r.offset)
            (_, number, again), = token_records.frames(file.read(r.length))
        assert number == r.doc_id and bytes(again) == data
        start += len(ids)


def test_damaged_record_is_noticed():
    data = bytearray(token_records.frame(7, b"\x01\x00\x00\x00"))
    assert [n for _, n, _ in token_records.frames(bytes(data))] == [7]
    data[22] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_records.frames(bytes(data)))


def test_quality_on_held_out_documents(spark, data_dir):
    got = quality.document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = got.where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.97
    good, poor = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert np.mean([(good > p).mean() for p in poor]) > 0.98


def test_quality_without_labels_and_with_odd_texts(spark, docs, rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, none)).collect()
    assert len(scored) == len(rows) and {r.score for r in scored} == {0.5}


def test_shards_fit_their_limit(spark, docs, rows, tmp_path):
    for limit in (2000, 20_000):
        path = f"{tmp_path}/{limit}"
        got = sharding.write_shards(docs, path, limit=limit).toPandas()
        assert sorted(got.doc_id.fillna(-1)) == sorted(-1 if r[0] is None else r[0] for r in rows)
        held = got.groupby("shard").shard_bytes.agg(["sum", "count"])
        assert ((held["sum"] <= limit) | (held["count"] == 1)).all()
    copies = spark.createDataFrame([(1, "same text")] * 100 + [(2, "other")], "doc_id long, text string")
    held = sharding.assign_shards(copies, limit=50).groupBy("shard").sum("shard_bytes").collect()
    assert sum(r[1] for r in held) == 905 and max(r[1] for r in held) <= 50


def test_shards_of_different_depths_stay_apart(spark, tmp_path):
    made = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(500)], "doc_id long, text string")
    got = sharding.write_shards(made, f"{tmp_path}/shards", limit=1000).toPandas()
    folders = {p.name.removeprefix("shard=") for p in tmp_path.glob("shards/shard=*")}
    assert len({len(name) for name in folders}) > 1 and set(got.shard) == folders
    assert got.groupby("shard").shard_bytes.sum().max() <= 1000 and len(got) == 500


def test_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License"
    creative = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    made = {
        gnu % "Affero " + " as published by the Free Software Foundation": "agpl,gpl", gnu % "Lesser ": "gpl,lgpl", gnu % "": "gpl",
        creative % "": "cc-by", creative % "-ShareAlike": "cc-by-sa", creative % "-NonCommercial": "cc-by-nc",
        creative % "-NonCommercial-ShareAlike": "cc-by-nc-sa", creative % "-NonCommercial-NoDerivatives": "cc-by-nc-nd",
        "Text licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Text licensed under CC BY-NC 4.0": "cc-by-nc",
        "Text licensed under CC BY 4.0, more text": "cc-by", "# SPDX-License-Identifier: Apache-2.0": "apache",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the Software)": "boost",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files": "mit",
        "The terms of this public license identifier are free of charge": "", "You may use this file": ""}
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(made.values()))


@pytest.mark.parametrize("limit", [120, 700, 4000, 10**6])
def test_shards_match_splitting_by_hand(spark, limit):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 90)) for i in range(300)], "doc_id long, text string")
    rows = [(f"{r.h % 2**64:064b}", r.doc_id, len(r.text)) for r in docs.withColumn("h", F.xxhash64("doc_id", "text")).collect()]

    def split(held, depth=0):
        if sum(size for *_, size in held) <= limit:
            return {i: f"b{bits[:depth]}" if depth else "all" for bits, i, _ in held}
        return split([r for r in held if r[0][depth] == "0"], depth + 1) | split([r for r in held if r[0][depth] == "1"], depth + 1)

    assert {r.doc_id: r.shard for r in sharding.assign_shards(docs, limit=limit).collect()} == split(rows)


def test_mixture_meets_its_targets(spark, docs, rows):
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(rows) and all(abs(r.copies - r.expected) < 1 for r in got)
    made = [(s, t, p, 10.0 * (1 + i * j * k)) for i, s in enumerate("abc") for j, t in enumerate("xy")
            for k, p in enumerate("pq")]
    cells = spark.createDataFrame(made, "source string, lang string, topic string, tokens double")
    fitted = mixing.fit_weights(cells, power=0.5, tolerance=1e-6).toPandas()
    fitted["mass"] = fitted.tokens * fitted.weight
    for name in mixing.DIMENSIONS:
        sums = fitted.groupby(name)[["tokens", "mass"]].sum()
        target = sums.tokens ** 0.5
        assert np.allclose(sums.mass / sums.mass.sum(), target / target.sum(), atol=1e-4)


def test_mixture_takes_given_shares(spark):
    made = [(i, "a few words", "en" if i % 4 else None, "abc"[i % 3]) for i in range(240)] + [(240, "", "en", "c")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    got = mixing.mix_documents(docs, targets={"source": {"a": 0.7, "c": 0}, "lang": {None: 0.4}}).toPandas()
    mass = got.weight * (got.text != "") / 240
    assert np.allclose(mass.groupby(got.source).sum(), [0.7, 0.3, 0], atol=0.01)
    assert abs(mass[got.lang.isna()].sum() - 0.4) < 0.01 and got[got.source == "c"].copies.sum() == 0
    for wrong in ({"source": {"d": 0.1}}, {"lang": {"en": 0.5, None: 0.4}}, {"lang": {"en": 1.1}}, {"size": {}}):
        with pytest.raises(ValueError):
            mixing.mix_documents(docs, targets=wrong)
    cells = spark.createDataFrame([("a", "en", "p", 10.0), ("b", "fr", "p", 10.0)],
                                  "source string, lang string, topic string, tokens double")
    with pytest.raises(ValueError, match="contradict"):
        mixing.fit_weights(cells, targets={"source": {"a": 0.9}, "lang": {"en": 0.2}})
    with pytest.warns(UserWarning, match="contradict"):
        odd = cells.unionByName(spark.createDataFrame([("c", "fr", "p", 90.0)], cells.schema))
        assert mixing.fit_weights(odd).where("weight > 0").count() == 3


def test_small_weight_tables_move_no_text(spark):
    docs = spark.createDataFrame([(i, "Well, well: 3 words", "en", "ab"[i % 2]) for i in range(40)],
                                 "doc_id long, text string, lang string, source string")
    assert docs.select(mixing.count_tokens(F.col("text"))).first()[0] == 6
    assert docs.select(mixing.count_tokens(F.lit(" \n")), mixing.count_tokens(F.lit(None).cast("string"))).first()[:] == (0, 0)
    plan = mixing.mix_documents(docs)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_label_tables_are_sampled_by_id(spark, monkeypatch):
    docs = spark.createDataFrame([(i, ("good words, calmly put. " if i % 2 else "BUY!!! $$$ NOW ") * (i % 7 + 1)) for i in range(3000)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("cast(doc_id as int) as doc_id", "cast(doc_id % 2 as int) as quality")
    seen = []
    real = quality.fit_additive
    monkeypatch.setattr(quality, "fit_additive", lambda x, y: seen.append(len(y)) or real(x, y))
    for bound in (500, 5000):
        scored = quality.score_quality(docs, quality.fit_quality(docs, labels, sample_rows=bound))
        assert scored.where("(score >= 0.5) = (doc_id % 2 = 1)").count() == 3000
    assert 400 < seen[0] <= 500 and seen[1] == docs.where(~quality.held_out("doc_id")).count()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><header>Site</header>
<div class="box">Same on all pages</div>%s<script>var a = "</p>";</script><div id="comments"><p>A reader's view</p></div>
<footer>&copy; Site</footer></body></html>"""


def test_page_text(spark):
    made = [(i, f"https://a.example/{i}", PAGE % f"<div><h1>Title {i}</h1><p>Fish &amp; chips\n {i}<p>Next<br>line</div>")
            for i in range(30)]
    made += [(90, None, None), (91, "x", ""), (92, "https://b.example", "<p>a &lt; b<!-- no --><article><p>Only\xa0 this"),
             (92, "https://b.example", "just text")]
    got = page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    texts = {(r.page_id, r.html): r.text for r in got}
    assert len(got) == len(made)
    assert all(texts[m[0], m[2]] == f"Title {m[0]}\nFish & chips {m[0]}\nNext\nline" for m in made[:30])
    assert [texts[m[0], m[2]] for m in made[30:]] == ["", "", "Only this", "just text"]


def test_repeated_page_keeps_its_article(spark):
    page = PAGE % "<article><h1>One</h1><section>Told again and again</section></article>"
    got = page_text.extract_text(spark.createDataFrame([("u://h", page)] * 50, "url string, html string")).collect()
    assert {r.text for r in got} == {"One\nTold again and again"}


def test_copies_under_other_menus_leave_articles_whole(spark):
    article = "<article><h1>%s, a long headline</h1><section>Body of %s</section><div>By our staff</div></article>"
    counted = "<article><p>Read %s times</p><section>The same long body on every page</section></article>"
    made = [("u://copies", f"<ul><li>Offer {i}</li></ul>" + article % ("One", "one")) for i in range(60)]
    made += [("u://copies", article % ("Two", "two"))]
    made += [("u://many", article % (i, i)) for i in range(30)] + [("u://counted", counted % i) for i in range(30)]
    got = page_text.extract_text(spark.createDataFrame(made, "url string, html string")).collect()
    texts = {url: {r.text for r in got if r.url == url} for url, _ in made}
    assert texts["u://copies"] == {f"{a}, a long headline\nBody of {b}\nBy our staff" for a, b in (("One", "one"), ("Two", "two"))}
    assert texts["u://many"] == {f"{i}, a long headline\nBody of {i}" for i in range(30)}
    assert texts["u://counted"] == {f"Read {i} times\nThe same long body on every page" for i in range(30)}


def test_template_by_layout_and_on_small_sites(spark):
    box = "<div class=box>Same on all pages</div><div class=text>Page %s tells its own story</div>"
    copied = "<ul><li>Offer %s</li></ul><div class=text>What two copies have in common</div>"
    recipe = "<div class=recipe>Ingredients%s</div><div class=box>Same</div>"
    parts = ["<ul><li>Salt {0}</ul>", "<table><tr><td>Salt {0}</table>", "<ol><li>Salt {0}</ol>", "<dl><dt>Salt {0}</dl>"]
    made = [("u://small", box % i) for i in range(3)] + [("u://copied", copied % i) for i in range(2)]
    made += [("u://recipes", recipe % parts[i % 4].format(i)) for i in range(40)]
    got = page_text.extract_text(spark.createDataFrame(made, "url string, html string")).collect()
    texts = {url: {r.text for r in got if r.url == url} for url, _ in made}
    assert texts["u://small"] == {f"Page {i} tells its own story" for i in range(3)}
    assert texts["u://copied"] == {f"Offer {i}\nWhat two copies have in common" for i in range(2)}
    assert texts["u://recipes"] == {f"Ingredients\nSalt {i}" for i in range(40)}


@pytest.mark.parametrize("job", [
    jaccard_join.link_documents, license_scan.scan_licenses, sharding.assign_shards, mixing.mix_documents,
    lambda d: piece_codec.encode_pieces(d, piece_codec.read_model()),
    lambda d: page_text.extract_text(d, "source", "text")])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_jobs_read_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jaccard_join.document_groups, license_scan.license_report, sharding.document_shards,
                mixing.document_mixture, piece_codec.document_pieces, token_records.document_records):
        assert job(spark, folder).count() == docs
    assert page_text.page_texts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Kept</h2>', '<section id="search"><p>Kept</p></section>', '<p id="social-contract">Kept</p>',
    '<div class="post-header"><h1>Kept</h1></div>', '<p title="the hidden truth">Kept</p>', '<a title="hidden" href="/x">Kept</a>',
    '<span class="ad">AD <span>x</span> lost</span>Kept', '<div class="ad"><div>AD</div> lost</div><p>Kept</p>', "Kept<p hidden>lost</p>",
    '<i aria-hidden="true">lost</i>Kept', "<b style='Display : none'>lost <b>x</b> lost</b>Kept", '<ul class="comments"><li>lost</ul>Kept'])
def test_names_and_attributes_within_articles(part):
    assert page_text.main_text(f"<nav>Menu</nav><article>{part}</article><footer>End</footer>") == "Kept"


def test_names_beside_articles():
    page = '<div class="site-header">lost</div><div class="post-header"><h1>Title</h1></div><h2 id="search">Search</h2><div id="main-menu">lost</div>'
    assert page_text.main_text(page) == "Title\nSearch"


def test_records_with_wide_ids_and_many_files(spark):
    for ids in ([], [1, 65535], [1, 65536, 2**32 - 1]):
        data = np.array(ids, "<u4").tobytes()
        framed = token_records.frame(3, data)
        assert [bytes(again) for _, _, again in token_records.frames(framed)] == [data]
        assert len(framed) == 26 + len(ids) * (4 if max(ids, default=0) > 65535 else 2)
    # Spark pads part numbers to five digits, so names alone would put the last file first.
    index = spark.createDataFrame([(1, "part-99999-x.txt", 0, 5), (2, "part-100000-x.txt", 0, 7), (3, "part-100001-x.txt", 0, 1)],
                                  "doc_id long, file string, offset long, n_tokens long")
    assert {r.doc_id: r.start for r in token_records.record_positions(index).collect()} == {1: 0, 2: 5, 3: 12}


def test_tables_without_rows_are_written(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    written = sharding.write_shards(none, f"{tmp_path}/shards")
    assert written.collect() == [] and written.columns == [*none.columns, "shard", "shard_bytes"]
    token_records.write_records(none, token_records.read_model(name="word_bpe_49k.json"), f"{tmp_path}/data")
    assert token_records.build_index(spark, f"{tmp_path}/data", f"{tmp_path}/index").collect() == []

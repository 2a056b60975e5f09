"""Rules and path templates of the address filter."""

import re

import pytest

from revline.llm import url_filter

RULED = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULED if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULED.get(rule)


@pytest.fixture(scope="module")
def urls():
    """Made-up addresses."""
    odd = [None, "", "example.com/en/", "://", "http://", "http://COM", "http://com/", "https://Example.com/en/1", "x://a://net/es/",
           "http://www.example.com/en/x?y=/fr/", "http://a.www.example.com/en/", "http://xexample.com/en/", "http://a.net/es", "http://a.net?/es/",
           "http://a.net/ES/", "http://É.net/fr/\n1#x", "//a.net/es/", "http://a.net:80/es/1", "http://a.net//es/"]
    return odd + odd[:3] + [f"http://b.net/{lang}/{i}" for lang in ("en", "de", "es", "fr") for i in range(30)]


def test_rules(spark, urls):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = url_filter.judge_urls(pages.repartition(3)).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path, rule, verdict = expected(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        # No template of these hosts is mostly unwanted apart from those that the rules block.
        assert row.verdict == (verdict or "allow")


def test_templates_keep_branches_that_differ(spark):
    """Made-up sites: one section of spam with changing page numbers, one blog of even quality, one small site."""
    rows = [("a", f"/shop/{i}/buy", 1, int(i % 10 > 0)) for i in range(60)]
    rows += [("a", f"/{part}/{i}", 1, 0) for part in ("news", "help") for i in range(40)]
    rows += [("b", f"/{part}/{i}/x/y/z/z", 2, i % 2) for part in ("one", "two") for i in range(30)]
    rows += [("c", "/x/1", 1, 1), ("c", "", 1, 0), ("c", "/", 1, 0)]
    urls = spark.createDataFrame(rows, "host string, path string, judged long, unwanted long")
    found = {(r.host, r.path): r.template for r in url_filter.path_templates(urls).collect()}
    assert len(found) == len(rows)
    assert found["a", "/shop/3/buy"] == "/shop/*/*"
    assert {found["a", f"/{p}/7"] for p in ("news", "help")} in ({"/*/*"}, {"/news/*", "/help/*"})
    assert {t for (h, _), t in found.items() if h == "b"} == {"/*/*/*/*/**"}
    assert (found["c", "/x/1"], found["c", ""]) == ("/*/*", "")


def test_unknown_pages_follow_their_template(spark):
    rules = (url_filter.Rule("block", "a.org", "/shop/1"),)
    urls = [f"http://a.org/shop/{i}" for i in (*range(100, 180), 2, 3)] + [f"http://a.org/news/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert found["http://a.org/shop/2"].verdict == "block" and found["http://a.org/shop/2"].rule is None
    assert found["http://a.org/news/2"].verdict == "allow"


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []

"""Extract the main text of web pages with one style tree per site.

The pages of a host are merged into one tree of page branches. A branch's importance is
the entropy of what different pages hold there, of its text or of its layout, whichever is
higher: branches that say the same in the same layout on every page are template, branches
that differ are content. Each page then loses its branches of
low importance, besides those whose element or class names their purpose (menus,
adverts, comments and the like).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.session import scratch_path, ship_package

#: Elements without running text, or whose text is not the page's own.
SKIPPED = frozenset("head nav footer aside form script style noscript template iframe object svg button select "
                    "textarea dialog menu canvas audio video".split())
#: Words in the class, id or role of a container that name its purpose on a page.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommended|related|replies|search|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Names that belong to the text itself, such as the header of a post.
OWN = re.compile(r"(?:^|\s)(?:article|content|entry|post|story)[_-]\S+", re.I)
#: Whole names of containers within an article that are not part of it.
FOREIGN = re.compile(r"(?:^|\s)(?:ad|ads|advert|advertisement|comments?|disqus_thread|newsletter|sharing|sidebar|sponsored)(?:$|\s)", re.I)
BLOCKS = frozenset("address article blockquote body br caption center dd details div dl dt fieldset figcaption figure "
                   "h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
BRANCHES = frozenset("article blockquote body center details div dl figure header main ol section table ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>""", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
TEXT_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr br hr".split())


def blocks(html: str) -> Iterator[tuple[str, bool, str]]:
    """(branch, whether inside the article, text) of every block that is not skipped by its element or purpose."""
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # name, branch, dropped, in article
    parts: list[str] = []
    at = 0
    for token in TOKEN.finditer(html + "<hr>"):
        if not stack[-1][2]:
            parts.append(html[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name not in BLOCKS and name not in SKIPPED and name not in ("td", "th"):
            # Within a dropped element those of the same name are counted, so that its own end is found.
            if name and not token["close"] and name not in EMPTY and (
                    stack[-1][2] and stack[-1][0] == name or _judged(name, token["rest"], stack[-1][3])[1]):
                stack.append((name, stack[-1][1], True, stack[-1][3]))
            elif token["close"] and name == stack[-1][0]:
                stack.pop()
            continue
        if name in ("td", "th"):
            parts.append(" ")
            continue
        text = " ".join(unescape("".join(parts)).split())
        parts = []
        if text and not stack[-1][2]:
            yield stack[-1][1], stack[-1][3], text
        if token["close"]:
            if name not in ("p", "li", "br") or stack[-1][0] == name:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack):]
        elif name not in EMPTY and not token["rest"].endswith("/"):
            while stack[-1][0] in ("p", "li") and name in (stack[-1][0], "article", "footer", "nav", "aside"):
                stack.pop()
            inside = stack[-1][3] or name in ("article", "main")
            label, foreign = _judged(name, token["rest"], inside)
            drop = stack[-1][2] or name in SKIPPED or foreign or name == "header" and not inside
            branch = f"{stack[-1][1]}/{name}{label}" if name in BRANCHES else stack[-1][1]
            if name in BRANCHES or name in SKIPPED or drop or name in ("p", "li"):
                stack.append((name, branch, drop, inside))


def _judged(name: str, attributes: str, inside: bool) -> tuple[str, bool]:
    """The classes as part of a branch name, and whether the element is hidden or named as something beside the text.

    Only containers are judged by name, never headings, paragraphs and the like. Within an article a name counts only if it
    is one of the few that can't be a subject of the text.
    """
    if not attributes:
        return "", False
    held = {key.lower(): a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes)}
    label = f".{held['class']}" if "class" in held else ""
    if "hidden" in held or held.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none", held.get("style", ""), re.I):
        return label, True
    if name in TEXT_PARTS or name in ("body", "html", "article", "main"):
        return label, False
    names = [held[key] for key in ("class", "id", "role") if held.get(key)]
    if inside:
        return label, any(FOREIGN.search(n) for n in names)
    return label, any(PURPOSE.search(OWN.sub(" ", n)) for n in names)


def layouts(found: list[tuple[str, bool, str]]) -> dict[str, list[str]]:
    """For every branch of a page's blocks, its texts (as empty names) and inner branches in their order."""
    held: dict[str, list[str]] = {}
    last = ""
    for branch, _, _ in found:
        held.setdefault(branch, []).append("")
        inner = branch
        while inner and not f"{last}/".startswith(f"{inner}/"):
            outer, _, name = inner.rpartition("/")
            held.setdefault(outer, []).append(name)
            inner = outer
        last = branch
    return held


def main_text(html: str | None, template: frozenset[str] | set[str] = frozenset()) -> str:
    """Text of the page's article, or of its body without one, without the site's ``template`` branches."""
    found = list(blocks(html or ""))
    article = any(inside for _, inside, _ in found)
    return "\n".join(text for branch, inside, text in found if inside == article and branch not in template)


def site_templates(pages: DataFrame, *, importance: float = 0.2, article_doubt: float = 5.0) -> DataFrame:
    """Branches of low importance for each host: columns ``host`` and ``template`` (an array of branches).

    ``pages`` has ``host`` and ``html``. Pages with the same text count once, and within the
    article those with the same article, whatever stands around it. So an article that is
    repeated does not make its own parts a template. Importance is on a scale where 1 means
    that all pages differ.

    Few pages may agree by chance or as copies, so a branch's importance is that of its n pages
    and of some imagined ones that all differ. Their number is the ratio of text that the site's
    repeated branches hold to the text that would be left without them: two pages are enough to tell a short
    menu, and no number of pages makes all of their text a template. Within an article it is
    ``article_doubt`` times that ratio plus one.

    A branch is judged without those inside it, which have
    their own importance. The article itself and the page's body are never template. Hosts are
    summed up in parts before they are brought together, so a very large site is no burden for
    one task.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("array<struct<branch: string, inside: boolean, kind: string, page: long, value: long, size: long>>")
    def branches(html: pd.Series) -> pd.Series:
        def of(page):
            found = list(blocks(page or ""))
            # What tells pages apart: all text for branches outside the article, the article's for those inside.
            pages = [hash_text("\n".join(t for _, i, t in found if i or not inside)) for inside in (False, True)]
            texts: dict[tuple[str, bool], list[str]] = {}
            for branch, inside, text in found:
                fixed = branch.rpartition("/")[2].split(".")[0] in ("", "body", "article", "main")
                texts.setdefault(("" if fixed else branch, inside), []).append(text)
            order = layouts(found) if any(b for b, _ in texts) else {}
            return [{"branch": b, "inside": i, "kind": kind, "page": pages[i], "value": hash_text("\n".join(value)), "size": size}
                    for (b, i), t in texts.items()
                    for kind, value, size in (("text", t, sum(map(len, t))), ("layout", order[b] if b else [], 0))]
        return html.map(of, na_action=None)

    rows = pages.select("host", F.explode(branches("html")).alias("b")).select("host", "b.*").distinct()
    same = rows.groupBy("host", "branch", "inside", "kind", "value", "size").agg(F.count("*").alias("n"))
    spread = same.groupBy("host", "branch", "inside", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"), F.sum(F.col("n") * F.col("size")).alias("size")) \
        .withColumn("spread", 1 - F.coalesce(F.try_divide("repeats", F.col("pages") * F.log("pages")), F.lit(0.0)))
    judged = spread.groupBy("host", "branch", "inside").agg(
        F.max("pages").alias("pages"), F.max("spread").alias("spread"), F.sum("size").alias("size"))
    repeated = (F.col("branch") != "") & (F.col("spread") < importance)
    sites = judged.groupBy("host", "inside").agg(
        F.coalesce(F.sum(F.when(repeated, F.col("size"))), F.lit(0)).alias("gone"), F.sum("size").alias("all"),
        F.collect_list(F.when(repeated, F.struct("branch", "pages", "spread"))).alias("found"))
    ratio = F.coalesce(F.try_divide("gone", F.col("all") - F.col("gone")), F.lit(float("inf")))
    sites = sites.withColumn("doubt", F.when(F.col("inside"), (ratio + 1) * article_doubt).otherwise(ratio))
    # (pages * spread + doubt) / (pages + doubt) < importance, without the division.
    low = F.filter("found", lambda b: b["pages"] * (importance - b["spread"]) > F.col("doubt") * (1 - importance))
    return sites.groupBy("host").agg(F.flatten(F.collect_list(low["branch"])).alias("template")).where(F.size("template") > 0)


def hash_text(text: str) -> int:
    """A stable 64-bit number for a text; the same on every worker."""
    from hashlib import blake2b
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` added or replaced: the main text, blocks joined by line feeds; empty without any.

    Null pages have an empty text. Pages whose address is null or has no host are judged as one site.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    path = scratch_path(spark, "site-templates")
    # Written first, so that its size is known when the join with the pages is planned.
    site_templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))).write.parquet(path)
    known = spark.read.parquet(path).withColumnsRenamed({"host": "_host", "template": "_template"})

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set(() if b is None else b)) for h, b in zip(html, template)], dtype=object)

    return pages.withColumn("_host", host).join(known, "_host", "left") \
        .withColumn("text", text(html_col, "_template")).drop("_host", "_template")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Judge page addresses: by given rules first, else by what is known of pages with the same kind of path.

Each host gets a tree of path templates, built level by level. A path segment keeps a branch of its
own where its pages are judged clearly unlike those beside it; segments seen too rarely
to tell (page numbers, titles) and those that look like their neighbours are merged into the
wildcard ``*``. A template is rejected when enough of its judged pages are unwanted.

Addresses are counted before they are shuffled, so one host may hold any share of them; only the
branches that keep their names and the rejected templates are joined back.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.session import scratch_path


class Rule(NamedTuple):
    """Fits a host and all its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, in small ASCII letters, and the path; both empty if there is none."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def ruling(rules: tuple[Rule, ...], host: Column, path: Column, field: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), -len(r.host)))
    return F.coalesce(*[F.when(r.fits(host, path), getattr(r, field)) for r in longest_first], F.lit(None).cast("string"))


def _segment(level: int) -> Column:
    """The path's segment at ``level``, from 0; null behind its end."""
    return F.get(F.split(F.regexp_replace("path", "^/", ""), "/"), F.lit(level))


def own_branches(rows: DataFrame, level: int, least: int, z: float) -> DataFrame:
    """``host, template, segment`` of the segments whose pages are judged unlike those beside them.

    Two shares of unwanted pages differ if they lie more than ``z`` standard errors apart. Segments
    with under ``least`` judged pages never do.
    """
    children = (rows.withColumn("segment", _segment(level)).where("segment is not null")
                .groupBy("host", "template", "segment").agg(F.sum("judged").alias("n"), F.sum("unwanted").alias("bad")))
    beside = children.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    rest, share = F.col("all_n") - F.col("n"), F.col("all_bad") / F.col("all_n")
    gap = F.abs(F.col("bad") / F.col("n") - (F.col("all_bad") - F.col("bad")) / rest)
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / rest))
    return (children.where(F.col("n") >= least).join(beside, ["host", "template"])
            .where(rest > 0).where(gap > z * error).select("host", "template", "segment"))


def path_templates(urls: DataFrame, *, levels: int = 4, least: int = 5, z: float = 2.5) -> DataFrame:
    """``urls`` with ``template``: each path with merged segments as ``*``.

    ``urls`` has ``host, path, judged, unwanted``: how many pages of an address are judged, and how many of
    them unwanted. Segments behind the first ``levels`` count as one, written ``**``. An empty path has an empty template.
    """
    spark = urls.sparkSession
    rows = urls.withColumn("template", F.lit(""))
    for level in range(levels):
        # Written, so that each level reads the branches of those above instead of working them out again.
        store = scratch_path(spark, f"url-branches-{level}")
        own_branches(rows, level, least, z).write.parquet(store)
        own = spark.read.parquet(store).withColumn("own", F.lit(True))
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*")))
        rows = (rows.withColumn("segment", F.when(F.col("path") != "", _segment(level)))
                .join(own, ["host", "template", "segment"], "left")
                .withColumn("template", F.concat("template", step)).select(*urls.columns, "template"))
    deeper = F.when(_segment(levels).isNotNull(), "/**").otherwise("")
    return rows.withColumn("template", F.concat("template", deeper))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "page_id", url_col: str = "url",
               purity: float = 0.5, doubt: float = 5.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity``: one row per page.

    A page that no rule fits is blocked if its template's share of pages that the rules block, with ``doubt``
    wanted pages added to it, reaches ``purity``; else it is allowed. Null addresses and those
    without ``://`` have an empty host and path and are allowed. Repeated pages each count and each keep their row.
    No other column is read.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    at = F.col("host"), F.col("path")
    rows = rows.withColumns({"rule": ruling(rules, *at, "name"), "ruled": ruling(rules, *at, "verdict")})
    counted = (rows.groupBy("host", "path")
               .agg(F.count("*").alias("judged"), F.count_if(F.col("ruled") == "block").alias("unwanted")))
    templates = path_templates(counted)
    store = scratch_path(spark, "url-templates")
    templates.select("host", "path", "template", "judged", "unwanted").write.parquet(store)
    templates = spark.read.parquet(store)
    share = (F.sum("unwanted") / (F.sum("judged") + doubt)).alias("purity")
    judged = templates.groupBy("host", "template").agg(share)
    known = templates.join(judged, ["host", "template"]).select("host", "path", "template", "purity")
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= purity, "block").otherwise("allow"))
    return (rows.join(known, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))

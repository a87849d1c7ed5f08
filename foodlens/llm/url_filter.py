"""Allow and block lists for URLs that see through redirects.

A rule names a host and a path prefix and covers the host's subdomains; the
longest rule that fits decides.  Pages that no rule covers follow their aliases:
a page, the canonical link and refresh target it declares, known redirects, and
the address left without scheme, fragment and tracking parameters name the same
document.  Connected components over these edges carry a block to every alias,
unless the page itself or one of its aliases is explicitly allowed.  Rules judge an
alias whether or not it is a row of the pages.  Everything else is allowed.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule and
have no alias.  Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from foodlens.llm.components import components
from foodlens.llm.staging import staged

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["'][^"'>]*?url\s*=\s*([^"'\s>;]+)"""
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*(?:&|$)"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^?#]*)", 1)
    return _lower(F.regexp_extract(rest, r"^([^/]*)", 1)), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def normal_address(url: Column) -> Column:
    """A URL without scheme, fragment and tracking parameters; null without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]+$", "")
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, query))


def _absolute(link: Column, page: Column) -> Column:
    """A link as written in HTML as an address; relative ones are read against the page."""
    link = F.regexp_replace(link, "(?i)&(?:amp|#0*38|#x0*26);", "&")
    root = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (F.when(link == "", F.lit(None)).when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^([^/]*)", 1), link))
            .when(link.startswith("/"), F.concat(root, link))
            .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), link)))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), else null; ``rules`` are a
    verdict, a host and a path each."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, at, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fit = ((host == at) | host.endswith("." + at)) & path.startswith(prefix)
        fits = F.when(fit, F.struct(F.lit(at + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None,
               key: str = "page_id", url: str = "url", html: str | None = "html") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``redirects`` may add known redirects as a table of ``source`` and ``target``
    URLs.
    """
    address = F.col("url")
    links = [F.regexp_extract(F.coalesce(F.col(html), F.lit("")), p, 1) for p in (CANONICAL, REFRESH)] if html else []
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).cast("string").alias("url"), F.array(*links).alias("links"))
    host, path = host_and_path(address)
    rows = staged(rows.select(
        "page_id", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("fit"),
        normal_address(address).alias("address"),
        F.transform("links", lambda x: normal_address(_absolute(x, address))).alias("links")))
    edges = rows.select(F.col("address").alias("source"), F.explode("links").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select(
            normal_address(F.col("source")).alias("source"), normal_address(F.col("target")).alias("target")))
    edges = edges.where("source is not null and target is not null and source != target")
    groups = components(edges.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b")))
    node = F.xxhash64("address").alias("node")
    rows = rows.withColumn("node", node).join(groups, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node"))
    # Every address with an alias is an end of an edge; many of them were never crawled.
    ends = edges.select(F.explode(F.array("source", "target")).alias("address")).distinct()
    fit = rule_for(*host_and_path(F.concat(F.lit("://"), F.col("address"))), rules)
    ruled = (ends.select(node, fit.alias("fit")).where("fit is not null").join(groups, "node").groupBy("component_id")
             .agg(F.max(F.col("fit.verdict") == "allow").alias("allowed")))
    inherited = F.when(~F.col("allowed"), "block").otherwise("allow")
    return rows.join(ruled, "component_id", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", inherited).alias("verdict"))

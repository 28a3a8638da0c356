"""Blocking pages by URL rules that also hold for a page's other addresses.

A rule names a host and the start of a path and fits the host's subdomains too;
the longest rule that fits decides.  Pages without a rule take the decision of the
addresses they are equivalent to: those they redirect to, name as canonical, or
differ from only in ways that sites redirect (scheme, ``www.``, tracking
parameters, fragment, closing slash).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

# Query parameters that only track where a visitor came from.
_TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``, or null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*fits)


def address(url: Column) -> Column:
    """A url without the differences that sites redirect; null without ``://``."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), rf"(?<=[?&]){_TRACKING}(?:&|$)", "")
    query = F.regexp_extract(bare, r"(?s)\?(.+?)&?$", 1)
    plain = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/$", ""),
                     F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.contains("://"), plain)


def resolved(link: Column, url: Column) -> Column:
    """``link`` as an absolute url, read on the page at ``url``; null if it is empty, or relative and the page has no address."""
    site, path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    full = (
        F.when(link == "", None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(site == "", None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(site, folder, link)))

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(path_of(full), r"/(\.\.?)$", "/$1/"), "/")
    plain = F.array_join(F.reduce(parts, F.array().cast("array<string>"), step), "/")
    return F.when(path_of(full).contains("/."), F.concat(
        F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0), plain, F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1))).otherwise(full)


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``address``.  A page's own rule decides.  Else, if a rule
    allows any equivalent address the page is allowed; else, if a rule blocks one,
    it is blocked; else it is allowed.  Null html has no links, and pages
    without a url are allowed.
    """
    judged = pages.select("page_id", "url", "html").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address(F.col("url")).alias("address"),
        F.array(*[resolved(F.regexp_extract("html", link, 1), F.col("url")) for link in (_CANONICAL, _REFRESH)]).alias("links"))
    found = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    links = judged.select(F.explode("links").alias("url"), F.col("address").alias("a"))
    links = links.withColumn("b", address(F.col("url"))).where("a != b")
    # Link targets need not be pages of the corpus, but rules decide on them too; an empty path is the site's first page.
    path = F.when(path_of(F.col("url")) == "", "/").otherwise(path_of(F.col("url")))
    targets = links.select(F.col("b").alias("address"), matching_rule(host_of(F.col("url")), path, rules)["verdict"].alias("verdict"))
    decided = found.select("address", F.col("found.verdict").alias("verdict")).union(targets).where("verdict IS NOT NULL")
    # 'allow' comes before 'block', so the least decision gives it precedence.
    decided = decided.groupBy("address").agg(F.min("verdict").alias("verdict"))
    classes = connected_components(links.select("a", "b"), "url-aliases").withColumnsRenamed(
        {"node": "address", "component": "class"})
    of_class = decided.join(classes, "address").groupBy("class").agg(F.min("verdict").alias("of_class"))
    aliases = classes.join(of_class, "class").select("address", "of_class")
    spread = decided.join(aliases, "address", "full").select(
        "address", F.coalesce("of_class", "verdict").alias("inherited"))
    return found.join(spread, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit(ALLOW)).alias("verdict"), "address")

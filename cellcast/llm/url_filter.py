"""Allow and block rules for web pages that also reach a page's aliases, with DataFrame functions only.

Addresses that redirect to one another, or that name the same canonical
address, lead to the same page. They form a graph over all pages, and a block
decision for one address of a connected component holds for all the others,
unless a rule allows them explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components
from cellcast.llm.tables import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)"
# Query parameters that only track where a visitor came from.
_TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def _text(column: F.Column) -> F.Column:
    return F.coalesce(column, F.lit(""))


def url_host(url: F.Column) -> F.Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_text(url), _PARTS, 1), _UPPER, _UPPER.lower())


def url_path(url: F.Column) -> F.Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(_text(url), _PARTS, 2)


def url_node(url: F.Column) -> F.Column:
    """A number for the page an address leads to, null for what is no address.

    Scheme, www., fragment, tracking parameters and a final slash make no difference.
    """
    query = F.regexp_replace(F.regexp_extract(F.regexp_extract(_text(url), _PARTS, 3), r"^(\?[^#]*)", 1), _TRACKING, "")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    page = F.concat(host, F.regexp_replace(url_path(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(host != "", F.xxhash64(page))


def alias_links(pages: DataFrame, *, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(url, target) of every canonical link and immediate redirect in the pages' own mark-up.

    Targets without a scheme are read relative to the page's host.
    """
    tag = lambda pattern: F.regexp_extract(_text(F.col(html_column)), pattern, 0)
    canonical = F.regexp_extract(tag(r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>"), r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>"), r"(?i)\burl=[\"']?([^\"'\s>]+)", 1)
    site = F.regexp_extract(_text(F.col(url_column)), r"(?s)^(.*?://[^/?#]*)", 1)
    target = F.col("target")
    return (pages.select(F.col(url_column).alias("url"), site.alias("site"), F.explode(F.array(canonical, refresh)).alias("target"))
            .where("target != ''")
            .select("url", F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
                    .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                    .otherwise(F.concat("site", F.lit("/"), F.regexp_replace("target", "^/", ""))).alias("target")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], *, redirects: DataFrame | None = None,
               id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id_column, host, path, rule, verdict) of every page.

    ``rules`` are (verdict, host, path): one fits its host and all subdomains,
    if the page's path starts with the rule's; the longest decides, and of
    equally long ones the first. Pages without a rule are blocked if any
    address of theirs is blocked by a rule, and else allowed. Addresses are the
    same page's if canonical links, immediate redirects or ``redirects`` (url,
    target) connect them over any number of steps. Null addresses and those
    without :// have an empty host and no aliases.
    """
    def judge(addresses: DataFrame, url: str, *kept: str) -> DataFrame:
        host, path = F.col("host"), F.col("path")
        rule = F.lit(None).cast("struct<rule:string,verdict:string>")
        for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
            fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
            rule = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rule)
        return (addresses.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                                 url_node(F.col(url)).alias("node"))
                .withColumn("own", rule).select(*kept, "host", "path", "node", "own.rule", "own.verdict"))

    judged = stored(judge(pages, url_column, id_column))
    links = alias_links(pages, url_column=url_column, html_column=html_column)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = stored(links)
    # Many addresses that links name are no pages of the table, and rules hold for them too.
    named = judge(links.select(F.explode(F.array("url", "target")).alias("address")), "address")
    groups = connected_components(links.select(url_node(F.col("url")).alias("a"), url_node(F.col("target")).alias("b")))
    blocked = (judged.select("node", "verdict").union(named.select("node", "verdict"))
               .where("verdict = 'block' and node is not null").select("node").distinct())
    reached = (blocked.join(groups, "node").select("component").distinct()
               .join(groups, "component").select("node").union(blocked).distinct().withColumn("reached", F.lit(True)))
    return (judged.join(reached, "node", "left")
            .select(id_column, "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("reached"), "block"), F.lit("allow")).alias("verdict")))

"""Filtering of URLs by rules that also reach their aliases.

A blocked page is often reachable under other addresses. Redirects and canonical
links say which addresses stand for one page; their connected components are
found across the cluster. A decision for one address of a component holds for all
those that no rule names, and a rule that allows one outweighs rules that block
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import stored
from quizlake.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"
_QUOTED = r"""["']?([^"'\s>]+)"""
_CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def plain_address(url: Column) -> Column:
    """The address without what a server does not tell apart: scheme, case of the host, fragment, tracking parameters and a last slash."""
    query = F.regexp_extract(url, r"(?s)^[^#?]*\?([^#]*)", 1)
    told = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(f"^({TRACKING})(=|$)")), "&")
    place = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""))
    return F.when(url.contains("://"), F.concat(place, F.when(told != "", F.concat(F.lit("?"), told)).otherwise(F.lit("")))).otherwise(url)


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target``: canonical links and immediate redirects that pages declare in their markup."""
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), rf"(?i)\bhref\s*=\s*{_QUOTED}", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), rf"(?i)\burl\s*=\s*{_QUOTED}", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    found = pages.select(url.alias("source"), site.alias("site"), F.explode(F.array(canonical, refresh)).alias("target"))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select("source", F.when(target.startswith("//"), F.concat(F.lit("https:"), target)).when(target.startswith("/"), F.concat("site", target))
                        .otherwise(target).alias("target")).filter("source is not null and target like '%://%'")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule for each distinct ``url`` that has one.

    A url is looked up under each domain that its host belongs to, and there under
    as many starts of its path as the domain's rules have lengths, so long lists
    of rules are joined by equality.
    """
    size = F.char_length("path")
    heads = rules.select(F.col("host").alias("_domain"), size.alias("size")).distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .select("url", "path", F.explode(domains).alias("domain")).join(heads, F.col("domain") == F.col("_domain"))
             .filter(size >= F.col("size")).select("url", "domain", F.substring("path", F.lit(1), F.col("size")).alias("head")))
    named = rules.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.min("verdict").alias("verdict"))  # allow before block
    rule = F.concat("_host", "_path")
    return (asked.join(named, (F.col("domain") == F.col("_host")) & (F.col("head") == F.col("_path")))
            .groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), F.char_length(rule)).alias("best")).select("url", "best.*"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url", result: str = "filter") -> DataFrame:
    """Add the struct ``result``: ``host``, ``path``, ``rule`` and ``verdict`` of every row's url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits urls of its host and all its subdomains whose path starts with the
    rule's; the longest wins, and allow wins if both verdicts stand for one rule.
    ``links`` has ``source`` and ``target``: urls that lead to the same page. A url
    without a rule takes the verdict of its aliases: allow if a rule allows one of
    them, else block if a rule blocks one, else allow.

    All rows and columns stay; a column named like ``result`` is replaced. Rows
    with a null url, or one without ``://``, have an empty host and path and no
    rule. Repeated rows are judged alike; links with a null are left out.
    """
    links = stored(links.filter("source is not null and target is not null").select("source", "target").distinct(), "url-links")
    urls = pages.select(F.col(url_col).alias("url")).unionByName(links.select(F.col("source").alias("url"))).unionByName(
        links.select(F.col("target").alias("url"))).filter("url is not null").distinct()
    ruled = fitting_rules(urls, rules)
    # Few urls have aliases, so only links between different addresses make the graph.
    groups = connected_components(links.select(plain_address(F.col("source")).alias("a"), plain_address(F.col("target")).alias("b"))).select(
        F.col("id").alias("_address"), "component")
    known = stored(urls.join(ruled.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left").drop("_url")
                   .withColumn("address", plain_address(F.col("url"))).join(groups, F.col("address") == F.col("_address"), "left")
                   .select("url", "rule", "verdict", F.coalesce("component", "address").alias("page")), "url-rules")
    # "allow" comes before "block".
    shared = known.filter("verdict is not null").groupBy(F.col("page").alias("_page")).agg(F.min("verdict").alias("shared"))
    judged = known.join(shared, F.col("page") == F.col("_page"), "left").select(
        F.col("url").alias("_judged"), F.col("rule").alias("_rule"), F.coalesce("verdict", "shared").alias("_verdict"))
    given = F.struct(*(F.col(c) for c in pages.columns if c != result)).alias("row")
    url = F.col("row")[url_col]
    return (pages.select(given).join(judged, url == F.col("_judged"), "left")
            .select("row.*", F.struct(host_of(url).alias("host"), path_of(url).alias("path"), F.col("_rule").alias("rule"),
                                      F.coalesce("_verdict", F.lit("allow")).alias("verdict")).alias(result)))

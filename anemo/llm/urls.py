"""URL rules that follow redirects: a blocked address stays blocked under its other names.

Addresses are linked by the redirects and canonical links that pages declare, and
by spellings that servers treat as one. Connected components of that graph are
aliases of one page; a block of any member holds for all that no rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .store import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One tag each; the address is taken from the tag found. A tag ends at the next one, so unclosed tags are read once.
CANONICAL_TAG = r"(?i)<link\s[^<>]*?rel\s*=\s*[\"']?canonical[\"'\s/>][^<>]*+"
REFRESH_TAG = r"(?i)<meta\s[^<>]*?http-equiv\s*=\s*[\"']?refresh[\"'\s/>][^<>]*+"
HREF = r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """One name for spellings that lead to the same page: scheme, fragment, tracking and last slash aside."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^=&]*|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    path = F.regexp_replace(path_of(url), "/$", "")
    return F.concat(host_of(url), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _absolute(link: Column, base: Column) -> Column:
    """``link`` as a browser resolves it on the page at ``base``, without dot segments."""
    scheme = F.regexp_extract(base, "^[^:]*", 0)
    site = F.concat(scheme, F.lit("://"), host_of(base))
    folder = F.regexp_extract(path_of(base), "^.*/", 0)
    return (F.when(link == "", None).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def declared_links(pages: DataFrame) -> DataFrame:
    """(url, target) for the canonical link and the redirect that each page's html declares."""
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1)
    targets = pages.where(F.instr("url", "://") > 0).select("url", F.explode(F.array(canonical, refresh)).alias("link"))
    return targets.where("link <> ''").select("url", _absolute(F.col("link"), F.col("url")).alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest of the rules (host, path, verdict) that fit each distinct url.

    A rule fits its host and all subdomains of it where the url's path begins with
    the rule's. Equally long rules: allow goes first. Urls without a rule are absent.
    """
    parts = urls.select("url").distinct().withColumns({"_host": host_of(F.col("url")), "_path": path_of(F.col("url"))})
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (parts.select("url", "_path", F.explode(suffixes).alias("host")).join(rules, "host")
               .where(F.startswith("_path", "path")))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule")))
    return (fitting.groupBy("url").agg(best.alias("best"))
            .select("url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, alias_of_blocked) for pages (page_id, url, html).

    A page's own rule decides. Without one, the page is blocked if any alias of its
    address is blocked by a rule, else allowed. ``redirects`` (url, target) adds links
    a crawler has followed. Null urls and urls without ``://`` have an empty host and
    path, no rule and no alias: they are allowed. Repeated rows are judged alike;
    other columns are ignored.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = written(links, "url-links")
    known = pages.select("url").unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url")))
    ruled = written(match_rules(known.where(F.instr("url", "://") > 0), rules), "url-rules")
    edges = links.select(alias_key(F.col("url")).alias("src"), alias_key(F.col("target")).alias("dst"))
    groups = connected_components(edges)
    blocked = ruled.where("verdict = 'block'").select(alias_key(F.col("url")).alias("node")).distinct()
    member = F.coalesce("component", "node")
    blocked_groups = blocked.join(groups, "node", "left").select(member.alias("group")).distinct()
    judged = (pages.select("page_id", "url").withColumn("node", F.when(F.instr("url", "://") > 0, alias_key(F.col("url"))))
              .join(ruled, "url", "left").join(groups, "node", "left").withColumn("group", member)
              .join(blocked_groups.withColumn("blocked", F.lit(True)), "group", "left"))
    alias = F.col("rule").isNull() & F.col("blocked").isNotNull()
    return judged.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                         F.coalesce("verdict", F.when(alias, "block"), F.lit("allow")).alias("verdict"),
                         alias.alias("alias_of_blocked"))

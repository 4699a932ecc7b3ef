"""Allows and blocks pages by URL rules, and carries blocks over to other addresses of the same page.

Redirects and canonical links make addresses equivalent. A block of one address holds for all it is linked with,
however long the chain, but for those that a rule allows. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.llm.tables import Scratch, pack

# Tags end before the next one begins, so a page of unclosed tags is still searched in one go.
CANONICAL = r"(?i)<link\b(?=[^<>]*\brel\s*=\s*[\x22\x27]?canonical\b)[^<>]*\bhref\s*=\s*[\x22\x27]?([^\x22\x27\s<>]+)"
REFRESH = r"(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*[\x22\x27]?refresh\b)[^<>]*\burl\s*=\s*[\x22\x27]?([^\x22\x27\s<>]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: str) -> F.Column:
    """What stands between ``://`` and the path, A to Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def url_path(url: str) -> F.Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects in ``html`` as (``source``, ``target``) addresses.

    Relative addresses are completed by ``url``; their dot segments stay as they are. Pages without ``url`` or
    ``html`` have no links.
    """
    found = pages.select("url", F.explode(F.array(*[F.regexp_extract("html", p, 1) for p in (CANONICAL, REFRESH)])).alias("to"))
    found = found.filter("to <> ''").withColumn("to", F.replace("to", F.lit("&amp;"), F.lit("&")))
    return found.select(F.col("url").alias("source"), F.expr(r"""case
        when contains(to, '://') then to
        when startswith(to, '//') then concat(substring_index(url, '//', 1), to)
        when startswith(to, '/') then concat(regexp_extract(url, '^[^/]*//[^/?#]*', 0), to)
        when startswith(to, '?') then concat(regexp_extract(url, '^[^?#]*', 0), to)
        when to rlike '^(#|[A-Za-z][A-Za-z0-9+.-]*:)' then null
        else concat(regexp_extract(url, '^[^/]*//[^/?#]*(?:[^?#]*/)?', 0), if(url rlike '^[^/]*//[^/?#]*/', '', '/'), to) end""").alias("target")).dropna()


def _address(url: str) -> F.Column:
    """Number of an address: http and https are one, what follows # doesn't count."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.xxhash64(url_host(url), url_path(url), query)


def _with_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (``host``, ``path``) that a rule fits, with the ``best`` one.

    Every host looks for its own name and those above it, then for the beginnings of its path that are as long as
    some rule's, so both are joins on equality however many rules there are.
    """
    ruled = rules.groupBy(F.col("host").alias("above")).agg(F.collect_set(F.char_length("path")).alias("lengths"))
    above = "transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))"
    hosts = places.select("host").distinct().select("host", F.explode(F.expr(above)).alias("above")).join(ruled, "above")
    tried = places.distinct().join(hosts, "host").select("host", "path", "above", F.explode("lengths").alias("n"))
    tried = tried.filter("n <= char_length(path)").withColumn("start", F.expr("left(path, n)"))
    ranked = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), F.struct(
        F.expr("char_length(host) + char_length(path)").alias("size"), F.char_length("host").alias("host_size"),
        F.expr("verdict = 'allow'").alias("allowed"), F.concat("host", "path").alias("rule")).alias("rank"))
    return tried.join(ranked, ["above", "start"]).groupBy("host", "path").agg(F.max("rank").alias("best"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` have a ``host``, the beginning of a ``path`` and a ``verdict``, allow or block. A rule fits its host and
    all below it; the longest one wins, between equals the one with the longer host, then the one that allows.
    ``links`` are pairs of equivalent addresses (``source``, ``target``), such as ``page_links`` and logged redirects;
    targets need not be among the pages. A page without a rule is blocked if any address it is linked with, over any
    number of links, is blocked by a rule; else it is allowed.

    Returns ``row`` (the columns of ``pages``), ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. Null and
    malformed addresses have an empty host and path and are allowed. Repeated rows and null ids are judged like any other.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    ends = [F.struct(_address(c).alias("address"), url_host(c).alias("host"), url_path(c).alias("path")) for c in ("source", "target")]
    linked = scratch.save(links.filter("contains(source, '://') and contains(target, '://')").select(
        ends[0].alias("x"), ends[1].alias("y")).filter("x.address <> y.address"))
    judged = pack(pages).withColumns({"address": _address("row.url"), "host": url_host("row.url"), "path": url_path("row.url")})
    nodes = linked.select(F.explode(F.array("x", "y")).alias("end")).select("end.*").distinct()
    places = judged.select("host", "path").union(nodes.select("host", "path"))
    best = scratch.save(_with_rule(places, rules))

    blocked = nodes.join(best.filter("not best.allowed"), ["host", "path"]).select(F.col("address").alias("node"))
    parts = scratch.save(connected_components(linked.select(F.col("x.address").alias("a"), F.col("y.address").alias("b")), scratch))
    bad = scratch.save(parts.join(blocked, "node").select("component").distinct())
    aliases = scratch.save(parts.join(bad, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias")))
    return judged.join(best, ["host", "path"], "left").join(aliases, "address", "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"),
        F.expr("if(coalesce(not best.allowed, alias, false), 'block', 'allow')").alias("verdict"))

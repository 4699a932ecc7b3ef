"""Verdicts on addresses against a plain search over links and rules."""

import random
import re

from tests.llm.test_duplicates import components
from tickweave.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.org", "/", "allow"), ("org", "/fr/x", "block"), ("com", "/de/12345678", "block"), ("example.com", "", "allow")]


def parts(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(url):
    host, path = parts(url)
    fits = [(len(h) + len(p), len(h), v == "allow", h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=None)


def test_verdicts_equal_a_plain_search(spark):
    rnd = random.Random(4)
    pool = [f"http{rnd.choice(['', 's'])}://{rnd.choice(['', 'm.', 'WWW.b.'])}{rnd.choice(['example.net', 'example.com', 'x.org', 'a.org', 'net', 'é.io', 'notexample.net'])}"
            f"{rnd.choice(['', '/', '/en/', '/de/12345678', '/de/', '/fr/', '/fr/x/y', '/EN/'])}{rnd.choice(['', '?q=1', '#top', '?a=/de/#b'])}" for _ in range(400)]
    odd = [None, "", "no address", "://", "x://y://z/en/", "http://example.net:80/en/", "http:///en/", "a\nb://Example.NET/en/\n"]
    found = [*pool[:300], *odd, pool[0], pool[0]]
    links = [(rnd.choice(pool), rnd.choice(pool)) for _ in range(90)] + [(None, pool[1]), ("", pool[2]), (pool[3], pool[3])]

    def address(url):
        query = re.match(r"[^?#]*(\?[^#]*)?", url)[1] or ""
        return (*parts(url), query)

    names = sorted({address(u) for u in [*pool, *filter(None, odd)]})
    label = components(len(names), [(names.index(address(a)), names.index(address(b))) for a, b in links if a and b])
    part = dict(zip(names, label))
    bad = {part[address(u)] for pair in links for u in pair if u and all(pair) and plain_rule(u) and not plain_rule(u)[2]}
    want = []
    for i, url in enumerate(found):
        rule = plain_rule(url)
        blocked = not rule[2] if rule else bool(url) and part[address(url)] in bad
        want.append((i, *parts(url), rule and rule[3], "block" if blocked else "allow"))
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(found)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    frame = spark.createDataFrame(links, "source string, target string")
    got = urls.judge_urls(pages, rules, frame).select("row.page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got)) == want
    assert sum(w[3] is None and w[4] == "block" for w in want) > 5
    assert urls.judge_urls(pages.limit(0), rules.limit(0), frame.limit(0)).count() == 0


def test_links_are_read_from_pages(spark):
    # Made-up pages.
    pages = {'<LINK href="https://b.c/x?a=1&amp;b=2" rel="canonical">': "https://b.c/x?a=1&b=2", "<link rel=canonical href=/y>": "http://a.b/y",
             "<link rel='stylesheet' href='/s.css'><link rel='canonical' href='//c.d/e'>": "http://c.d/e",
             '<meta http-equiv="refresh" content="0; URL=z.html">': "http://a.b/p/z.html", "<link rel=canonical href='?k=1'>": "http://a.b/p/q?k=1",
             "<link rel=canonical href='#top'>": None, "<link rel=canonical href='mailto:x'>": None, "<link rel=stylesheet href=/s>": None,
             "": None, "<link " * 50_000: None}
    rows = [(i, f"http://a.b/p/q?page={i}", html) for i, html in enumerate(pages)] + [(98, None, list(pages)[0]), (99, "http://a.b/", None)]
    got = urls.page_links(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(got) == sorted((f"http://a.b/p/q?page={i}", to) for i, to in enumerate(pages.values()) if to)

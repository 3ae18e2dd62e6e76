"""Verdicts for whole page tables against a plain version."""

import random
import re
import tempfile

from galecast.llm.queries import url_verdicts

RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow",
         ("com", "/de/"): "block"}


def _split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def test_verdicts_of_rules_and_promoted_hosts(spark):
    rng = random.Random(8)
    hosts = ["a.example.org", "EXAMPLE.org", "notexample.org", "b.com", "com", "x.net", "y.net", "Z.net", "z.net.", "ü.net", "org.net"]
    ends = ["", "?utm_source=feed", "?page=2&utm_medium=mail", "#?utm_source=feed", "?xutm_source=1", "?page=2"]
    paths = ["", "/", "/es/", "/en/12", "/en/2", "/fr/a", "/de/", "/de"]
    # some of these made-up hosts live on campaigns
    urls = [f"https://{h}{rng.choice(paths)}{rng.choice(ends[1:4] if h in ('x.net', 'ü.net', 'b.com') else ends)}" for h in rng.choices(hosts, k=400)]
    urls += [None, "", "x.net/a?utm_source=feed", "://?utm_source=feed", "http://x.net/http://y.net", "a\n://y.net/b"] + urls[:5]
    folder = tempfile.mkdtemp(prefix="galecast-pages-")
    rows = [(n, url, "odd") for n, url in enumerate(urls)] + [(0, urls[0], "odd")]
    spark.createDataFrame(rows, "page_id long, url string, host string").write.parquet(f"{folder}/pages.parquet")

    links = {}
    for _, url, _ in rows:
        promoted = re.search(r"[?&]utm_[a-z]+=", "?" + url.partition("#")[0].partition("?")[2]) if url is not None else None
        if url is not None:
            links.setdefault(_split(url)[0], []).append(bool(promoted))
    listed = {h for h, found in links.items() if h and 2 * sum(found) >= len(found)}
    assert 0 < len(listed & {"x.net", "y.net", "z.net", "z.net.", "ü.net", "org.net"}) < 6
    want = []
    for page, url, _ in rows:
        host, path = _split(url)
        fitting = [(len(h + p), h + p, v) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "block" if host in listed else "allow"))
        want.append((page, host, path, rule, verdict))
    order = lambda found: sorted(found, key=lambda r: (r[0], r[1]))
    assert order(tuple(r) for r in url_verdicts(spark, folder).collect()) == order(want)


def test_no_pages(spark):
    folder = tempfile.mkdtemp(prefix="galecast-pages-")
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    assert url_verdicts(spark, folder).collect() == []

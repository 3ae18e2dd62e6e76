import datetime as dt
import random

from pyspark.sql import functions as F

from galecast.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, body string, page string, part int"


def at(minute):
    return dt.datetime(2030, 1, 1) + dt.timedelta(minutes=minute)


def test_latest_earlier_response_with_equal_validators(spark):
    # Made-up crawl records.
    rows = [
        (1, "response", "http://www.A.example/x/", at(0), 200, {"ETag": "1", "Content-Length": "5", "Date": "old"}, "first"),
        (2, "response", "https://a.example/x", at(5), 200, {"etag": "2", "Server": "s"}, "second"),
        (3, "revisit", "https://a.example/x#top", at(3), 304, {"ETAG": "1", "Date": "new", "Content-Length": "0"}, None),
        (4, "revisit", "https://a.example/x", at(5), 304, {"ETag": "1"}, None),
        (5, "revisit", "https://a.example/x", at(9), 304, {"ETag": "1"}, None),
        (6, "response", "https://a.example/x", at(10), 500, {"ETag": "1"}, "error"),
        (7, "revisit", "https://a.example/x", at(11), 304, {"ETag": "2", "Vary": "v"}, None),
        (8, "revisit", "https://a.example/y", at(11), 304, None, None),
        (9, "revisit", None, at(11), 304, {"ETag": "2"}, None),
        (10, "revisit", "https://a.example/x", at(12), 304, {}, None),
    ]
    got = resolve_revisits(spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA)).collect()
    assert {r.record_id: tuple(r)[1:] for r in got} == {
        3: (1, "resolved", {"etag": "1", "date": "new", "content-length": "5"}, "first"),
        4: (1, "resolved", {"etag": "1", "content-length": "5", "date": "old"}, "first"),
        5: (2, "changed", None, None), 7: (2, "resolved", {"etag": "2", "server": "s", "vary": "v"}, "second"),
        8: (None, "no_response", None, None), 9: (None, "no_response", None, None), 10: (2, "changed", None, None)}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_frequent_url_is_resolved_across_ranges(spark):
    rng = random.Random(6)
    rows, latest, expected = [], {}, {}
    for k in range(3000):
        url = "http://hot.example/" if rng.random() < 0.7 else f"http://b.example/{rng.randrange(40)}"
        if rng.random() < 0.01:
            rows.append((k, "response", url, at(k), 200, {"etag": "e"}, str(k), None, None))
            latest[url] = k
        else:
            rows.append((k, "revisit", url, at(k), 304, {"etag": "e"}, None, None, None))
            expected[k] = latest.get(url)
    rng.shuffle(rows)
    assert {r.record_id: r.source_id for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_canonical_urls(spark):
    urls = ["HTTP://www.Ex.example:80/A/?b=2&a=1#x", "https://ex.example/A?a=1&b=2"]
    assert {r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()} == {"ex.example/A?a=1&b=2"}

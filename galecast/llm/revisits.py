"""Web archive revisits: records that say "not modified" get their response back.

A revisit record holds no page, only the headers of a 304 answer.  It refers
to the latest full response that was fetched earlier from the same canonical
URL, if their validators agree, and may update some of its headers.

One URL may hold a large share of all records.  Records are therefore ordered
by URL and time over ranges of even size; each range finds the latest response
within itself, and what a range ends with is handed on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.ordered import fixed

#: Headers that a 304 answer may update; all others describe the stored page.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """A key for URLs of one resource: without scheme, ``www.``, default port, fragment and final slash; host in
    lower case, query parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"(?s)^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"(?s)^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"(?s)\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(entries, lambda e, k: F.array_position(names, F.lower(e["key"])) == k + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response that each revisit of ``records`` stands for.

    ``records`` needs ``record_id`` (unique), ``kind`` (``response`` or
    ``revisit``), ``url``, ``fetched_at``, ``status``, ``headers`` (map) and
    ``body``; other columns are ignored.  Full responses are those with status
    200.  Returns one row per revisit: ``record_id``, ``source_id``,
    ``outcome``, ``headers`` and ``body``.  The outcome is ``resolved``,
    ``changed`` (a validator, ETag or else Last-Modified, that both have
    differs, or they share none) or ``no_response`` (none was fetched earlier,
    or URL or time is null); headers and body are null unless resolved.  Of
    responses fetched at the same time the one with the largest id counts.
    """
    records = records.select("record_id", "kind", canonical_url(F.col("url")).alias("page"), "fetched_at", "status",
                             _lower_keys(F.col("headers")).alias("headers"), "body")
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    revisits = records.where("kind = 'revisit'")
    known = F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    events = (records.where(known & (full | (F.col("kind") == "revisit")))
              .select("record_id", "page", "fetched_at", full.alias("full")))

    # at equal times revisits come first, so that a response counts only if it is earlier
    order = ["page", "fetched_at", "full", "record_id"]
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = fixed(events.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("full"), F.col("record_id"))
    inside = Window.partitionBy("part", "page").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("own", F.last(response, ignorenulls=True).over(inside))
    # one row for each URL and range that it reaches into
    ends = (ranged.groupBy("page", "part").agg(F.max_by("record_id", F.when(F.col("full"), F.struct("fetched_at", "record_id"))).alias("last"))
            .withColumn("carried", F.last("last", ignorenulls=True).over(
                Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))))
    sources = (found.where("NOT full").join(ends.where("carried IS NOT NULL").select("page", "part", "carried"), ["page", "part"], "left")
               .select("record_id", F.coalesce("own", "carried").alias("source_id")))

    stored = records.where(full).select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), F.col("body").alias("page_body"))
    joined = (revisits.select("record_id", "headers").join(sources, "record_id", "left").join(stored, "source_id", "left"))
    new, old = F.col("headers"), F.col("stored")
    both = lambda name: new[name].isNotNull() & old[name].isNotNull()
    same = F.when(both("etag"), new["etag"] == old["etag"]).when(both("last-modified"), new["last-modified"] == old["last-modified"]).otherwise(False)
    outcome = F.when(F.col("source_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(new, lambda name, value: name.isin(*UPDATED_HEADERS) & value.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return (joined.withColumn("outcome", outcome)
            .select("record_id", "source_id", "outcome", F.when(F.col("outcome") == "resolved", merged).alias("headers"),
                    F.when(F.col("outcome") == "resolved", F.col("page_body")).alias("body")))

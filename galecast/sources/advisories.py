"""Advisory RSS feeds: one bronze row per ``rss/channel/item``.

Each polled document is parsed on the executors with ``from_xml`` in
permissive mode, which marks bodies that are empty or not well-formed.  The
namespaced position elements are matched by their literal prefix (a
parameter), and every field stays text for the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.functions.casts import strip_ws
from galecast.functions.text import storm_name_from_title

# Phrase of the off-season placeholder item, matched in lower case.
PLACEHOLDER_PHRASE = "no current storm"

# Comments and CDATA sections are told apart from the left, as either may hold the other's marks.
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_COMMENT_RE = rf"(?s)({_CDATA})|<!--.*?-->"
_ROOT_TAG_RE = r"^\s*(?:<\?[^>]*\?>\s*)*(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>\s*)?(?:<\?[^>]*\?>\s*)*<([A-Za-z_][A-Za-z0-9_.:-]*)"
_ITEM_RE = rf"(?s)<item(?=[\s/>])(?:[^>]*/>|(?:[^<]++|{_CDATA}|<(?!/item\s*>))*+</item\s*>)"


def _doc_schema(prefix: str) -> str:
    return (f"channel STRUCT<title: STRING, item: ARRAY<STRUCT<title: STRING, guid: STRING, pubDate: STRING, "
            f"`{prefix}:lat`: STRING, `{prefix}:lon`: STRING, `{prefix}:wind`: STRING>>>, _corrupt_record STRING")


def is_placeholder(title: Column) -> Column:
    """Off-season placeholder item: the title holds the phrase in any case."""
    return F.coalesce(F.lower(title).contains(PLACEHOLDER_PHRASE), F.lit(False))


def _without(body: Column, mark: str, pattern: str) -> Column:
    """``body`` with what ``pattern`` captures only; bodies without ``mark`` are not searched."""
    return F.when(body.contains(mark), F.regexp_replace(body, pattern, "$1")).otherwise(body)


def parse_documents(feeds: DataFrame, body_col: str = "body", prefix: str = "adv") -> DataFrame:
    """Parse each document once; adds ``_doc`` (parsed struct), ``_raw_items``
    and ``_status`` (``ok``, ``unreadable``, ``no_channel``).

    Already parsed input is returned unchanged, so a job can parse once and
    derive both the rows and the rejects from the same (persisted) result.
    """
    if "_status" in feeds.columns:
        return feeds
    parsed = feeds.withColumns({
        "_doc": F.from_xml(F.col(body_col), _doc_schema(prefix),
                           {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}),
        "_plain": _without(F.col(body_col), "<!--", _COMMENT_RE),
    }).withColumns({
        "_raw_items": F.regexp_extract_all(F.col("_plain"), F.lit(_ITEM_RE), 0),
        "_markup": _without(F.col("_plain"), "<![CDATA[", f"(?s)(){_CDATA}"),
    }).withColumn("_root", F.regexp_extract(F.col("_markup"), _ROOT_TAG_RE, 1))
    body = F.col("_markup")
    unreadable = (body.isNull() | (F.trim(body) == "") | F.col("_doc").isNull()
                  | F.col("_doc._corrupt_record").isNotNull()
                  | body.rlike(r"</rss\s*>\s*[^\s<]|</rss\s*>\s*<[^?]"))  # text or an element after the root
    has_channel = (F.col("_root") == "rss") & (F.col("_doc.channel").isNotNull() | body.rlike(r"<channel[\s/>]"))
    status = F.when(unreadable, "unreadable").when(~has_channel, "no_channel").otherwise("ok")
    return parsed.withColumn("_status", status)


def _items(docs: DataFrame, prefix: str) -> DataFrame:
    """One row per item of readable documents, with its position and raw XML."""
    ok = docs.where(F.col("_status") == "ok")
    exploded = ok.select("*", F.posexplode(F.coalesce(F.col("_doc.channel.item"), F.array())).alias("_pos", "_item"))
    return exploded.withColumn("_item_xml", F.get("_raw_items", F.col("_pos")))


def advisory_rows(feeds: DataFrame, prefix: str = "adv") -> DataFrame:
    """Bronze advisory rows: text fields, placeholder items removed.

    Columns: feed_id, storm_id, storm_name, status, pub_date, lat, lon,
    wind_speed_kt, raw_xml, ingested_at (= fetched_at).
    """
    items = _items(parse_documents(feeds, prefix=prefix), prefix)
    def it(name: str) -> Column:
        return strip_ws(F.coalesce(F.col("_item").getField(name), F.lit("")))

    out = items.where(~is_placeholder(F.col("_item.title"))).select(
        F.col("feed_id").cast("bigint").alias("feed_id"),
        it("guid").alias("storm_id"),
        storm_name_from_title(it("title")).alias("storm_name"),
        it("title").alias("status"),
        it("pubDate").alias("pub_date"),
        it(f"{prefix}:lat").alias("lat"),
        it(f"{prefix}:lon").alias("lon"),
        it(f"{prefix}:wind").alias("wind_speed_kt"),
        F.col("_item_xml").alias("raw_xml"),
        F.col("fetched_at").alias("ingested_at"),
    )
    return out


def placeholder_items(feeds: DataFrame, prefix: str = "adv") -> DataFrame:
    """Placeholder items that parsing removes: feed_id, title, fetched_at."""
    items = _items(parse_documents(feeds, prefix=prefix), prefix)
    return items.where(is_placeholder(F.col("_item.title"))).select(
        "feed_id", F.col("_item.title").alias("title"), "fetched_at")


def quarantine(feeds: DataFrame, prefix: str = "adv") -> DataFrame:
    """Documents that yield no advisory rows, with the reason.

    ``unreadable`` (empty or not well-formed), ``no_channel``, ``no_items`` or
    ``placeholder_only``.  Documents with at least one real item are not listed.
    """
    docs = parse_documents(feeds, prefix=prefix)
    items = F.coalesce(F.col("_doc.channel.item"), F.array())
    n_real = F.size(F.filter(items, lambda i: ~is_placeholder(i.getField("title"))))
    reason = (F.when(F.col("_status") != "ok", F.col("_status"))
              .when(F.size(items) == 0, "no_items")
              .when(n_real == 0, "placeholder_only"))
    return (docs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("feed_id").cast("bigint"), "feed_name", "fetched_at", "reason"))

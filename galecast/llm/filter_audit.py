"""How document filters work together, for every order they can run in.

Each document is reduced to the set of filters that it fails, and documents
are counted per such set (a cell).  A recursive query then lengthens orders of
filters by one unused filter at a time.  It carries the filters applied so far
as bits and looks at the cells of each part of the corpus to tell what the new
step removes, so no order is ever run over the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.ordered import fixed

#: When a document fails each filter; the bit of a filter is its place here.
FAILURES = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}
SPACE = r"[\x20\x09-\x0D]+"

ORDERS = """
WITH RECURSIVE filters AS (SELECT letter, 1 << pos AS bit FROM (SELECT posexplode(split({letters}, '')) AS (pos, letter))),
orders AS (
  SELECT part, '' AS filter_order, 0 AS applied,
         CAST(array() AS ARRAY<STRUCT<kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>) AS steps
  FROM {cells}
  UNION ALL
  SELECT o.part, o.filter_order || f.letter, o.applied | f.bit,
         array_append(o.steps, aggregate(c.cells,
           named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
           (s, x) -> named_struct(
             'kept', s.kept + if(x.mask & (o.applied | f.bit) = 0, x.n, 0L),
             'removed', s.removed + if(x.mask & o.applied = 0 AND x.mask & f.bit != 0, x.n, 0L),
             'redundant', s.redundant + if(x.mask & o.applied != 0 AND x.mask & f.bit != 0, x.n, 0L),
             'unique_fails', s.unique_fails + if(x.mask = f.bit, x.n, 0L),
             'good_lost', s.good_lost + if(x.mask & o.applied = 0 AND x.mask & f.bit != 0, x.good, 0L),
             'toxic_lost', s.toxic_lost + if(x.mask & o.applied = 0 AND x.mask & f.bit != 0, x.toxic, 0L))))
  FROM orders o JOIN filters f ON o.applied & f.bit = 0 JOIN {cells} c ON o.part = c.part
)
SELECT part, filter_order, pos + 1 AS step, s.* FROM (SELECT * FROM orders LIMIT ALL)
LATERAL VIEW posexplode(steps) AS pos, s
WHERE length(filter_order) = length({letters})
"""


def _measured(docs: DataFrame) -> DataFrame:
    """Text digest and failed filters, all but the one for copies, of each document."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    measured = words.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"), F.char_length("text").cast("long").alias("n_chars"),
        F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("has_symbol"))
    bits = [F.when(F.expr(failure), 1 << k).otherwise(0) for k, failure in enumerate(FAILURES.values()) if failure != "is_copy"]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.select("doc_id", "part", "digest", mask.alias("mask"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents, good ones and toxic ones for each part and set of failed filters.

    A document is a copy if a smaller ``doc_id`` has the same text.  Copies are
    counted before they are compared, so a text may have any number of them.
    """
    flag = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(name)
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    keys = ["digest", "part", "mask", "quality", "toxic"]
    rows = _measured(docs).join(known, "doc_id", "left").groupBy("doc_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    texts = rows.groupBy(keys).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.isnull("doc_id"), F.col("n"))), F.lit(0)).alias("nameless"),
        F.min(F.when(F.isnotnull("doc_id"), F.struct("doc_id", "n"))).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("smallest", smallest).withColumn(
        "originals", F.col("nameless") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0))
    copy_bit = 1 << list(FAILURES.values()).index("is_copy")
    both = F.explode(F.array(F.struct(F.col("mask"), F.col("originals").alias("n")),
                             F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))))
    cells = texts.select("part", "quality", "toxic", both.alias("cell"))
    counted = lambda name: F.coalesce(F.sum(F.when(F.col(name), F.col("cell.n"))), F.lit(0))
    return (cells.groupBy("part", F.col("cell.mask").alias("mask"))
            .agg(F.sum("cell.n").alias("n"), counted("quality").alias("good"), counted("toxic").alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of the filters, per language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A null
    text counts as empty and a null language as ''.  Rows without a ``doc_id``
    are no copies of others and have no labels.  Rows that repeat a
    ``doc_id`` count one each, and none is a copy of the other.

    Returns for each ``part`` (a language), ``filter_order`` and ``step`` the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its
    filter but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed ones labelled so), and
    ``shapley``, what the filter removes summed over all orders.  An empty
    table has no parts.
    """
    # written once: every step of the recursion reads the cells again
    cells = fixed(failure_cells(docs, labels).groupBy("part")
                  .agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    steps = docs.sparkSession.sql(ORDERS, cells=cells, letters="".join(FAILURES))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))

"""How far the vocabularies of a language's sources are from each other.

Every source of a language gives every common term a share of its words, and
two sources are compared by the triangular divergence of their shares.  All
pairs of sources over all terms make a cube: (source, source, term).  It is cut
into cells of some sources, some others and a block of terms.  The counts of a
source in a block of terms are sent to each cell that needs them, each cell
sums its terms for each of its pairs, and the sums are added up along the
terms.  So a task holds a few hundred kilobytes of shares, however many
sources and terms there are.

Shares are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.llm.text_arrays import BLOCK_BYTES, utf8
from galecast.operators.ordered import fixed

#: A term counts if it is in so many documents of its language.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Sources on each side of a cell, and its terms, on average.
SOURCES, TERMS = 16, 4096
#: Counts that a task gathers before it hands them on.
HELD_COUNTS = 1 << 19

#: Letters A to Z in lower case, bytes of other characters as they are, and a space for everything else.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text, in parts of about a megabyte."""
    text, at = text.translate(FOLD), 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in a source, and documents with it; a row without term for each source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (number, documents) in held.items():
            found = [None, *number]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array([0, *number.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, number)], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), utf8(batch.column("text"))):
            if (lang, source) not in held:
                held[lang, source] = Counter(), Counter()
                size += 1
            number, documents = held[lang, source]
            size -= len(number)
            seen: set[bytes] = set()
            for part in terms(text or b""):
                number.update(part)
                seen.update(part)
            documents.update(seen)
            size += len(number)
            if size > HELD_COUNTS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def _share(count: str, total: str) -> Column:
    """Share of a term in billionths, as if each of the language's terms occurred twice more; exact for counts of any size."""
    # a language without common terms has no shares to give
    return F.expr(f"1 + (1000000000 * CAST({count} + 2 AS DECIMAL(20, 0))) div CAST(greatest(1, {total} + 2 * n_terms) AS DECIMAL(20, 0))")


def _compare_cell(cell: pa.Table) -> pa.Table:
    """For each pair of sources of a cell, the divergence over its terms."""
    cell = cell.sort_by("source")
    shares = np.repeat(cell.column("base").to_numpy()[:, None], cell.column("width")[0].as_py(), axis=1)
    for row, places, own in zip(shares, cell.column("places").to_pylist(), cell.column("shares").to_pylist()):
        row[places or []] = own or []
    names, side = cell.column("source").to_pylist(), cell.column("side").to_numpy()
    left, right = np.flatnonzero(side == cell.column("low")[0].as_py()), np.flatnonzero(side == cell.column("high")[0].as_py())
    same = cell.column("low")[0] == cell.column("high")[0]
    found = []
    for k, a in enumerate(left):
        others = right[k + 1:] if same else right
        apart = (shares[a] - shares[others]) ** 2 // (shares[a] + shares[others])
        found += zip([names[a]] * len(others), (names[b] for b in others), apart.sum(axis=1).tolist())
    columns = zip(*found) if found else ([], [], [])
    lang = [cell.column("lang")[0].as_py()] * len(found)
    return pa.table([pa.array(c, kind) for c, kind in zip((lang, *columns), (pa.string(), pa.string(), pa.string(), pa.int64()))],
                    names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls in them count as
    '', other columns are ignored, and each row is a document.  Terms are runs
    of letters A to Z, in lower case, and characters beyond ASCII.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part 'pair', ``item`` is each other source of the language, also where
    neither has a common term, and ``value`` their divergence.  In part
    'term', it is one of the ``top_terms`` terms that the source uses more
    than its language does, by their divergence.  Ties go by ``item``.
    """
    texts = docs.select("text", *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")])
    # tasks have summed up their counts, so one exchange serves both the sums and the window
    counts = (texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = Window.partitionBy("lang", "term")
    counts = fixed(counts.withColumns({"lang_n": F.sum("n").over(in_lang), "lang_docs": F.sum("docs").over(in_lang)})
                   .where(F.isnull("term") | (F.col("lang_docs") >= least_documents)).drop("docs", "lang_docs"))

    langs = (counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"),
                                        F.count_if(F.isnull("term")).alias("n_sources"))
             .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS))))
    sources = fixed(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"))
    used = (counts.where(F.isnotnull("term")).join(sources, ["lang", "source"])
            .withColumns({"share": _share("n", "total"), "lang_share": _share("lang_n", "lang_total")}))
    return _pairs(sources, used).unionByName(_top_terms(used, top_terms))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _top_terms(used: DataFrame, number: int) -> DataFrame:
    higher = used.where("share > lang_share")
    value = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    return _ranked(higher.select("lang", "source", F.col("term").alias("item"), value.alias("value")), "term").where(F.col("rank") <= number)


def _pairs(sources: DataFrame, used: DataFrame) -> DataFrame:
    """Divergence of each two sources of a language, from both sides."""
    # a row for each source and block of terms, and one for each of its terms there
    blocks = sources.where("n_sources > 1").select(
        "lang", "source", "n_sources", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"),
        _share("0", "total").alias("base"), F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"))
    counted = used.where("n_sources > 1").select(
        "lang", "source", "n_sources", F.expr("pmod(xxhash64(term), n_blocks)").alias("block"), F.lit(None).cast("long").alias("base"), "term", "share")
    in_block = Window.partitionBy("lang", "block")
    # from 2 on, as each block has rows without term; numbers sort faster than terms, which only settle equal hashes
    place = F.dense_rank().over(in_block.orderBy(F.isnotnull("term"), F.xxhash64("term"), "term"))
    slices = (blocks.unionByName(counted).withColumn("place", place).withColumn("width", F.max("place").over(in_block) - 1)
              .groupBy("lang", "block", "source")
              .agg(F.first("width").alias("width"), F.max("base").alias("base"), F.first("n_sources").alias("n_sources"),
                   F.collect_list(F.when(F.isnotnull("term"), F.col("place") - 2)).alias("places"), F.collect_list("share").alias("shares")))

    sides = F.ceil(F.col("n_sources") / SOURCES)
    cells = (slices.withColumn("side", F.pmod(F.xxhash64("source"), sides))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), sides - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "n_sources"))
    sums = (cells.groupBy("lang", "low", "high", "block").applyInArrow(_compare_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return _ranked(sums.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value"), "pair")

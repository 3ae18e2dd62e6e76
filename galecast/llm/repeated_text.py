"""Removal of passages that occur earlier in the corpus, by suffix arrays.

A byte goes if a string of LENGTH bytes that covers it also starts earlier, in
a document with a smaller id or further up in the same one.

Equal strings must meet in one shard.  Each string has a mark, the smallest
hash of the short grams in it, and neighbouring strings mostly share the gram
that gives it, so a text becomes a few runs of strings.  Runs whose mark occurs once
have no copy.  Of runs with the same mark and content, all but the first go
entirely, which settles whole copies of any number without comparing them.
Runs that share a mark but differ somewhere are dealt to shards by mark.  Each
shard sorts its strings by refinement as Larsson and Sadakane do: order by
eight bytes, then let the rank of what follows decide among equals, doubling
the depth each time and touching only groups that are still tied.  Strings
with the same rank at full depth have a common prefix of LENGTH bytes.

A mark may be frequent without limit.  Its runs are then spread over several
shards, and the strings that come first in each are merged across these: a
hash of their bytes puts them into as many ranges as the mark has shards, the
ranges meet in parallel, and each string is looked up by binary search among
those that start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.text_arrays import mix64, utf8
from galecast.operators.ordered import fixed

LENGTH = 100
GRAM = 24
#: Strings of a text that are hashed at once.
BLOCK = 1 << 20
#: Low bits of a hash that give way to the place of its gram in the block.
PLACE_BITS = 21
#: Text of one shard, about; sorting takes some 60 times as much memory.
SHARD_BYTES = 1 << 20

_CODE = np.random.default_rng(99).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 2 * LENGTH), _powers(pow(_BASE, -1, 2**64), BLOCK + 2 * LENGTH)


def _substring_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(_CODE[data] * _UP[:len(data)]))
    return mix64((total[ends] - total[starts]) * _DOWN[:len(total)][starts])


def text_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings marked by the same gram: marks, content hashes, first starts, numbers of strings.

    Of equal grams the leftmost marks a string, so the strings of a run differ.
    """
    for begin in range(0, len(text) - LENGTH + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - begin), begin)
        low = _substring_hashes(data, slice(None, -GRAM), slice(GRAM, None))
        low = low >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(low), dtype=np.uint64)
        width, span = 1, LENGTH - GRAM + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - span + width], low[span - width:])
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        sizes = np.diff(np.append(starts, len(low)))
        content = _substring_hashes(data, starts, starts + sizes + LENGTH - 1) + sizes.astype(np.uint64)
        yield low[starts] >> np.uint64(PLACE_BITS), content, starts + begin, sizes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "mark", "content", "start", "size"]
    for batch in batches:
        docs, found = batch.column("doc_id").to_numpy(), []
        for k, text in enumerate(utf8(batch.column("text"))):
            found += [(np.full(len(marks), docs[k]), marks.view(np.int64), content.view(np.int64), starts, sizes)
                      for marks, content, starts, sizes in text_runs(text or b"")]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs listed for each text."""
    names = ["shard", "mark", "parts", "doc_id", "start", "text"]
    for batch in batches:
        rows = [(r["shard"], r["mark"], r["parts"], doc, r["start"], text[r["start"]:r["start"] + r["size"] + LENGTH - 1])
                for doc, text, runs in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("runs").to_pylist())
                for r in runs if text is not None]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)


def sort_strings(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` ordered by the ``length`` bytes from there, and the rank of each position.

    Equal strings have equal ranks and stand in order of position.  ``length``
    is 16 at least.  Strings that run over the end are followed by zeros.
    """
    n = len(data)
    place = np.int32 if n < 2**31 - length else np.int64
    padded = np.append(data, np.zeros(8, np.uint8))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key <<= np.uint64(8)
        key |= padded[k:k + n]
    order = np.argsort(key, kind="stable").astype(place)
    rank = np.zeros(n + length, dtype=place)  # past the end: smallest

    def regroup(places: np.ndarray, new: np.ndarray) -> None:
        """Ranks are one more than the place of a group's first member in the order."""
        rank[order[places]] = np.maximum.accumulate(np.where(new, places + 1, 0))

    key = key[order]
    regroup(np.arange(n, dtype=place), np.append(True, key[1:] != key[:-1])[:n])
    del key, padded
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        own = rank[order]
        tied = np.append(own[1:] == own[:-1], False)[:n]
        places = np.flatnonzero(tied | np.append(False, tied[:-1])[:n])
        if not len(places):
            break
        members = order[places]
        first, second = rank[members], rank[members + step]
        again = np.lexsort((members, second, first))
        order[places] = members[again]
        first, second = first[again], second[again]
        regroup(places, np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        depth += step
    return order, rank[:n]


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Strings of a shard that start earlier in it, as runs; and, packed by range, first ones that other shards may have."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = shard.column("text")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    docs, starts, marks, parts = (shard.column(c).to_numpy() for c in ("doc_id", "start", "mark", "parts"))
    del shard, texts
    order, rank = sort_strings(data)
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    whole = np.arange(len(data)) <= (offsets + sizes - LENGTH)[owner]
    order = order[whole[order]]
    ranked = rank[order]
    first = np.zeros(len(data), dtype=bool)
    first[order[np.append(True, ranked[1:] != ranked[:-1])[:len(order)]]] = True
    del order, rank, ranked

    gone = whole & ~first
    edge = gone & ~np.append(False, gone[:-1] & (owner[1:] == owner[:-1]))[:len(gone)]
    begins = np.flatnonzero(edge)
    lengths = np.bincount(np.cumsum(edge)[gone] - 1, minlength=len(begins)) if len(begins) else np.zeros(0, np.int64)
    start = lambda places: starts[owner[places]] + places - offsets[owner[places]]
    runs = pa.table({"doc_id": docs[owner[begins]], "start": start(begins), "size": lengths})

    left = np.flatnonzero(first & (parts > 1)[owner])
    # hashed by content alone, block by block
    content = np.zeros(len(left), np.uint64)
    for lo in range(0, len(data), BLOCK):
        here = slice(*np.searchsorted(left, [lo, lo + BLOCK]))
        if here.stop > here.start:
            content[here] = _substring_hashes(data[lo:lo + BLOCK + LENGTH], left[here] - lo, left[here] - lo + LENGTH)
    mark, part = marks[owner[left]], (content >> np.uint64(32)) * parts[owner[left]].astype(np.uint64) >> np.uint64(32)
    order = np.lexsort((part, mark))
    mark, part, left = mark[order], part[order].astype(np.int64), left[order]
    strings = np.stack([content[order], docs[owner[left]].view(np.uint64), start(left).astype(np.uint64)])
    cuts = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (part[1:] != part[:-1]))[:len(left)])
    packed = [strings[:, lo:hi].tobytes() for lo, hi in zip(cuts, np.append(cuts[1:], len(left)))]
    ranges = pa.table({"mark": mark[cuts], "range": part[cuts], "strings": pa.array(packed, pa.binary())})
    return pa.concat_tables([runs, ranges], promote_options="default").select(["doc_id", "start", "size", "mark", "range", "strings"])


def _merge_range(shards: pa.Table) -> pa.Table:
    """Strings that start earlier in another shard."""
    found = np.concatenate([np.frombuffer(x, np.uint64).reshape(3, -1) for x in shards.column("strings").to_pylist()], axis=1)
    content, doc, start = found[:, np.lexsort((found[2], found[1].view(np.int64), found[0]))]
    # the first of equal ones starts earliest
    gone = np.searchsorted(content, content, side="left") < np.arange(len(content))
    return pa.table({"doc_id": doc[gone].view(np.int64), "start": start[gone].view(np.int64), "size": np.ones(gone.sum(), np.int64)})


def _remove(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        runs = batch.column("runs")
        for text, own in zip(utf8(batch.column("text")), runs.to_pylist()):
            text, merged = text or b"", []
            for start, end in sorted((r["start"], min(len(text), r["start"] + r["size"] + LENGTH - 1)) for r in own or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                elif start < end:
                    merged.append([start, end])
            cuts = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, kind)],
                                         names=["doc_id", "kept", "removed"])


def remove_repeated_text(docs: DataFrame, shard_bytes: int = SHARD_BYTES, as_text: bool = False) -> DataFrame:
    """Cuts every passage of ``docs`` that starts earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``kept`` (the bytes that stay, joined)
    and ``removed`` (spans of bytes, neither touching nor overlapping).  With
    ``as_text``, ``kept`` is a string without characters that were cut in two.  A null
    text counts as empty.  Repeated rows count as one document and are cut
    alike.  Rows with a null doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    runs = docs.mapInArrow(_runs, "doc_id long, mark long, content long, start long, size long")
    frequent = runs.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    repeated = fixed(runs.join(frequent, "mark"))
    firsts = fixed(repeated.groupBy("mark", "content").agg(F.min(F.struct("doc_id", "start", "size")).alias("first")))
    copies = (repeated.join(firsts, ["mark", "content"]).where("struct(doc_id, start) > struct(first.doc_id, first.start)")
              .select("doc_id", "start", "size"))

    # runs that differ but may have strings in common
    weight = F.sum(F.col("first.size") + LENGTH - 1)
    mixed = fixed(firsts.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), weight.alias("bytes")).where("n > 1"))
    shards = max(1, -(-(mixed.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes))
    parts = F.ceil(2 * F.col("bytes") / shard_bytes)
    dealt = (firsts.join(mixed, "mark")
             .select("first.*", "mark", parts.alias("parts"),
                     F.pmod(F.xxhash64("mark", F.pmod(F.xxhash64("first"), parts)), F.lit(shards)).alias("shard"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("shard", "mark", "parts", "start", "size")).alias("runs")))
    # a repeated row must not bring its runs into a shard twice: the second ones would count as copies of the first
    sorted_shards = fixed(docs.join(dealt, "doc_id").dropDuplicates(["doc_id"])
                          .mapInArrow(_cut_runs, "shard long, mark long, parts long, doc_id long, start long, text binary")
                          .groupBy("shard").applyInArrow(_sort_shard, "doc_id long, start long, size long, mark long, range long, strings binary"))
    across = (sorted_shards.where("range IS NOT NULL").select("mark", "range", "strings").groupBy("mark", "range")
              .applyInArrow(_merge_range, "doc_id long, start long, size long"))

    gone = (copies.union(sorted_shards.where("range IS NULL").select("doc_id", "start", "size")).union(across)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    return docs.join(gone, "doc_id", "left").mapInArrow(
        lambda batches: _remove(batches, as_text),
        f"doc_id long, kept {'string' if as_text else 'binary'}, removed array<struct<start: long, end: long>>")

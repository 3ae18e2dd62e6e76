"""URL verdicts from a few rules and an exact Bloom filter cascade.

A Bloom filter of listed keys also lets some unlisted keys through.  When all
keys that will ever be asked about are known, a second filter can hold exactly
those, a third the listed keys that the second lets through, and so on until
nothing is let through wrongly.  The first filter that a key is not in then
tells for certain whether it is listed.  The filters are constants of the
query, so pages are judged while they are read, without a join.  Lists too long
for that are joined by host instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.operators.ordered import fixed

BITS_PER_KEY = 10
HASHES = 5
#: Every task holds the filters; a list that needs more is joined.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(size)) for k in range(HASHES)]


@dataclass(frozen=True)
class Cascade:
    """Filters of alternating kinds, each as 64-bit words."""

    levels: tuple[tuple[int, ...], ...]

    def in_level(self, key: Column, level: int) -> Column:
        words = self.levels[level]
        table = F.from_json(F.lit(json.dumps(words)), "array<bigint>")  # folded to a constant when planned
        found = F.lit(True)
        for bit in _bits(key, level, 64 * len(words)):
            found = found & (F.getbit(F.element_at(table, (F.floor(bit / 64) + 1).cast("int")), (bit % 64).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.in_level(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Cascade | DataFrame:
    """Filters that tell the listed keys of ``universe(key, listed)`` from all others in it.

    Keys may repeat; null keys are left out, and a key is listed if any of its rows is.
    If the filters need more than ``max_bytes``, returns the listed keys as a table ``(key)`` instead.
    """
    keys = fixed(universe.where("key IS NOT NULL").groupBy("key").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))
    inside, outside = keys.where("listed"), keys.where("NOT listed")
    levels: list[tuple[int, ...]] = []
    while number := inside.count():
        level, size = len(levels), -(-number * BITS_PER_KEY // 64)
        if 8 * (size + sum(map(len, levels))) > max_bytes:
            return keys.where("listed").select("key")
        bit = inside.select(F.explode(F.array(*_bits(F.col("key"), level, 64 * size))).alias("bit"))
        # at most `size` rows, which the check above bounds
        set_words = dict(bit.groupBy(F.floor(F.col("bit") / 64).alias("word"))
                         .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits")).collect())
        levels.append(tuple(set_words.get(k, 0) for k in range(size)))
        passed = outside.where(Cascade(tuple(levels)).in_level(F.col("key"), level))
        inside, outside = passed, inside
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: list[Rule], cascade: Cascade | DataFrame) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``, replacing columns of these names.

    The longest rule that fits decides; without one, a host that the cascade
    lists is blocked and any other allowed.  A url that is null or has no
    ``://`` has an empty host and path, which no rule fits.
    """
    # Only `url` is read, so columns of the input with these names do not matter.
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    host, path = F.col("host"), F.col("path")
    if joined := isinstance(cascade, DataFrame):
        hosts = cascade.select(F.col("key").alias("listed_host"))
        key = hosts["listed_host"]
        judged = judged.join(hosts, judged["host"] == key, "left")
    listed = key.isNotNull() if joined else cascade.contains(host)
    rule, verdict = F.lit(None).cast("string"), F.when(listed, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.text)):
        rule = F.when(r.fits(host, path), r.text).otherwise(rule)
        verdict = F.when(r.fits(host, path), r.verdict).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    return judged.drop(key) if joined else judged

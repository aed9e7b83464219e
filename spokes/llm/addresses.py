"""URL filters: path rules, and an exact block list in a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some other keys through. As every
key of the corpus is known, those false positives can be listed in a second
filter, the listed keys that this one wrongly holds in a third, and so on
until none is left. A key's membership is then decided exactly by the first
filter that lacks it, from a few bits a key, with no join. Only DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.columns import fold_case
from spokes.session import checkpointed, work_dir
from spokes.sources.tables import write_table

#: Bits for each key of a filter, and how many of them a key sets.
BITS_PER_KEY, HASHES = 8, 4
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: str) -> Column:
    """The host with A-Z in lower case; empty for null or without ``://``."""
    return fold_case(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host, up to a query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def first_rule(rules: Sequence[Rule], host: Column, path: Column, value: str | None = None) -> Column:
    """The longest rule that fits, as text or its attribute ``value``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(rule.fits(host, path), getattr(rule, value) if value else rule.host + rule.path).otherwise(found)
    return found


class Cascade:
    """Exact membership in a list, for every key of a known universe."""

    def __init__(self, levels: list[tuple[DataFrame, int]]) -> None:
        self.levels = levels

    @classmethod
    def build(cls, universe: DataFrame, listed: DataFrame) -> Cascade:
        """From the keys (one string column ``key``) of all data and of the list; nulls are no keys.

        Each level holds a few percent of the keys of the one two before it.
        """
        work = work_dir(universe.sparkSession, "cascade")
        listed = listed.where("key is not null").distinct()
        inside = write_table(listed, f"{work}/listed")
        outside = write_table(universe.where("key is not null").distinct().join(inside, "key", "left_anti"), f"{work}/others")
        levels: list[tuple[DataFrame, int]] = []
        count = inside.count()
        while count:
            words = count * BITS_PER_KEY // 64 + 1
            level = len(levels)
            filled = (inside.select(F.explode(F.array(*_places("key", level, words))).alias("bit"))
                      .groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")))
            whole = (inside.sparkSession.range(words).select(F.col("id").alias("word")).join(filled, "word", "left")
                     .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
                     .select(F.col("all.bits").alias("bits")))
            levels.append((checkpointed(whole), words))
            inside, outside = checkpointed(outside.where(_holds("key", level, *levels[-1]))), inside
            count = inside.count()
        return cls(levels)

    def contains(self, key: str) -> Column:
        """Whether ``key`` is listed; exact for keys of the universe. False for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_holds(key, level, *self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False)) & F.col(key).isNotNull()


def _places(key: str, level: int, words: int) -> list[Column]:
    """The bits a key sets at a level, from the two halves of one hash."""
    hashed = F.xxhash64(key, F.lit(level))
    low, high = hashed.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(hashed, 32)
    return [(low + i * high) % (64 * words) for i in range(1, HASHES + 1)]


def _holds(key: str, level: int, bits: DataFrame, words: int) -> Column:
    table = bits.scalar()
    found = F.lit(True)
    for place in _places(key, level, words):
        found &= F.getbit(F.get(table, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
    return found


def judged_addresses(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """``pages(page_id, url)`` with host, path, the rule that fits and the verdict.

    Where no rule fits, an address is blocked if its host and path are a
    ``key`` of ``listed``, else allowed. Urls without a host fit no rule and
    can't be listed. Repeated rows get the same verdict.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    parts = parts.withColumn("key", address_key())
    cascade = Cascade.build(parts.select("key"), listed)
    host, path = F.col("host"), F.col("path")
    by_list = F.when(cascade.contains("key"), "block").otherwise("allow")
    return parts.select("page_id", "host", "path", first_rule(rules, host, path).alias("rule"),
                        F.coalesce(first_rule(rules, host, path, "verdict"), by_list).alias("verdict"))


def address_key() -> Column:
    """Host and path in one text; null without a host."""
    return F.when(F.col("host") != "", F.concat("host", "path"))

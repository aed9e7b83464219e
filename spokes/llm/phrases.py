"""A positional inverted index of a corpus, and the search for benchmark passages in it.

The index is a table of segments, each for a few thousand texts: which words
occur, and at which places. Segments are built and searched where the texts
are, so nothing but matches is ever shuffled. A phrase is looked up from its
rarest word: that word's places, shifted by its offset in the phrase, are
kept while the next rarest word also stands where the phrase needs it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import blobs, integers, pieces
from spokes.llm.columns import free_name
from spokes.llm.similarity import text_key
from spokes.llm.words import PLAIN_WORDS, split_words, window_hashes
from spokes.operators.sizing import broadcast_if_small
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: Phrases searched in one pass over the index; more are searched in blocks.
PHRASES_PER_PASS = 500_000
_SEGMENT = "texts binary, sizes binary, terms binary, counts binary, places binary"
_MATCHES = "array<struct<item: string, first: long, last: long>>"


def build_index(texts: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """Index segments of ``texts(text_key, text)``, of all words or only those whose hash is in ``terms``.

    Places count words through the whole segment and skip one number between
    texts, so no phrase can run from one text into the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch["text"], PLAIN_WORDS)
            places = np.arange(len(words.hashes)) + words.owners
            hashes = words.hashes
            if terms is not None:
                known = np.isin(hashes, terms)
                hashes, places = hashes[known], places[known]
            order = np.argsort(hashes, kind="stable")
            found, counts = np.unique(hashes, return_counts=True)
            steps = np.diff(places[order], prepend=0).astype(np.int32)
            columns = [integers(batch["text_key"]), words.counts, found, counts, steps]
            yield pa.RecordBatch.from_arrays(
                [blobs(c, np.array([0, len(c)])) for c in columns], ["texts", "sizes", "terms", "counts", "places"])

    return texts.mapInArrow(run, _SEGMENT)


class Phrases:
    """Runs of up to ``width`` words of items, as rows of word numbers."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = split_words(items["text"].combine_chunks() if isinstance(items["text"], pa.ChunkedArray) else items["text"], PLAIN_WORDS)
        self.terms, numbers = np.unique(words.hashes, return_inverse=True)
        counts = words.counts
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        first = np.repeat(words.bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        item = np.repeat(np.arange(len(counts)), sizes)
        self.length = np.minimum(counts, width)[item]
        if len(first):  # an item that occurs many times over gives each phrase once
            key = window_hashes(words, width)[first] + self.length.astype(np.uint64)
            once = np.unique(np.stack([key, item.astype(np.uint64)]), axis=1, return_index=True)[1]
            first, item, self.length = first[once], item[once], self.length[once]
        self.words = numbers[np.minimum(first[:, None] + np.arange(width), max(0, len(numbers) - 1))] if len(first) else np.zeros((0, width), np.int64)
        self.item = np.array([x or "" for x in items["item"].to_pylist()], object)[item] if len(item) else np.zeros(0, object)

    def find(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(phrase, first place, last place)`` of every match in a segment."""
        number = np.searchsorted(self.terms, terms)
        known = np.append(self.terms, 0)[number] == terms
        frequency = np.zeros(len(self.terms), np.int64)
        frequency[number[known]] = counts[known]
        begin = np.zeros(len(self.terms), np.int64)
        begin[number[known]] = (np.cumsum(counts) - counts)[known]
        posts = (np.repeat(np.where(known, number, len(self.terms)), counts) << 40) + places
        posts = posts[np.repeat(known, counts)]
        rare = np.where(np.arange(self.words.shape[1]) < self.length[:, None], frequency[self.words], np.iinfo(np.int64).max)
        phrase = np.flatnonzero(rare.min(1, initial=np.iinfo(np.int64).max) > 0)
        order = np.argsort(rare[phrase], 1) if not slack else np.zeros((len(phrase), 1), np.int64)
        seed = order[:, 0]
        many = frequency[self.words[phrase, seed]]
        at = np.repeat(np.arange(len(phrase)), many)
        start = places[np.repeat(begin[self.words[phrase, seed]] - np.cumsum(many) + many, many) + np.arange(many.sum())] - seed[at]
        if slack:
            return self._near(phrase[at], start, posts, slack)
        for i in range(1, self.words.shape[1]):
            offset = order[at, i]
            wanted = (self.words[phrase[at], offset] << 40) + start + offset
            there = posts[np.minimum(np.searchsorted(posts, wanted), len(posts) - 1)] == wanted if len(posts) else wanted < 0
            there |= offset >= self.length[phrase[at]]
            at, start = at[there], start[there]
        return phrase[at], start, start + self.length[phrase[at]] - 1

    def _near(self, phrase: np.ndarray, start: np.ndarray, posts: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in order with up to ``slack`` other words between: from each first word, always the next place of the next word."""
        last = start.copy()
        for i in range(1, self.words.shape[1]):
            more = i < self.length[phrase]
            term = self.words[phrase, i]
            following = posts[np.minimum(np.searchsorted(posts, (term << 40) + last + 1), len(posts) - 1)]
            place = following & ((1 << 40) - 1)
            fits = ~more | ((following >> 40 == term) & (place > last) & (place - start < self.length[phrase] + slack))
            phrase, start, last = phrase[fits], start[fits], np.where(more, place, last)[fits]
        return phrase, start, last


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """``(text_key, n_words, matches)`` per indexed text; word numbers in ``matches`` count from 0.

    With ``slack``, up to so many other words may stand between a phrase's words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], np.int64)
                counts = np.frombuffer(row["counts"], np.int64)
                places = np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int64)
                phrase, first, last = phrases.find(np.frombuffer(row["terms"], np.uint64), counts, places, slack)
                begins = np.cumsum(sizes + 1) - sizes - 1
                text = np.searchsorted(begins, first, "right") - 1
                inside = last < begins[text] + sizes[text] if len(text) else np.zeros(0, bool)
                matches: list[list] = [[] for _ in sizes]
                for i, item, a, b in _joined(text[inside], phrases.item[phrase[inside]], first[inside], last[inside]):
                    matches[i].append({"item": item, "first": int(a - begins[i]), "last": int(b - begins[i])})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["texts"], np.int64)), pa.array(sizes), pa.array(matches, _match_type())],
                    ["text_key", "n_words", "matches"])

    return index.mapInArrow(run, f"text_key long, n_words long, matches {_MATCHES}")


def _match_type() -> pa.DataType:
    return pa.list_(pa.struct([("item", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))


def _joined(text: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple]:
    """Overlapping matches of one item as one longer match."""
    open_match: list | None = None
    for i, name, a, b in sorted(zip(text.tolist(), item.tolist(), first.tolist(), last.tolist(), strict=True)):
        if open_match and open_match[:2] == [i, name] and a <= open_match[3] + 1:
            open_match[3] = max(open_match[3], b)
        else:
            if open_match:
                yield tuple(open_match)
            open_match = [i, name, a, b]
    if open_match:
        yield tuple(open_match)


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_hit`` and ``items``.

    A phrase is ``width`` consecutive words of an item of ``items(item_id,
    text)``, or all words of a shorter one. ``n_hit`` counts the words of a
    document that lie in any place where a phrase occurs; ``items`` lists, in
    text order, the ids of the items that it comes from. Items without words
    match nothing, and an item without an id counts as hits but isn't listed.
    Columns of ``docs`` with those names are replaced.
    """
    spark = docs.sparkSession
    work = work_dir(spark, "benchmark-matches")
    items = items.select(F.col("item_id").cast("string").alias("item"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * PHRASES_PER_PASS)))
    items = write_table(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), f"{work}/items")
    texts = docs.select(text_key("text").alias("text_key"), "text")
    found = None
    for block in range(blocks):
        phrases = Phrases(items.where(F.col("block") == block).select("item", "text").toArrow(), width)
        if not block:  # one small set of items only needs its own words
            index = write_table(build_index(texts, phrases.terms if blocks == 1 else None), f"{work}/index")
        part = search(index, phrases, slack)
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("text_key").agg(F.first("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches"))
    # the words covered: from each match, those after the end of all matches before it
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda s, m: F.struct((s["n"] + F.greatest(F.lit(0).cast("long"), m["last"] - F.greatest(s["end"], m["first"] - 1))).alias("n"),
                              F.greatest(s["end"], m["last"]).alias("end")),
        lambda s: s["n"])
    key = free_name(docs, "_text_key")
    found = found.dropDuplicates(["text_key"]).select(
        F.col("text_key").alias(key), "n_words", covered.alias("n_hit"),
        F.array_remove(F.array_sort(F.array_distinct(F.col("matches.item"))), "").alias("items"))
    found = write_table(found, f"{work}/found")
    columns = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    return (docs.select(*(F.col(f"`{c}`") for c in columns)).withColumn(key, text_key("text"))
            .join(broadcast_if_small(found), key).drop(key))

"""Draws documents so that their words spread like those of a target corpus.

Words fall into a fixed number of buckets by checksum. A document weighs as
much as its buckets are more frequent in the target than in the documents.
Adding Gumbel noise to the weights and keeping the highest sums draws without
replacement. The lowest sum that is drawn is found by quickselect: each round
picks a few keys at random, counts the rows between them and goes on within
the part that holds the wanted place. Only drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import pieces
from spokes.llm.words import PLAIN_WORDS, Words, split_words
from spokes.operators.sample import chronological_index
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: Keys picked in a round of the search for the last drawn row.
PIVOTS = 31
#: Longer words go through zlib one by one.
_LONG_WORD = 64


@dataclass(frozen=True)
class Draw:
    """Draws ``percent`` of the documents with ``min_words`` words or more."""

    percent: int = 10
    min_words: int = 20
    buckets: int = 10_000
    seed: int = 2024


def bucket_counts(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How many words of all ``texts`` fall into each bucket.

    Each task adds up its own counts, so no more than ``buckets`` rows a task
    are shuffled and ``buckets`` rows reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            counts += np.bincount(word_buckets(split_words(batch["text"], PLAIN_WORDS), buckets), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def word_buckets(words: Words, buckets: int) -> np.ndarray:
    """The CRC-32 of each word, in lower case, modulo ``buckets``; all words of a batch advance byte by byte."""
    table = _crc_table()
    sizes = words.ends - words.starts
    order = np.argsort(-sizes, kind="stable")
    starts, longest = words.starts[order], sizes[order]
    state = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for at in range(int(longest[0]) if len(order) else 0):
        n = np.searchsorted(-longest, -at)  # the words with more than ``at`` bytes come first
        if at >= _LONG_WORD and n < 1000:
            for i in range(n):
                state[i] = _crc_of(words.data[starts[i]:starts[i] + longest[i]])
            break
        byte = words.data[starts[:n] + at]
        byte = byte + 32 * ((byte >= 65) & (byte <= 90)).astype(np.uint8)
        state[:n] = table[(state[:n] ^ byte) & 0xFF] ^ (state[:n] >> 8)
    out = np.empty(len(order), np.int64)
    out[order] = (state ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)
    return out


def _crc_of(data: np.ndarray) -> int:
    """The unfinished CRC-32 of one long word."""
    return crc32(data.tobytes().lower()) ^ 0xFFFFFFFF


@lru_cache
def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32, from its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural logarithm each bucket is more frequent in the target; every bucket counts one extra."""
    buckets = len(source)
    own, other = int(source.sum()) + buckets, int(target.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * other))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_features, weight)``: the number of words of each text and their mean gain, rounded down; 0 without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch["text"], PLAIN_WORDS)
            total = np.append(0, np.cumsum(gains[word_buckets(words, len(gains))]))[words.bounds]
            weight = np.diff(total) // np.maximum(words.counts, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words.counts), pa.array(weight)], ["doc_id", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of each row of ``docs(doc_id, text)``, drawn towards ``target(text)``.

    ``rank`` numbers drawn rows from 1, highest score first, then the
    smaller id, with null ids last; it is null for the others. Null texts
    have no words. Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, draw.buckets), bucket_counts(target, draw.buckets))
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((luck.cast("double") + 0.5) / 4294967296.0)))
    # the row number settles what score and id leave open
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id())
    keyed = write_table(scored, work_dir(docs.sparkSession, "resampled")).withColumn(
        "key", F.struct((-F.col("score")).alias("a"), F.col("doc_id").isNull().alias("b"), F.coalesce("doc_id", F.lit(0)).alias("c"), F.col("row").alias("d")))
    long_enough = F.col("n_features") >= draw.min_words
    last = kth_key(keyed.where(long_enough).select("key"), draw.percent, 100)
    chosen = long_enough & (F.col("key") <= last) if last is not None else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = chronological_index(keyed.where(chosen), [F.col("key")], "rank").select(*columns, "rank")
    return ranked.union(keyed.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))


def kth_key(keys: DataFrame, share: int, of: int) -> Column | None:
    """The largest of the lowest ``share / of`` of different ``keys(key)``, or none where that is less than one key."""
    rank = keys.count() * share // of
    if not rank:
        return None
    turn = 0
    while True:
        picked = [r.key for r in keys.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()]
        picked.sort()
        pivots = [F.struct(*(F.lit(v).alias(n) for n, v in key.asDict().items())) for key in picked]
        # keys below the first pivot are in part 0, the first pivot in part 1, those up to the second in part 2, ...
        part = sum((F.when(F.col("key") > p, 2).when(F.col("key") == p, 1).otherwise(0) for p in pivots), F.lit(0))
        sizes = dict(keys.groupBy(part.alias("part")).count().collect())
        for at in sorted(sizes):
            if rank <= sizes[at]:
                break
            rank -= sizes[at]
        if at % 2:
            return pivots[at // 2]
        if at:
            keys = keys.where(F.col("key") > pivots[at // 2 - 1])
        if at // 2 < len(pivots):
            keys = keys.where(F.col("key") < pivots[at // 2])
        turn += 1

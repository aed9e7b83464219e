"""Finds and cuts passages that repeat anywhere in a corpus.

A passage repeats when a run of ``width`` words also starts at another place,
in the same or another document. The search seeds and extends:

1. Winnowing picks anchors, short word runs chosen by their hash alone, so
   that every window of ``width`` words holds one and equal windows hold the
   same. Anchors found at only one place cannot lie in a repeat.
2. Around each anchor found at several places, the match is extended both
   ways by comparing the windows that chose this anchor. Windows that occur
   again are the repeats; overlapping ones join to the longest passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import integers, pieces, recurring_rows
from spokes.llm.columns import free_name
from spokes.llm.similarity import text_key
from spokes.llm.words import WRITTEN_WORDS, Words, split_words, window_hashes
from spokes.session import work_dir
from spokes.sources.tables import write_table


def anchor_places(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each whole window's first word, the place of its anchor, and all anchors' hashes by place."""
    short = max(1, width // 3)
    hashes = window_hashes(words, short)
    span, best, reach = width - short + 1, np.arange(len(hashes)), 1
    while reach < span:  # the smallest hash of `reach` places, leftmost of equals, then of more
        step = min(reach, span - reach)
        later = best[np.minimum(np.arange(len(best)) + step, len(best) - 1)] if len(best) else best
        best = np.where(hashes[later] < hashes[best], later, best)
        reach += step
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= np.repeat(words.bounds[1:], words.counts))
    return starts, best[starts], hashes


def first_two(*keys: np.ndarray) -> np.ndarray:
    """The rows, in order, that have the same keys as at most one row before them."""
    order = np.lexsort(keys)
    third = np.logical_and.reduce([key[order[2:]] == key[order[:-2]] for key in keys])
    return np.sort(np.delete(order, np.flatnonzero(third) + 2))


def _two_of_each(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Up to two rows of each text: two copies already make all of it repeat."""
    kept = first_two(integers(batch["text_key"]))
    return batch.take(pa.array(kept)) if len(kept) < batch.num_rows else batch


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``(text_key, starts)``: for each text with repeats, the first words of its repeating windows.

    Texts that several rows share repeat as a whole.
    """
    work = work_dir(docs.sparkSession, "repeated-windows")
    texts = docs.select(text_key("text").alias("text_key"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(map(_two_of_each, batches)):
            words = split_words(batch["text"], WRITTEN_WORDS)
            _, chosen, hashes = anchor_places(words, width)
            place = np.unique(chosen)
            found, key = hashes[place].view(np.int64), integers(batch["text_key"])[words.owners[place]]
            kept = first_two(found, key)  # a phrase that one text has very often is known to recur from two places
            yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(key[kept])], ["anchor", "text_key"])

    seeds = recurring_rows(texts.mapInArrow(anchors, "anchor long, text_key long"), "anchor")
    seeds = write_table(seeds.groupBy("text_key").agg(F.collect_set("anchor").alias("anchors")), f"{work}/seeds")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(map(_two_of_each, batches)):
            words = split_words(batch["text"], WRITTEN_WORDS)
            starts, chosen, hashes = anchor_places(words, width)
            known = np.unique(batch["anchors"].flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            found = hashes[chosen]
            starts = starts[known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found]
            owner = words.owners[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(words, width)[starts].view(np.int64)), pa.array(integers(batch["text_key"])[owner]),
                 pa.array(starts - words.bounds[owner])], ["window", "text_key", "start"])

    extended = texts.join(seeds, "text_key").mapInArrow(windows, "window long, text_key long, start long")
    repeats = recurring_rows(extended, "window").groupBy("text_key").agg(F.collect_set("start").alias("starts"))
    return write_table(repeats, f"{work}/repeats")


def cut_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    Every copy of a passage of ``width`` words or more goes, the first
    included; judged on the texts as given. Kept words keep the white space
    after them. Null texts stay null, with no words. Columns named ``n_words``
    or ``n_removed`` are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")]
    key, places = free_name(docs, "_text_key"), free_name(docs, "_starts")
    repeats = repeated_windows(docs, width).withColumnsRenamed({"text_key": key, "starts": places})
    joined = (docs.select(*columns).withColumn(key, text_key("text")).join(repeats, key, "left").drop(key)
              .withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}))
    result = joined.drop(places)
    schema, names = result.schema, result.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch["text"], WRITTEN_WORDS)
            starts = batch[places]
            gone = np.zeros(len(words.hashes) + 1, np.int64)
            lists = np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False))
            texts = batch["text"]
            removed = np.zeros(batch.num_rows, np.int64)
            if len(lists):
                sizes = starts.value_lengths().to_numpy(zero_copy_only=False)[lists].astype(np.int64)
                first = np.repeat(words.bounds[lists], sizes) + starts.flatten().to_numpy(zero_copy_only=False)
                np.add.at(gone, first, 1)
                np.add.at(gone, first + width, -1)
                drop = np.cumsum(gone)[:-1] > 0
                removed = np.bincount(words.owners[drop], minlength=batch.num_rows)
                texts = texts.to_pylist()
                for i in np.flatnonzero(removed):
                    texts[i] = _kept_text(words, i, drop)
                texts = pa.array(texts, batch["text"].type)
            columns = {"text": texts, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([columns[c] if c in columns else batch[c] for c in names], names)

    return joined.mapInArrow(cut, schema)


def _kept_text(words: Words, i: int, drop: np.ndarray) -> str:
    """Text ``i`` without its dropped words and the white space after each."""
    a, b = words.bounds[i], words.bounds[i + 1]
    starts = words.starts[a:b]
    ends = np.append(starts[1:], words.ends[b - 1])
    return words.data[starts[0]:ends[-1]][np.repeat(~drop[a:b], ends - starts)].tobytes().decode()

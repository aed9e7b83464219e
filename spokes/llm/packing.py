"""Packs documents into token sequences of one length, with few gaps.

Each document goes where the sum of the squared numbers of open sequences per
remaining gap becomes smallest. That keeps gaps of every size in stock, so
most sequences fill up exactly. The shortest fifth of the pieces wait. In the
end they and the stock that is left are packed longest first, each into the
smallest gap that holds it, as no later documents will come to use it.

Pieces are dealt at random into blocks of a set size, and a block is packed
on its own. More documents make more blocks, never larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import integers, pieces, whole_groups
from spokes.llm.byte_pairs import byte_coder
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: Pieces packed together, on average.
BLOCK_PIECES = 10_000
_NONE = -(1 << 40)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of ``docs(doc_id, text)``, cut to ``length`` where longer.

    ``end_id`` ends each document; a null text is empty and so has only that.
    Pieces count from 0; the first takes what is over, and the rest are full.
    ``ids`` are little-endian unsigned 32-bit integers. Rows are encoded one
    by one, so repeated rows and null ids stay as they are.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=1 << 20):
            cut = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), byte_coder(tokenizer).encode(t or "" for t in batch["text"].to_pylist()), strict=True):
                ids += end
                size = len(ids) // 4
                bounds = [0, *range(size % length or length, size + 1, length)]
                cut += [(doc, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cut, strict=True), types, strict=True)], names)

    names, types = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def packed(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` with the ``sequence_id`` each is packed into and its ``offset`` there.

    ``length``, from 1 to ``capacity``, says how much of a sequence a row
    takes. The rows of a sequence follow each other without gaps from 0.
    Other columns stay; those named like the two new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    numbered = rows.select("length", F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.monotonically_increasing_id().alias("number"))
    numbered = write_table(numbered, work_dir(rows.sparkSession, "packing"))
    full, short = numbered.where(F.col("length") >= capacity), numbered.where(F.col("length") < capacity)
    blocks = max(1, ceil(short.count() / BLOCK_PIECES))
    schema = short.select("row", F.col("number").alias("sequence_id"), F.col("number").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            for block in np.unique(integers(table["block"])).tolist():
                group = table.filter(pa.compute.equal(table["block"], block))
                sequence, offset = places(integers(group["length"]), capacity)
                out = pa.table({"row": group["row"], "sequence_id": sequence + (block << 32), "offset": offset})
                yield from out.to_batches(max_chunksize=2000)

    dealt = short.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks)))
    placed = dealt.repartition("block").sortWithinPartitions("block", "number").select("block", "length", "row").mapInArrow(run, schema)
    alone = full.select("row", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(alone).select("row.*", "sequence_id", "offset")


def places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, numbered from 0, and the offset there of each of ``lengths``, all under ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    short, others = np.split(order, [len(order) // 5])
    done, left = _fill(np.sort(others), lengths, capacity, _squares)
    rest = np.array([*short.tolist(), *(i for bin in left for i in bin)], np.int64)
    rest = rest[np.argsort(-lengths[rest], kind="stable")]
    again = _fill(rest, lengths, capacity, _smallest_gap)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, bin in enumerate([*done, *again[0], *again[1]]):
        sequence[bin] = number
        offset[bin] = np.cumsum(lengths[bin]) - lengths[bin]
    return sequence, offset


def _fill(items: np.ndarray, lengths: np.ndarray, capacity: int, choose) -> tuple[list, list]:
    """Full and open sequences, as lists of items placed one by one into the gap that ``choose`` takes."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    stock = np.full(capacity + 1, _NONE)  # the same, where there are any
    stock[capacity] = 0  # a new sequence is always at hand
    bins: list[list] = [[] for _ in range(capacity + 1)]
    full = []
    for item, length in zip(items.tolist(), lengths[items].tolist(), strict=True):
        left = choose(count, stock, length)
        gap = left + length
        bin = bins[gap].pop() if gap < capacity else []
        bin.append(item)
        if gap < capacity:
            count[gap] -= 1
            stock[gap] = count[gap] or _NONE
        if left:
            count[left] += 1
            stock[left] = count[left]
            bins[left].append(bin)
        else:
            full.append(bin)
    return full, [bin for same in bins for bin in same]


def _squares(count: np.ndarray, stock: np.ndarray, length: int) -> int:
    """The gap to leave for the smallest sum of squares: n more squares add 2n + 1 and one less takes 2n - 1 away."""
    change = 2 * (count[:len(count) - length] - stock[length:]) + 2
    change[0] -= 1  # filling up leaves no gap to count
    change[-1] -= 1  # a new sequence takes no gap away
    return int(change.argmin())


def _smallest_gap(count: np.ndarray, stock: np.ndarray, length: int) -> int:
    return int((stock[length:] > _NONE).argmax())

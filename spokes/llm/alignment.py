"""Aligns the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) make of the same texts.

No token of either side reaches over a single space, so such spaces cut a text
into windows, mostly of one word. Texts repeat their words, so each different
window of a block is encoded and aligned once: bytes where both sides end a
token cut it into groups, and tokens of a group are linked.

Texts are handled in blocks of some megabytes. A block is stored as its
different windows and the number of the window at each place, and it passes
on which id pairs are linked in how many of its documents. The sums over all
blocks come back to each block for its own pairs only, so that no task and no
broadcast holds the pairs of the whole corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.arrow import integers, pieces
from spokes.llm.byte_pairs import byte_coder
from spokes.llm.pieces import coder
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: A block ends after so many bytes of text.
BLOCK_BYTES = 2 << 20
#: Windows encoded at a time, as lists of ids take many times the memory of arrays.
ENCODED_WINDOWS = 1 << 14
#: A space between two other characters than white space. Both sides encode what is before and after it on their own.
SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")


@dataclass
class Tokens:
    """The tokens that one side makes of many windows."""

    ids: np.ndarray
    sizes: np.ndarray  #: tokens of each window


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, then the same for the next start."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def tokens(windows: list[str], byte_tokenizer: str, piece_model: str) -> tuple[Tokens, Tokens]:
    """The tokens of both sides for a space and each window; none where a side spells it differently."""
    first, second = byte_coder(byte_tokenizer), coder(piece_model)
    sides: tuple[list, list] = [_tokens([])], [_tokens([])]
    for at in range(0, len(windows), ENCODED_WINDOWS):
        some = windows[at:at + ENCODED_WINDOWS]
        found = second.model.encode(some, num_threads=1)
        # every byte is in the vocabulary of side A, so that its tokens always spell the window
        same = [b"".join(second.bytes[i] for i in ids) == f" {window}".encode() for ids, window in zip(found, some, strict=True)]
        sides[0].append(_tokens([first.model.encode_ordinary(f" {window}") if s else [] for window, s in zip(some, same, strict=True)]))
        sides[1].append(_tokens([ids if s else [] for ids, s in zip(found, same, strict=True)]))
    return tuple(Tokens(np.concatenate([t.ids for t in side]), np.concatenate([t.sizes for t in side])) for side in sides)


def _tokens(ids: list[list[int]]) -> Tokens:
    return Tokens(np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids)))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; faster than ``np.unique`` where most are different."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class Windows(dict):
    """Numbers windows in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        return number


class Block:
    """Documents as numbers of the different windows they are made of."""

    def __init__(self) -> None:
        self.windows = Windows()
        self.documents: list = []
        self.sizes: list[int] = []
        self.numbers = array("I")

    def add(self, documents: pa.Array, texts: pa.Array) -> None:
        self.documents += documents.to_pylist()
        for text in texts.to_pylist():
            found = SINGLE_SPACE.split(text) if text else []
            self.sizes.append(len(found))
            self.numbers.extend(map(self.windows.__getitem__, found))

    def batch(self, number: int, a: Tokens, b: Tokens, lengths: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        """The block as one row, with the pairs linked in it and how many of its documents hold each.

        ``a`` and ``b`` are the tokens of the windows. A text with a window that has none has no tokens either.
        """
        sizes, numbers = np.array(self.sizes, np.int64), np.frombuffer(self.numbers, np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        spelled = np.bincount(owner, a.sizes[numbers] == 0, len(sizes)) == 0
        numbers, owner, sizes = numbers[spelled[owner]], owner[spelled[owner]], sizes * spelled
        links = Links.between((a.ids, a.sizes), (b.ids, b.sizes), lengths)
        pairs, place = np.unique(links.pairs, return_inverse=True)
        # a document counts once for a pair, so first its different windows, then their different pairs
        owner, window = np.divmod(distinct(owner * len(self.windows) + numbers), max(1, len(self.windows)))
        count = np.diff(links.bounds)[window]
        held = distinct(np.repeat(owner, count) * len(pairs) + place[ranges(links.bounds[window], count)]) % max(1, len(pairs))
        row = [number, self.documents, sizes.tolist(), *(_pack(x.astype("<u4")) for x in (numbers, a.sizes, a.ids, b.sizes, b.ids)),
               _pack(pairs), _pack(np.bincount(held, minlength=len(pairs)))]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK_TYPES.values(), strict=True)], list(_BLOCK_TYPES))


_BLOCK_TYPES = {"block": pa.int64(), "documents": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64())} | dict.fromkeys(
    ("numbers", "n_a", "a", "n_b", "b", "pairs", "held"), pa.binary())
_BLOCK_SCHEMA = "block long, documents array<long>, sizes array<long>, " + ", ".join(f"{c} binary" for c in list(_BLOCK_TYPES)[3:])


def _pack(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, dtype: str = "<u4") -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), dtype).astype(np.int64)


@dataclass
class Links:
    """Which tokens of side A share a group with which of side B, for many windows."""

    pairs: np.ndarray  #: linked ids, A above B in one integer
    times: np.ndarray  #: how often
    bounds: np.ndarray  #: links of window i are ``bounds[i]:bounds[i + 1]``
    groups: tuple[np.ndarray, np.ndarray]  #: the group of each token of A and of B
    windows: np.ndarray  #: the window of each group

    @classmethod
    def between(cls, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], lengths: tuple[np.ndarray, np.ndarray]) -> Links:
        """Aligns windows given as (all ids, tokens in each window) of each side; ``lengths`` are the bytes of each id."""
        ends = [np.cumsum(size[ids]) for (ids, _), size in zip((a, b), lengths, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = tuple(np.searchsorted(shared, end) for end in ends)
        last = np.searchsorted(ends[0], shared)
        windows = np.searchsorted(np.cumsum(a[1]), last, "right")
        # equal ids of a group count together, so that a long run of one character makes few links
        (x, many_x), (y, many_y) = (np.unique(group << 32 | ids, return_counts=True) for group, (ids, _) in zip(groups, (a, b), strict=True))
        first = np.searchsorted(y >> 32, np.arange(len(shared) + 1))
        partners = np.diff(first)[x >> 32]
        at = ranges(first[x >> 32], partners)
        pairs = np.repeat(x & 0xFFFFFFFF, partners) << 32 | y[at] & 0xFFFFFFFF
        bounds = np.searchsorted(windows[np.repeat(x >> 32, partners)], np.arange(len(a[1]) + 1))
        return cls(pairs, np.repeat(many_x, partners) * many_y[at], bounds, groups, windows)

    def texts(self, a: np.ndarray, b: np.ndarray) -> list[str]:
        """Each window's groups as ``;a1,a2|b1;a3|b2,b3`` with the ids of both sides."""
        side = np.concatenate([2 * self.groups[0], 2 * self.groups[1] + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.append(True, side[1:] != side[:-1])[:len(side)], side % 2, 2)
        parts = [f"{';|,'[m]}{i}" for m, i in zip(mark.tolist(), np.concatenate([a, b])[order].tolist(), strict=True)]
        bounds = np.searchsorted(self.windows[side // 2], np.arange(len(self.bounds))).tolist()
        return ["".join(parts[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of both tokenizers line up in each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` between tokens of a group, ``n_best`` of them whose id pair is
    linked in more documents than any other of its A id (or as many),
    ``count_sum`` of those document counts over all links, and ``groups`` as
    text: ``a1,a2|b1;a3|b2,b3``.

    Both sides encode a space and the text; names of special tokens are
    plain text. Texts that are null or empty, or that one side's tokens
    don't spell byte for byte, have no tokens. Each row is a document.
    """
    spark = docs.sparkSession

    def lengths() -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, side.bytes), np.int64, len(side.bytes)) for side in (byte_coder(byte_tokenizer), coder(piece_model)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return block.batch(number, *tokens(list(block.windows), byte_tokenizer, piece_model), lengths())

        number, block, size = TaskContext.get().partitionId() << 32, Block(), 0
        for batch in pieces(batches, max_bytes=1 << 20):
            block.add(batch["doc_id"], batch["text"])
            size += batch["text"].nbytes
            if size >= BLOCK_BYTES:
                yield packed()
                number, block, size = number + 1, Block(), 0
        if block.documents:
            yield packed()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, count in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "held")), strict=True):
                pairs = _unpack(pairs, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(_unpack(count, "<i8"))], ["block", "pair", "n"])

    def rated(block: pa.Table, sums: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        a, b = ((_unpack(row[side]), _unpack(row["n_" + side])) for side in "ab")
        links = Links.between(a, b, lengths())
        order = np.argsort(integers(sums["pair"]))
        place = order[np.searchsorted(integers(sums["pair"])[order], links.pairs)]
        numbers, bounds = _unpack(row["numbers"]), np.append(0, np.cumsum(np.array(row["sizes"], np.int64)))

        def of_links(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[links.bounds])

        values = {
            "n_a": a[1], "n_b": b[1], "n_groups": np.bincount(links.windows, minlength=len(a[1])), "n_links": of_links(links.times),
            "n_best": of_links(links.times * integers(sums["best"])[place]), "count_sum": of_links(links.times * integers(sums["n"])[place])}
        texts = np.array(links.texts(a[0], b[0]), object)[numbers].tolist()
        return pa.table({"doc_id": pa.array(row["documents"], pa.int64())}
                        | {name: np.diff(np.append(0, np.cumsum(value[numbers]))[bounds]) for name, value in values.items()}
                        | {"groups": pa.array(["".join(texts[i:j])[1:] for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())})

    blocks = write_table(docs.select("doc_id", "text").mapInArrow(split, _BLOCK_SCHEMA), f"{(work := work_dir(spark, 'aligned'))}/blocks")
    pairs = blocks.select("block", "pairs", "held").mapInArrow(held, "block long, pair long, n long")
    every = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    # an id of side A has no more partners than side B has ids
    best = (F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))).cast("long").alias("best")
    every = write_table(every.select("pair", "n", best), f"{work}/pairs")
    sums = pairs.select("block", "pair").join(every, "pair").select("block", "pair", "n", "best")
    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        rated, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")

"""Token ids in flat files that can be memory-mapped, and token counts.

A token file holds the ids of documents in ascending order of their id, as
little-endian unsigned integers of 16 bits if the vocabulary allows it, else
of 32. Then come, as 64-bit integers, the document ids, the place in the file
after each document's last token, and how many documents and tokens there
are. The file ends with the end-of-document id once more. Where a file begins
in the whole corpus is the sum of the tokens of the files before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.arrow import pieces
from spokes.llm.encoding import encoder
from spokes.operators.sizing import broadcast_if_small

#: Stands for a null document id in token files.
NO_ID = -(1 << 63)


@dataclass
class TokenFile:
    """The documents of one token file, over its bytes or a memory map of them."""

    ids: np.ndarray  #: all token ids
    documents: np.ndarray  #: document ids
    ends: np.ndarray  #: the end of each document in ``ids``

    @classmethod
    def over(cls, data: np.ndarray | bytes, width: int) -> TokenFile:
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        end = len(data) - width
        documents, tokens = np.frombuffer(data[end - 16:end].tobytes(), ">i8").tolist()
        tail = tokens * width
        return cls(np.frombuffer(data[:tail], f"<u{width}"), np.frombuffer(data[tail:tail + 8 * documents].tobytes(), "<i8"),
                   np.frombuffer(data[tail + 8 * documents:end - 16].tobytes(), "<i8"))

    @classmethod
    def map(cls, path: str, width: int) -> TokenFile:
        """Maps a file into memory, reading no more of it than is used."""
        return cls.over(np.memmap(path, np.uint8, "r"), width)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> int:
    """Encodes ``docs(doc_id, text)`` into new token files under ``path``; returns the bytes of an id.

    Every document ends with ``end_id``, whose bytes must all be under 128.
    Null texts are empty, null ids come first, and rows with equal ids
    follow each other.
    """
    width = encoder(tokenizer).dtype.itemsize
    mark = end_id.to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, sizes = [], []
        for batch in pieces(batches, max_bytes=1 << 20):
            ids, bounds = encoder(tokenizer).encode(batch["text"], end_id)
            documents.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
            sizes.append(np.diff(bounds))
            data = ids.tobytes()
            yield _records([data[a:b - width] for a, b in zip((bounds[:-1] * width).tolist(), (bounds[1:] * width).tolist(), strict=True)])
        size = np.concatenate([np.zeros(0, np.int64), *sizes])
        tail = np.concatenate([np.zeros(0, np.int64), *documents, np.cumsum(size)]).astype("<i8").tobytes()
        yield _records([tail + np.array([len(size), size.sum()], ">i8").tobytes()])

    # the writer ends every row with the id that ends a document
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, "data binary").select(F.col("data").cast("string")).write.option("lineSep", mark.decode("ascii")).text(path)
    return width


def _records(values: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["data"])


def read_token_files(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the token files under ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path)
    total = F.conv(F.hex(F.substring("content", -8 - width, 8)), 16, 10).cast("long")
    totals = files.select("path", total.alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("path", F.coalesce(before, F.lit(0)).cast("long").alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, base in zip(batch["content"], batch["base"].to_pylist(), strict=True):
                file = TokenFile.over(content.as_py(), width)
                sums = [zlib.crc32(file[i].astype("<u4").tobytes()) for i in range(len(file.ends))]
                starts = np.append(0, file.ends)[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.documents, mask=file.documents == NO_ID), pa.array(starts + base), pa.array(file.ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.select("path", "content").join(broadcast_if_small(bases), "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def length_histogram(docs: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """How many documents encode to each length, with what that means for every context limit.

    One row per ``n_tokens`` that occurs: ``n_docs`` of that length,
    ``docs_longer`` and their ``tokens_longer``, the share of documents up to
    it (``quantile``), ``total_tokens`` of all documents, and
    ``truncated_tokens``, what is left when every document is cut to
    ``n_tokens``. Null texts have no tokens but ``end_id``, if given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, counts = np.unique(np.diff(encoder(tokenizer).encode(batch["text"], end_id)[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(counts)], ["n_tokens", "n"])

    histogram = docs.select("text").mapInArrow(run, "n_tokens long, n long").groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))
    # one row per different length, so a single ordered pass over them is small
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        "n_tokens", "n_docs", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("n_docs").over(every).alias("total_docs"), F.sum(tokens).over(every).alias("total_tokens"))
    return sums.select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer", (1 - F.col("docs_longer") / F.col("total_docs")).alias("quantile"), "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("truncated_tokens"))

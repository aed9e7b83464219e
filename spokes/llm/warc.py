r"""WARC archives: written with deduplicated payloads, read in splits.

A record starts with the line ``WARC/1.0``, but so may a line inside a
payload. Archives are read by splitting files at that line, so that tasks can
share a large file; each piece is a candidate record, and its header says
where the next record must start. From a file's first record, pointer jumping
follows these links, twice as far in every round. Only candidates on the chain
are records; the others are parts of the payload before them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spokes.llm.arrow import pieces
from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed, work_dir
from spokes.sources.tables import write_table

MAGIC, END = b"WARC/1.0\r\n", b"\r\n\r\n"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
_ID = "<urn:page:%s>"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """One WARC record per row of ``pages(page_id, url, html)``, in new files under ``path``.

    Of rows with equal payloads of ``min_bytes`` or more, that with the
    smallest id holds the payload and the others are revisits of it. Payloads
    without any id, and repeated rows of the smallest, are written in full.
    A null html is an empty payload, a null url is left out.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text")).withColumn("digest", F.sha1("text"))
    first = (rows.where(F.octet_length("text") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    rows = rows.join(broadcast_if_small(checkpointed(first)), "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_record(r) for r in batch.to_pylist()], pa.binary())], ["record"])

    # the writer ends every row with the line break that ends a WARC record
    rows.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", END.decode()).text(path)


def _record(row: dict) -> bytes:
    payload, page, first = row["text"].encode(), row["page_id"], row["first"]
    revisit = first is not None and first != page
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _ID % ("" if page is None else page),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if row["url"] is not None:
        head["WARC-Target-URI"] = quote(row["url"], safe="".join(map(chr, range(33, 127))))
    if revisit:
        head |= {"WARC-Refers-To": _ID % first, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return MAGIC + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _headers(data: bytes) -> tuple[dict[str, str], int]:
    """The header lines at the start of ``data``, and where the block begins; nothing if they don't end."""
    end = data.find(END)
    lines = data[:max(end, 0)].decode("utf-8", "replace").split("\r\n")
    return dict(line.split(": ", 1) for line in lines if ": " in line), end + len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: ids, payload size and digest, type, the page referred to, url and payload.

    Size and digest are those of the full payload, computed from it for
    responses and taken from the header for revisits, whose payload is null.
    """
    lines = spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("data"))
    work = work_dir(spark, "read-archives")
    # where each split's first piece begins: the sizes of all pieces before it
    splits = write_table(lines.groupBy("file", "block").agg(F.sum(F.octet_length("data") + len(MAGIC)).alias("size")), f"{work}/splits")
    before = F.sum("size").over(_in_order("block")) - F.col("size")
    placed = lines.join(F.broadcast(splits.select("file", "block", before.alias("base"))), ["file", "block"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file, start, data in _pieces(batches):
            head, begin = _headers(data)
            size = head.get("Content-Length", "")
            follows = start + begin + int(size) + len(END) + len(MAGIC) if size.isdigit() and begin >= len(END) else None
            yield file, start, follows

    links = write_table(placed.mapInArrow(_rows(candidates, file=pa.string(), start=pa.int64(), next=pa.int64()),
                                          "file string, start long, next long").where("start > 0"), f"{work}/links")
    owned = links.groupBy("file").applyInArrow(_chained, "file string, start long, record long")
    broken = checkpointed(owned.where("start != record"))
    raw = placed.mapInArrow(_rows(_pieces, file=pa.string(), start=pa.int64(), data=pa.binary()), "file string, start long, data binary").where("start > 0")
    if broken.isEmpty():
        joined = raw.select("data")
    else:
        parts = broken.union(broken.select("file", "record", "record").distinct())
        tagged = raw.join(broadcast_if_small(parts), ["file", "start"], "left")
        again = F.transform(F.array_sort(F.collect_list(F.struct("start", "data"))), lambda p: p["data"])
        # the separator that split a payload is put back
        merged = tagged.where("record is not null").groupBy("file", "record").agg(again.alias("parts")).select(
            F.aggregate(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)),
                        lambda s, p: F.concat(s, F.lit(MAGIC), p)).alias("data"))
        joined = tagged.where("record is null").select("data").union(merged)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in pieces(batches, "data"):
            rows = [_parsed(x) for x in batch["data"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return joined.mapInArrow(parse, _RECORD)


def _in_order(column: str) -> WindowSpec:
    return Window.partitionBy("file").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Each piece with its file and place; pieces of a split come in their order."""
    split, at = None, 0
    for batch in batches:
        for small in pieces([batch], "data"):
            for file, block, base, data in zip(*(small[c].to_pylist() for c in ("file", "block", "base", "data")), strict=True):
                if split != (file, block):
                    split, at = (file, block), base
                yield file, at, data
                at += len(data) + len(MAGIC)


def _rows(function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], **types: pa.DataType) -> Callable:
    """An Arrow function from one that yields tuples, in batches of a few megabytes."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)], list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in function(batches):
            rows.append(row)
            held += 100 + sum(len(x) for x in row if isinstance(x, bytes))
            if held > 4 << 20:
                yield batch(rows)
                rows, held = [], 0
        if rows:
            yield batch(rows)

    return run


def _chained(links: pa.Table) -> pa.Table:
    """For each candidate of a file, the record that it is or lies in.

    Only the places of candidates come together here, some bytes for each
    record of one archive file.
    """
    links = links.sort_by("start")
    start = links["start"].to_numpy()
    follows = links["next"].fill_null(-1).to_numpy()
    jump = np.searchsorted(start, follows)
    jump = np.where(np.append(start, -2)[jump] == follows, jump, len(start))  # a last place that leads nowhere else
    jump = np.append(jump, len(start))
    reached = np.zeros(len(jump), bool)
    reached[0] = True
    for _ in range(len(start).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    record = np.maximum.accumulate(np.where(reached[:-1], start, 0))
    return pa.table({"file": links["file"], "start": start, "record": record})


def _parsed(data: bytes) -> tuple:
    head, begin = _headers(data)
    block = data[begin:begin + int(head["Content-Length"])]
    http, start = _headers(block)

    def page(value: str | None) -> int | None:
        digits = (value or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    page_id, kind, url = page(head.get("WARC-Record-ID")), head.get("WARC-Type"), head.get("WARC-Target-URI")
    if kind == "revisit":
        return page_id, int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:"), kind, page(head.get("WARC-Refers-To")), url, None
    payload = block[start:]
    return page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), kind, None, url, payload

"""Small helpers for Arrow functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def integers(column: pa.Array) -> np.ndarray:
    """A column of non-null 64-bit integers as a numpy array."""
    return column.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches with about ``max_bytes`` of text or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                yield batch.slice(a, b - a)


def blobs(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per slice ``data[bounds[i]:bounds[i + 1]]``."""
    data = np.ascontiguousarray(data)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer((bounds * data.itemsize).astype(np.int64)), pa.py_buffer(data.view(np.uint8))]).cast(pa.binary())


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables that each hold complete groups of ``keys``, from batches sorted by them.

    Only the last group of a batch waits for the next batch, so memory is
    bounded by a batch and the largest group.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = group_starts(table, keys)
        last = int(starts[-1])
        if waiting and (last > 0 or not _same_group(waiting[-1], table, keys)):
            if _same_group(waiting[-1], table, keys):
                yield pa.concat_tables([*waiting, table.slice(0, last)])
            else:
                yield pa.concat_tables(waiting)
                if last:
                    yield table.slice(0, last)
            waiting = [table.slice(last)]
        elif last:
            yield table.slice(0, last)
            waiting = [table.slice(last)]
        else:
            waiting.append(table)
    if waiting:
        yield pa.concat_tables(waiting)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal ``keys`` in a non-empty table."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = integers(table[key])
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _same_group(before: pa.Table, after: pa.Table, keys: Sequence[str]) -> bool:
    return all(before[k][before.num_rows - 1] == after[k][0] for k in keys)


def recurring_rows(rows: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is on more than one row.

    All columns are non-null 64-bit integers. With ``distinct``, equal rows
    count once and are returned once. Rows are shuffled by ``key``, sorted and
    then streamed, so a very frequent key takes no more memory than a rare one.
    """
    names = [key, *(c for c in rows.columns if c != key)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, met = np.zeros((len(names), 0), np.int64), False  # the last row waits for the next batch
        for batch in batches:
            table = np.concatenate([waiting, np.stack([integers(batch[c]) for c in names])], 1)
            if distinct and table.shape[1]:
                table = table[:, np.append(True, (table[:, 1:] != table[:, :-1]).any(0))]
            same = table[0, 1:] == table[0, :-1]
            kept = np.append(same, False) | np.append(met, same)
            yield _batch(table[:, :-1][:, kept[:-1]], names)
            waiting, met = table[:, -1:], bool(kept[-1])
        if met:
            yield _batch(waiting, names)

    return (rows.select(*names).repartition(key).sortWithinPartitions(*(names if distinct else [key]))
            .mapInArrow(run, ", ".join(f"{c} long" for c in names)))


def _batch(table: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in table], list(names))

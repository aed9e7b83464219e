"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

Every pair at or over the threshold is found, without comparing all pairs:

1. Sets of similar size share a size band, and each is dealt into bins by hash.
   A shingle that only one of two sets has changes one bin, so a set with more
   bins of several shingles than it can differ in from a linked one has such a
   bin in common with it. A tile is one bin's content within a band. The few
   sets with too few such bins also enter tiles of single shingles, those with
   the lowest hashes: linked sets have one of them in common. Only sets that
   meet in a tile are compared, and unlike texts seldom meet.
2. Within a tile, the bit counts of hashed bitmaps bound the overlap from
   above; pairs that cannot reach the threshold go.
3. What is left is decided by counting the shingles that two sets share.

Links are first sought between each set and its closest partner. Sets found
connected that way are not compared with each other again, so a group of many
near copies costs about one comparison for each copy and not for each pair.
Other sets are counted within their tile, which passes on only as many links
as it takes to connect them: no list of pairs is made, however many sets are
just under the threshold. Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import group_starts, integers, pieces, recurring_rows, whole_groups
from spokes.llm.columns import free_name
from spokes.llm.words import FOLDED_WORDS, mix, split_words, window_hashes
from spokes.operators.components import connected_components
from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed, work_dir
from spokes.sources.tables import write_table

#: Sets of a tile compared in one go; larger tiles are dealt into blocks of
#: this size and every pair of blocks is compared on its own.
TILE_BLOCK = 1000
#: Shingles of the sets of such a block, where whole sets are compared.
BLOCK_SHINGLES = 4 << 20
_BINS, _BANDS, _SINGLE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of ``width`` words link at a Jaccard similarity of ``percent`` or more."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("percent must be from 50 to 100")

    def reached(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether ``overlap`` is enough for two sets whose sizes sum to ``sizes``."""
        return 100 * overlap >= self.percent * (sizes - overlap)

    def most_apart(self, sizes: np.ndarray) -> np.ndarray:
        """How many shingles sets of these sizes and a linked one can differ in."""
        return 100 * sizes // self.percent - sizes

    def bands(self) -> np.ndarray:
        """Rows of (smallest size, largest size, bins), up to 2**31 shingles.

        There are as few bins as give nearly every set more bins of several
        shingles than it can differ in from a linked one.
        """
        low, rows = 1, []
        while low < 1 << 31:
            high = max(low, int(low * max(1.5, 105 / self.percent)))
            bins = np.unique(np.geomspace(high / 32 + 1, 2 * high, 100).astype(np.int64))
            sizes = np.array([[low * self.percent // 100], [high]])
            each = sizes / bins
            several = bins * (1 - np.exp(-each) * (1 + each))
            room = (several - np.sqrt(bins) - self.most_apart(sizes)).min(0)  # three times the usual deviation and more
            rows.append((low, high, bins[np.argmax(room >= min(0, room.max()))]))
            low = high + 1
        return np.array(rows)


@dataclass
class Shingles:
    """Sorted distinct shingles of each text of a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def keys(self) -> np.ndarray:
        """A hash of each whole set; 0 for empty sets."""
        return _sums(mix(self.hashes), self.bounds, self.sizes)


def _sums(values: np.ndarray, bounds: np.ndarray, salt: np.ndarray) -> np.ndarray:
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = mix(np.add.reduceat(values, bounds[full]) + salt[full].astype(np.uint64))
    return out


def shingles(texts: pa.Array, width: int) -> Shingles:
    """The distinct n-grams of ``width`` words of each text; a shorter text is one n-gram."""
    words = split_words(texts, FOLDED_WORDS)
    counts = words.counts
    hashes = window_hashes(words, width)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = words.bounds[i], words.bounds[i + 1]
        hashes[a] = mix(window_hashes(type(words)(words.hashes[a:b], None, None, None, None), width)[:1] + np.uint64(b - a))[0]
    first = np.cumsum(sizes) - sizes
    kept = hashes[np.repeat(words.bounds[:-1] - first, sizes) + np.arange(sizes.sum())]
    bounds = np.append(first, sizes.sum())
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        kept[a:b].sort()
    new = np.ones(len(kept), bool)
    new[1:] = kept[1:] != kept[:-1]
    new[first[sizes > 0]] = True
    return Shingles(kept[new], np.append(0, np.cumsum(new))[bounds])


def tile_keys(sets: Shingles, bands: np.ndarray, measure: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of each set, as (set number, tile key) arrays.

    A set enters its own band and, if a larger linked set could be in it, the next.
    """
    sizes = sets.sizes
    own = np.searchsorted(bands[:, 1], sizes)
    above = np.minimum(own + 1, len(bands) - 1)
    reaching = np.flatnonzero((sizes > 0) & (100 * sizes >= measure.percent * bands[above, 0]))
    found, unsure = [], np.zeros(len(sizes), bool)
    for chosen, band in ((np.flatnonzero(sizes), own), (reaching, above)):
        found.append(_band_tiles(sets, chosen, band, bands))
        entered = np.bincount(found[-1][0], minlength=len(sizes))
        unsure[chosen] |= entered[chosen] <= measure.most_apart(sizes[chosen])
    found.append(_single_tiles(sets, np.flatnonzero(unsure), measure))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _first_of(sets: Shingles, chosen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest ``counts`` shingles of each chosen set, and where each set's begin."""
    first = np.cumsum(counts) - counts
    return sets.hashes[np.repeat(sets.bounds[chosen] - first, counts) + np.arange(counts.sum())], first


def _band_tiles(sets: Shingles, chosen: np.ndarray, band: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tile for each bin with several shingles."""
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sizes = sets.sizes[chosen]
    hashes, first = _first_of(sets, chosen, sizes)
    # sorted hashes fall into bins in order, so each bin is one run
    at = ((hashes >> np.uint64(32)) * np.repeat(bands[band[chosen], 2], sizes).astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    several = np.diff(np.append(starts, len(at))) > 1
    owner = chosen[np.searchsorted(first, starts[several], "right") - 1]
    content, number = np.add.reduceat(mix(hashes), starts)[several], at[starts[several]]
    return owner, mix(content + number * _BINS + band[owner].astype(np.uint64) * _BANDS)


def _single_tiles(sets: Shingles, chosen: np.ndarray, measure: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """A tile for each of the lowest shingles, one more than a linked set can lack."""
    counts = sets.sizes[chosen] * (100 - measure.percent) // 100 + 1
    return np.repeat(chosen, counts), mix(_first_of(sets, chosen, counts)[0] + _SINGLE)


def ngram_groups(docs: DataFrame, measure: Similarity = Similarity(), text: str = "text") -> DataFrame:
    """``(text_key, n_shingles, group_key)`` of each different text of ``docs``.

    ``text_key`` is :func:`text_key` of the text. Texts have the same
    ``group_key`` when a chain of links joins them. Null texts and texts
    without words have no shingles and a null ``group_key``.
    """
    work = work_dir(docs.sparkSession, "ngram-groups")
    texts = docs.select(text_key(text).alias("text_key"), F.col(text).alias("text"))
    keys = write_table(_set_keys(texts, measure), f"{work}/keys")
    tiles = write_table(_shared_tiles(texts, measure), f"{work}/tiles")
    source = keys.join(tiles.select("set_key").distinct(), "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key"))
    source = write_table(source, f"{work}/source")
    maps = write_table(_sets(texts, source, measure, bitmap), f"{work}/bitmaps")

    def whole(members: DataFrame) -> DataFrame:
        return _sets(texts, checkpointed(source.join(members.select("set_key").distinct(), "set_key")), measure, np.ndarray.tobytes)

    tiles = write_table(_telling_tiles(tiles), f"{work}/telling")

    partners = write_table(_partners(tiles, maps, measure), f"{work}/partners")
    pairs = write_table(partners.select(F.least("set_key", "partner").alias("a"), F.greatest("set_key", "partner").alias("b")).distinct(), f"{work}/pairs")
    closest = write_table(_links(pairs, whole(pairs.select(F.explode(F.array("a", "b")).alias("set_key"))), measure), f"{work}/closest")
    roots = connected_components(closest)
    apart = write_table(_unconnected(partners.select("tile", "blocks", "set_key").distinct(), maps, roots, measure), f"{work}/apart")
    others = write_table(_compared(apart, whole(apart), measure, connecting_links, "a long, b long", shared_shingles), f"{work}/others")
    # the groups found so far are stars already, which leaves less to rewire than their links
    found = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(found.union(others)).select(F.col("node").alias("set_key"), F.col("root").alias("group_key"))
    return keys.join(broadcast_if_small(roots), "set_key", "left").select(
        "text_key", "n_shingles", F.coalesce("group_key", "set_key").alias("group_key"))


def text_key(text: str) -> Column:
    """A 64-bit hash of a text that stands for it in joins; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _set_keys(texts: DataFrame, measure: Similarity) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingles(batch["text"], measure.width)
            keys = pa.array(sets.keys().view(np.int64), mask=sets.sizes == 0)
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(sets.sizes), keys], ["text_key", "n_shingles", "set_key"])

    return texts.mapInArrow(run, "text_key long, n_shingles long, set_key long").dropDuplicates(["text_key"])


def _shared_tiles(texts: DataFrame, measure: Similarity) -> DataFrame:
    """``(tile, set_key)`` of the tiles that hold two different sets or more."""
    bands = measure.bands()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingles(batch["text"], measure.width)
            keys = sets.keys()
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            owner, tile = tile_keys(sets, bands, measure)
            kept = once[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile[kept].view(np.int64)), pa.array(keys[owner[kept]].view(np.int64))], ["tile", "set_key"])

    return recurring_rows(texts.mapInArrow(emit, "tile long, set_key long"), "tile", distinct=True)


def _pairs(a: np.ndarray, b: np.ndarray, *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], list(names))


def _sets(texts: DataFrame, source: DataFrame, measure: Similarity, pack: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``(set_key, size, packed)`` of the sets of ``source(set_key, text_key)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingles(batch["text"], measure.width)
            packed = [pack(sets.hashes[a:b]) for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["set_key"], pa.array(sets.sizes), pa.array(packed, pa.binary())], ["set_key", "size", "packed"])

    return (texts.join(broadcast_if_small(source), "text_key").select("set_key", "text")
            .mapInArrow(run, "set_key long, size long, packed binary").dropDuplicates(["set_key"]))


def bitmap(hashes: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit, of which there are 0.75 to 1.5 a shingle.

    Shingles that two sets share cancel out, so their bitmaps differ in no
    more bits than the sets do in shingles, however large both are.
    """
    bits = min(1 << 16, max(64, 1 << (3 * len(hashes) // 4).bit_length()))
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _telling_tiles(tiles: DataFrame) -> DataFrame:
    """One tile for each list of members, with its number of blocks."""
    members = tiles.groupBy("tile").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("members"))
    chosen = members.groupBy("members", "n").agg(F.min("tile").alias("tile"))
    return tiles.join(chosen.select("tile", F.ceil(F.col("n") / TILE_BLOCK).alias("blocks")), "tile")


def _partners(tiles: DataFrame, maps: DataFrame, measure: Similarity) -> DataFrame:
    """``(tile, blocks, set_key, partner)``: the closest partner of each set in each tile where bitmaps allow a link.

    Most sets meet only unlike ones in a tile, and go no further in it.
    """
    return _compared(tiles.withColumn("root", F.col("set_key")), maps, measure, _closest, "tile long, blocks long, set_key long, partner long")


def _unconnected(tiles: DataFrame, maps: DataFrame, roots: DataFrame, measure: Similarity) -> DataFrame:
    """The rows of ``tiles`` whose set meets one there that it isn't connected with, but that bitmaps allow a link with."""
    tiles = tiles.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    apart = tiles.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("tile")
    schema = "tile long, set_key long, root long, size long"
    partnered = checkpointed(_compared(tiles.join(apart, "tile"), maps, measure, _partnered, schema).distinct())
    blocks = F.ceil(F.greatest(F.count("*") / TILE_BLOCK, F.sum("size") / BLOCK_SHINGLES))
    return partnered.drop("size").join(partnered.groupBy("tile").agg(blocks.alias("blocks")), "tile")


def _compared(tiles: DataFrame, sets: DataFrame, measure: Similarity, pick: Callable[..., tuple[np.ndarray, ...]], schema: str,
              common: Callable[[list[bytes]], np.ndarray] | None = None) -> DataFrame:
    """What ``pick`` takes from each tile, given its rows and a matrix of the overlaps that allow a link (else -1).

    ``common`` counts what each two packed sets have in common: by default, the bits of their bitmaps.
    """
    common = common or _shared_bits
    names = [field.split()[0] for field in schema.split(", ")]
    block = F.pmod(F.xxhash64("set_key", F.lit(1)), "blocks")
    rows = (tiles.join(sets, "set_key").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["tile", "low", "high"]):
            starts = group_starts(table, ["tile", "low", "high"])
            ends = np.append(starts[1:], table.num_rows)
            size, root, block = (integers(table[c]) for c in ("size", "root", "block"))
            packed = table["packed"].to_pylist()
            found = [pick(table.slice(a, b - a), _overlaps(size[a:b], root[a:b], block[a:b], common(packed[a:b]), measure))
                     for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    return (rows.select("low", "high", *tiles.columns, "size", "block", "packed")
            .repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high").mapInArrow(run, schema))


def _overlaps(size, root, block, shared: np.ndarray, measure: Similarity) -> np.ndarray:
    """The most that each two sets of a tile can share, by the larger size; -1 where that is too little or they are connected."""
    full, out = shared.diagonal(), np.empty(shared.shape, np.float32)
    for at in range(0, len(size), 200):  # a strip at a time, as a large tile would take many matrices of its size
        some = slice(at, at + 200)
        both, larger = size[some, None] + size, np.maximum(size[some, None], size)
        # every bit in which two bitmaps differ is a shingle that one of the sets lacks; of whole sets, all such shingles are known
        differing = full[some, None] + full - 2 * shared[some]
        most = np.minimum((both - differing) / 2, np.minimum(size[some, None], size))
        fits = measure.reached(most, both) & (root[some, None] != root)
        if block.min() != block.max():
            fits &= block[some, None] != block
        out[some] = np.where(fits, most / larger, -1)
    return out


def _shared_bits(maps: list[bytes]) -> np.ndarray:
    """How many bits each two bitmaps both have, once folded to the shortest."""
    shortest = min(map(len, maps))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint8).reshape(-1, shortest), 0) for m in maps])
    shared = np.zeros((len(maps), len(maps)), np.float32)
    for at in range(0, shortest, 256):
        bits = np.unpackbits(folded[:, at:at + 256], axis=1).astype(np.float32)
        shared += bits @ bits.T
    return shared


def _closest(rows: pa.Table, overlaps: np.ndarray) -> tuple[np.ndarray, ...]:
    some = np.flatnonzero((overlaps >= 0).any(1))
    keys = integers(rows["set_key"])
    return integers(rows["tile"])[some], integers(rows["blocks"])[some], keys[some], keys[overlaps[some].argmax(1)]


def _partnered(rows: pa.Table, overlaps: np.ndarray) -> tuple[np.ndarray, ...]:
    some = (overlaps >= 0).any(1)
    return tuple(integers(rows[c])[some] for c in ("tile", "set_key", "root", "size"))


def connecting_links(rows: pa.Table, overlaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all links of the tile do, fewer than it has sets."""
    linked, keys = overlaps >= 0, integers(rows["set_key"])
    left, a, b = linked.any(1), [], []
    for first in np.flatnonzero(left).tolist():
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            reached += new.tolist()
            a.append(np.full(len(new), at))
            b.append(new)
    none = np.zeros(0, np.int64)
    return keys[np.concatenate([none, *a])], keys[np.concatenate([none, *b])]


def shared_shingles(packed: list[bytes]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 8
    hashes = np.frombuffer(b"".join(packed), np.uint64)
    order = np.argsort(hashes)
    owner, hashes = np.repeat(np.arange(len(sizes)), sizes)[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    several = np.append(False, same) | np.append(same, False)
    owner, column = owner[several], np.cumsum(np.append(True, ~same)[several]) - 1
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        held = np.zeros((len(sizes), min(4096, int(column[b - 1]) - at + 1)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    return shared


def _links(pairs: DataFrame, sets: DataFrame, measure: Similarity) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = np.fromiter((len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                                   for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)), np.int64, batch.num_rows)
            linked = measure.reached(overlap, integers(batch["sizes"]))
            yield _pairs(integers(batch["a"])[linked], integers(batch["b"])[linked], "a", "b")

    left = sets.select(F.col("set_key").alias("a"), F.col("packed").alias("x"), F.col("size").alias("m"))
    right = sets.select(F.col("set_key").alias("b"), F.col("packed").alias("y"), F.col("size").alias("n"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("sizes"))
            .mapInArrow(run, "a long, b long"))


def similar_documents(docs: DataFrame, measure: Similarity = Similarity()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row: the smallest id its links reach.

    Rows without shingles are linked with nothing and keep their own id.
    Repeated rows are linked with each other. A null id is never the
    smallest while its group has another.
    """
    groups = ngram_groups(docs, measure)
    rows = docs.select("doc_id", text_key("text").alias("text_key")).join(groups, "text_key")
    rows = write_table(rows.drop("text_key"), work_dir(docs.sparkSession, "similar-documents"))
    smallest = (rows.where("group_key is not null").groupBy("group_key")
                .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(broadcast_if_small(smallest), "group_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, measure: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest ``doc_id``.

    Rows without words have no copies and all stay. Of repeated rows, one
    stays. A row with a null id only stays if its group has no other.
    """
    key, first = free_name(docs, "_key"), free_name(docs, "_first")
    groups = ngram_groups(docs, measure).where("group_key is not null").withColumnRenamed("text_key", key)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    keyed = docs.withColumn(key, text_key("text"))
    firsts = (keyed.select("doc_id", key).join(groups, key).groupBy("group_key")
              .agg(F.min(rank).alias(first), F.count("*").alias("n")).where("n > 1"))
    firsts = checkpointed(groups.join(firsts, "group_key").select(key, first))
    keyed = keyed.join(broadcast_if_small(firsts), key, "left")
    alone = keyed.where(F.col(first).isNull())
    chosen = keyed.where(rank == F.col(first)).dropDuplicates(["doc_id", key])
    return alone.union(chosen).select(*(F.col(f"`{c}`") for c in docs.columns))

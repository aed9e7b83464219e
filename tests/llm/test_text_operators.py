"""Every operator on small rows made up here, against plain-Python versions of what it finds."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokes.llm.addresses import Rule, address_key, host_of, judged_addresses, path_of
from spokes.llm.grading import graded, train
from spokes.llm.pieces import coder, encoded
from spokes.llm.phrases import Phrases, benchmark_matches, build_index, search
from spokes.llm.quality import judged
from spokes.llm.repeats import cut_repeats, first_two
from spokes.llm.similarity import Shingles, Similarity, connecting_links, one_of_each_group, shared_shingles, similar_documents, tile_keys
from spokes.llm.tokens import TokenFile, length_histogram, read_token_files, write_token_files
from spokes.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, lang string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


def rows() -> list[tuple]:
    """Near and exact copies, a shared passage, repeats, nulls, empty, odd and long texts."""
    base, passage = made_up(1, 120), made_up(2, 40)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[61:]]), " ".join([*base[:30], "x", "y", *base[32:]])]
    texts += [" ".join([*made_up(i, 50), *passage, *made_up(i + 50, 30)]) for i in range(10, 14)]
    texts += [" ".join(made_up(20, 45) * 3), "la " * 80, None, "", " \t\n", "one", "One", "two words", "É é\u00a0ß 日本\n\nx", " ".join(made_up(30, 9000))]
    return [(i, t, ["en", None][i % 2]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def just_under() -> list[tuple]:
    """Texts of one template, most pairs of which miss a similarity of 85 % by a single shingle."""
    base, texts = made_up(6, 200), []
    for i in range(120):
        text = list(base)
        for at in random.Random(i).sample(range(5, 195), 2):
            text[at] = f"n{i}"
        texts.append((i, " ".join(text), None))
    return texts


@pytest.mark.parametrize("texts", [rows(), just_under()], ids=["odd", "just under"])
def test_similar_documents_equal_all_pairs(spark, texts):
    docs, sets = spark.createDataFrame(texts, DOCS), {}
    for i, text, _ in texts:
        w = words((text or "").lower() if (text or "").isascii() else text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in similar_documents(docs, Similarity(4, 85)).collect()}
    assert found == {i: (group[i], len(sets[i])) for i in sets}


def test_a_tile_passes_on_fewer_links_than_it_has_sets():
    overlaps = np.full((300, 300), -1.0)
    overlaps[:200, :200] = overlaps[200:299, 200:299] = 0.9  # two groups, and one set on its own
    np.fill_diagonal(overlaps, -1)
    a, b = connecting_links(pa.table({"set_key": np.arange(300)}), overlaps)
    group = np.arange(300)
    for x, y in zip(a, b, strict=True):
        group[group == group[y]] = group[x]
    assert len(a) == 199 + 98 and len(set(group[:200])) == len(set(group[200:299])) == 1 and len(set(group)) == 3


def test_shared_shingles_equal_intersections():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 20_000, n, np.uint64)) for n in (1, 9000, 9000, 300)]
    assert shared_shingles([x.tobytes() for x in sets]).tolist() == [[len(np.intersect1d(x, y)) for y in sets] for x in sets]


def test_many_near_copies_and_repeated_rows_form_one_group(spark):
    base = made_up(5, 200)
    many = [(i, " ".join(base[:i] + [f"n{i}"] + base[i + 1:]), None) for i in range(1, 60)]
    frame = spark.createDataFrame([*many, *many[:5], (None, " ".join(base), None)], DOCS).withColumn("group_key", F.lit(7))
    assert {r.component_id for r in similar_documents(frame).collect()} == {1}
    left = one_of_each_group(frame).collect()
    assert [(r.doc_id, r.group_key) for r in left] == [(1, 7)]


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_only_sets_that_may_be_linked_meet_in_tiles(percent):
    pick, measure, sets = np.random.default_rng(percent), Similarity(5, percent), []
    for size in np.geomspace(1, 3000, 600).astype(int):  # each set is followed by one that is just similar enough
        base = pick.integers(0, 1 << 63, size, np.uint64)
        more = pick.integers(0, 1 << 63, 100 * size // percent - size, np.uint64)
        sets += [np.sort(base << np.uint64(1)), np.sort(np.append(base, more) << np.uint64(1))]
    owner, tile = tile_keys(Shingles(np.concatenate(sets), np.append(0, np.cumsum([len(x) for x in sets]))), measure.bands(), measure)
    members = {}
    for i, key in zip(owner.tolist(), tile.tolist(), strict=True):
        members.setdefault(key, set()).add(i // 2)
    assert all(len(m) == 1 for m in members.values())
    held = [set(tile[owner == i].tolist()) for i in range(len(sets))]
    assert all(a & b for a, b in zip(held[::2], held[1::2], strict=True))


def test_a_phrase_counts_twice_at_most_for_each_text():
    phrase, text = np.array([4, 4, 5, 4, 4, 4, 5]), np.array([1, 1, 1, 2, 1, 2, 1])
    assert first_two(phrase, text).tolist() == [0, 1, 2, 3, 5, 6]


def test_cut_repeats_equals_counting_every_window(docs):
    width, split = 35, {i: words(t) for i, t, _ in rows()}
    windows = Counter(tuple(w[k:k + width]) for w in split.values() for k in range(len(w) - width + 1))
    for r in cut_repeats(docs, width).collect():
        w = split[r.doc_id]
        gone = {j for k in range(len(w) - width + 1) if windows[tuple(w[k:k + width])] > 1 for j in range(k, k + width)}
        assert (r.n_words, r.n_removed, words(r.text)) == (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])


def test_benchmark_matches_and_phrases_with_gaps(spark, docs):
    inside = " ".join(made_up(30, 9000)[4000:4030]).upper()
    items = spark.createDataFrame([(1, inside), (1, inside), (2, "two, WORDS!"), (3, None), (4, "..."), (None, "one"), (5, "never seen")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_matches(docs, items).collect() if r.n_hit}
    assert found == {13: (1, []), 14: (1, []), 15: (2, ["2"]), 17: (30, ["1"])}
    texts = spark.createDataFrame([(1, "red big green blue"), (2, "red a b c green")], "text_key long, text string")
    near = search(build_index(texts), Phrases(pa.table({"item": ["p"], "text": ["red green"]}), 10), slack=1).collect()
    assert {r.text_key: [(m["first"], m["last"]) for m in r.matches] for r in near} == {1: [(0, 2)], 2: []}


def test_token_files_round_trip_and_histogram(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    direct = Tokenizer.from_file(TOKENIZER)
    special = spark.createDataFrame([(100, "a<|endoftext|>b Don't ###", None), (None, "x", None)], DOCS)
    every = docs.union(special)
    path = str(tmp_path / "ids")
    width = write_token_files(every, path, TOKENIZER, 2)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in every.collect()))
    expected, start = {}, 0
    for known, i, text in texts:
        ids = np.array([*direct.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected[i if known else None] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, path, width).collect()} == expected
    mapped = [TokenFile.map(str(p), width) for p in sorted((tmp_path / "ids").glob("part-*"))]
    assert sum(len(f.ids) for f in mapped) == start
    lengths = np.array([n for _, n, _ in expected.values()])
    for r in length_histogram(every, TOKENIZER, 2).collect():
        assert (r.n_docs, r.docs_longer, r.truncated_tokens) == (
            (lengths == r.n_tokens).sum(), (lengths > r.n_tokens).sum(), np.minimum(lengths, r.n_tokens).sum())


def test_tokenizers_that_join_words_are_refused():
    from spokes.llm.encoding import encoder
    with pytest.raises(ValueError, match="white space"):
        encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    model = coder(PIECES).model
    texts = {i: t or "" for i, t, _ in rows()}
    for r in encoded(docs, PIECES).collect():
        assert r.pieces == model.encode(texts[r.doc_id])
        assert r.text == texts[r.doc_id]


def test_quality_counts_and_verdicts(spark, docs):
    for r in judged(docs).collect():
        w = words(rows()[r.doc_id][1])
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    plain = ["The " + " of the ".join(made_up(i, 60)) + " is." for i in range(30)]
    shouted = [" ".join(f"{x.upper()}!!" for x in made_up(99, 120))]
    kept = {r.doc_id: r.kept for r in judged(spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + shouted)], DOCS)).collect()}
    assert all(kept[i] for i in range(30)) and not kept[30]


def test_classifier_on_held_out_texts(spark):
    pick = random.Random(3)
    def text(i: int) -> str:
        w = made_up(i, 80)
        return " ".join(w if i % 3 else [pick.choice(["awful", "rotten"]) if k % 9 == 0 else x for k, x in enumerate(w)])
    frame = spark.createDataFrame([(i, text(i), None) for i in range(400)] + [(900, None, None)], DOCS)
    ratings = spark.createDataFrame([(i, 2 if i % 3 else 1) for i in range(250)] + [(251, None)], "doc_id long, grade int")
    out = graded(frame, train(frame, ratings)).where("doc_id >= 250 and doc_id < 900").collect()
    assert sum(r.kept == bool(r.doc_id % 3) for r in out) >= 0.95 * len(out)


def test_archives_round_trip_with_a_false_record_inside(spark, tmp_path):
    # a payload made up to look like the start of the next record
    fake = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nzz"
    given = [(1, "http://a/ b\n", fake), (2, None, fake), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.0\r\n"), (None, "u", "é")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        write_archives(spark.createDataFrame(given, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
        read = {r.page_id: r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(read) == len(given)
    assert {i: bytes(r.payload).decode() for i, r in read.items() if r.payload is not None} == {i: h or "" for i, _, h in given if i not in (2, 4)}
    assert (read[2].record_type, read[2].refers_to, read[2].payload_bytes) == ("revisit", 1, len(fake))


def test_addresses_follow_rules_then_the_exact_list(spark):
    urls = [f"http://h{i}.org/p{i % 7}" for i in range(500)] + [None, "no scheme", "HTTP://A.Example.COM/en/x?q", "s://example.com", "s://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = pages.where("page_id % 5 = 0").select(host_of("url").alias("host"), path_of("url").alias("path")).select(address_key().alias("key"))
    found = {r.page_id: (r.rule, r.verdict) for r in judged_addresses(pages, [Rule("block", "example.com", "/en/"), Rule("allow", "com")], listed).collect()}
    assert all(found[i] == (None, "allow" if i % 5 else "block") for i in range(500))
    assert [found[i] for i in range(500, 505)] == [(None, "allow"), (None, "allow"), ("example.com/en/", "block"), (None, "allow"), ("com/", "allow")]


def test_columns_of_any_name_are_kept(spark, docs):
    names = ("_key", "__key", "_First", "_text_key", "_starts", "group_key", "starts")
    named = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    items = spark.createDataFrame([(1, "two words")], "item_id long, text string")
    for out in (one_of_each_group(named), cut_repeats(named), benchmark_matches(named, items)):
        assert set(named.columns) <= set(out.columns)
        found = out.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert [f(none).count() for f in (similar_documents, one_of_each_group, cut_repeats, judged)] == [0] * 4
    assert benchmark_matches(none, items).count() == length_histogram(none, TOKENIZER).count() == encoded(none, PIECES).count() == 0
    width = write_token_files(none, str(tmp_path / "ids"), TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path / "ids"), width).count() == 0
    assert graded(none, train(none, spark.createDataFrame([], "doc_id long, grade int"))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0
    assert judged_addresses(pages, [], pages.selectExpr("url AS key")).count() == 0

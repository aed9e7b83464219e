"""Drawing, aligning and packing documents, against plain-Python versions on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokes.llm.alignment import Block, aligned
from spokes.llm.byte_pairs import byte_coder
from spokes.llm.packing import packed, token_pieces
from spokes.llm.resampling import Draw, resampled
from tests.llm.test_text_operators import DOCS, PIECES, made_up, rows

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["a  b \n c", "x <|endoftext|> y </s> <0x41>", " ", "  x", "▁ under", "=" * 700, "　 wide space", "😀 🤖🤖 naïve", "é" * 300, "word" * 400]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    return [*rows(), *((100 + i, t, None) for i, t in enumerate(ODD))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).withColumnRenamed("lang", "row")


def drawn_by_hand(texts: list[tuple], target: list[str], draw: Draw) -> dict:
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def bucket(word: str) -> int:
        return zlib.crc32(word.encode()) % draw.buckets

    s, t = (Counter(bucket(w) for x in side for w in words(x)) for side in ([x[1] for x in texts], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + draw.buckets) / ((s[b] + 1) * (t.total() + draw.buckets)))) for b in range(draw.buckets)]
    found = {}
    for i, text, _ in texts:
        w = words(text)
        weight = sum(gain[bucket(x)] for x in w) // len(w) if w else 0
        h = int(hashlib.sha256(f"{draw.seed}:{i}".encode()).hexdigest()[:8], 16)
        found[i] = (len(w), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-score, i) for i, (n, _, score) in found.items() if n >= draw.min_words)
    place = {i: k + 1 for k, (_, i) in enumerate(able[:len(able) * draw.percent // 100])}
    return {i: (*row, place.get(i)) for i, row in found.items()}


@pytest.mark.parametrize("percent", [1, 37, 100])
def test_drawn_documents_equal_sorting_all(spark, percent):
    texts = [(i, " ".join([*made_up(i, i % 60), "É", "A" * (i % 90)]), None) for i in range(400)] + [(500, None, None), (501, "", None)]
    draw, target = Draw(percent, 20, 500, 7), [" ".join(made_up(3, 500)), None, "W1 w2"]
    found = resampled(spark.createDataFrame(texts, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), draw)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == drawn_by_hand(texts, target, draw)


def test_repeated_rows_and_null_ids_are_drawn_one_by_one(spark):
    same = spark.createDataFrame([(None, "a b c", None)] * 70 + [(1, "a b c", None)] * 30, DOCS)
    ranks = [r["rank"] for r in resampled(same, same, Draw(50, 1, 10, 1)).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 51)) and len(ranks) == 100


def aligned_by_hand(texts: list[tuple]) -> dict:
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    spelled = byte_coder(BYTES).bytes
    groups: dict = {}
    for i, text, _ in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        names = [second.id_to_piece(x) for x in b]
        other = [bytes([int(n[3:5], 16)]) if second.is_byte(x) else n.replace("▁", " ").encode() for x, n in zip(b, names, strict=True)]
        if text and b"".join(other) != (" " + text).encode():
            a, b, other = [], [], []
        ends_a, ends_b = np.cumsum([len(spelled[x]) for x in a]).tolist(), np.cumsum([len(x) for x in other]).tolist()
        start, parts = 0, []
        for end in sorted(set(ends_a) & set(ends_b)):
            parts.append(([x for x, e in zip(a, ends_a, strict=True) if start < e <= end], [x for x, e in zip(b, ends_b, strict=True) if start < e <= end]))
            start = end
        groups[i] = parts
    count = Counter(pair for parts in groups.values() for pair in {(x, y) for p in parts for x in p[0] for y in p[1]})
    most: dict = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    found = {}
    for i, parts in groups.items():
        links = [(x, y) for p in parts for x in p[0] for y in p[1]]
        found[i] = (sum(len(p[0]) for p in parts), sum(len(p[1]) for p in parts), len(parts), len(links), sum(count[k] == most[k[0]] for k in links),
                    sum(count[k] for k in links), ";".join(",".join(map(str, p[0])) + "|" + ",".join(map(str, p[1])) for p in parts))
    return found


def test_a_block_holds_each_window_once():
    block = Block()
    block.add(pa.array([1, 2, 3]), pa.array(["a b a", None, "b  c\n d a "]))
    assert (list(block.windows), block.sizes, block.numbers.tolist()) == (["a", "b", "b  c\n d", "a "], [3, 0, 2], [0, 1, 0, 2, 3])


def test_white_space_of_any_kind_is_aligned_like_whole_texts(spark):
    texts = [" a", "a ", " ", "a\u00a0 b c", "it 's\n\n x\ty", "x \u2003 y z", "a b\u200b c", "two  spaces here", "e\u0301 \u0301 ﬁ", "\n", "ok <s> </s> <|endoftext|> ok", "a b a b", "12 34\r\n 5 !? !"]
    texts = [(i, t, None) for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:] for r in aligned(spark.createDataFrame(texts, DOCS), BYTES, PIECES).collect()}
    assert found == aligned_by_hand(texts)


def test_aligned_tokens_equal_aligning_each_text(docs, texts):
    short = [t for t in texts if len(t[1] or "") < 20_000]
    found = {r.doc_id: tuple(r)[1:] for r in aligned(docs.where("text is null or length(text) < 20000"), BYTES, PIECES).collect()}
    assert found == aligned_by_hand(short)


def test_pieces_hold_every_token_and_sequences_have_no_gaps(docs, texts):
    library, length = Tokenizer.from_file(BYTES), 64
    found = packed(token_pieces(docs, BYTES, 2, length), length).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in texts:
        parts = sorted(pieces[i])
        assert [x for p in parts for x in p[3]] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p[1] for p in parts] == np.cumsum([0, *(p[2] for p in parts)])[:-1].tolist()
        assert all(p[2] == length for p in parts[1:]) and [p[0] for p in parts] == list(range(len(parts)))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= length


def test_few_sequences_and_clashing_columns(spark):
    sizes = (np.random.default_rng(1).gamma(1.5, 300, 20_000).astype(int) % 1000 + 1).tolist()
    frame = spark.createDataFrame([(n, i, n) for i, n in enumerate(sizes)], "length long, block long, offset long")
    found = packed(frame, 1000)
    assert found.columns == ["length", "block", "sequence_id", "offset"]
    used = found.select("sequence_id").distinct().count()
    assert found.count() == len(sizes) and used <= 1.01 * sum(sizes) / 1000


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_coder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampled(none, none).count() == aligned(none, BYTES, PIECES).count() == packed(token_pieces(none, BYTES, 2, 8), 8).count() == 0

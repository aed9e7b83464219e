"""Encodes whole text columns with a public tokenizer, each different word once.

This suits tokenizers that never join text across white space. Words are
found and compared by hash for a batch at a time; only words not met before
go through the tokenizer, and a document's ids are put together from those of
its words. The ids are the same as from encoding each whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokes.llm.words import FOLDED_WORDS, WRITTEN_WORDS, split_words

#: Words whose ids a worker keeps between batches; the rest are encoded again.
REMEMBERED_WORDS = 200_000
#: Latin letters and the marks that may follow them; most words need no more of the tokenizer than its model.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#]*)")
_SAMPLE = "The quick, brown fox's 12 jumps  over\n the dogs "
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes batches of texts; make one for each worker with :func:`encoder`."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: a special token keeps the ids of neighbouring words apart
        self.apart = next(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special)
        self.apart_id = self.tokenizer.token_to_id(self.apart)
        lower = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AZ") == "az"
        self.alphabet = FOLDED_WORDS if lower else WRITTEN_WORDS
        self.known: dict[int, bytes] = {}
        self.marks: dict[str, list[int]] = {}
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.plain = self._reads_plainly()
        whole = self.tokenizer.encode(_SAMPLE, add_special_tokens=False).ids
        if self.encode(pa.array([_SAMPLE]))[0].tolist() != whole:
            raise ValueError(f"{path} joins text across white space; encode whole texts with it")

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin; ``end_id`` follows each text. Null is empty."""
        words = split_words(texts, self.alphabet)
        special = self.apart[:2].encode() in words.data.tobytes()  # the name of a special token must match in case
        if special and self.alphabet is FOLDED_WORDS:
            words = split_words(texts, WRITTEN_WORDS)
        hashes, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        known = {} if special else self.known
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        if len(known) + len(new) > REMEMBERED_WORDS:
            kept = {key: known[key] for key in keys if key in known}
            known.clear()
            known.update(kept)
        spans = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)]
        for i, ids in zip(new, self._word_ids(spans), strict=True):
            known[keys[i]] = ids
        parts = [known[key] for key in keys]
        parts.append(b"" if end_id is None else np.array([end_id], self.dtype).tobytes())
        ids = np.frombuffer(b"".join(parts), self.dtype)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.dtype.itemsize
        begins = np.cumsum(sizes) - sizes
        number = np.insert(number, words.bounds[1:], len(parts) - 1)  # each text's end comes after its words
        length = sizes[number]
        bounds = np.append(0, np.cumsum(length))
        out = ids[np.repeat(begins[number] - bounds[:-1], length) + np.arange(bounds[-1])]
        return out, bounds[words.bounds + np.arange(len(words.bounds))]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found: list[bytes] = [b""] * len(words)
        plain, rest, ids, ends = [], [], [], [0]
        for i, word in enumerate(words):
            parts = _PLAIN.fullmatch(word) if self.plain else None
            if parts:
                plain.append(i)
                ids += self._part(parts[1])
                if parts[2]:
                    ids += self._mark(parts[2])
                ends.append(len(ids))
            else:
                rest.append(i)
        data, size = np.array(ids, self.dtype).tobytes(), self.dtype.itemsize
        for i, a, b in zip(plain, ends[:-1], ends[1:], strict=True):
            found[i] = data[a * size:b * size]
        for at in range(0, len(rest), 1000):
            some = [words[i] for i in rest[at:at + 1000]]
            if any(self.apart[:2] in w for w in some):
                ids = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, self.dtype).tobytes() for w in some]
            else:
                row = np.array(self.tokenizer.encode(self.apart.join(some), add_special_tokens=False).ids, np.int64)
                cuts = np.flatnonzero(row == self.apart_id)
                data = row.astype(self.dtype).tobytes()
                ids = [data[a * size:b * size] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(row)], strict=True)]
            for i, x in zip(rest[at:at + 1000], ids, strict=True):
                found[i] = x
        return found

    def _part(self, part: str) -> list[int]:
        """The ids of a run of Latin letters or of ASCII marks, straight from the model."""
        part = part.lower()
        return [t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.letters))]

    def _mark(self, part: str) -> list[int]:
        if part not in self.marks:
            if len(self.marks) > 10_000:
                self.marks.clear()
            self.marks[part] = self._part(part)
        return self.marks[part]

    def _reads_plainly(self) -> bool:
        """Whether letters and the marks after them are encoded apart, in lower case, byte by byte."""
        whole = ["Plain.", "ÉTÉ", "größer,;", "señal!!", "tout***", "a", "y?"]
        return all(self._part(x[1]) + (self._part(x[2]) if x[2] else []) == self.tokenizer.encode(w, add_special_tokens=False).ids
                   for w in whole if (x := _PLAIN.fullmatch(w)))


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]

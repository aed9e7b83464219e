"""Byte-level BPE encoding of whole texts.

The vocabulary comes from the same file that the ``tokenizers`` library
reads. The ids are the same, at a fifth of the time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: The split that comes before merging: contractions, then runs of letters, digits, marks and white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_SAMPLES = ("It's the quick  brown fox.\n\n 1234 Übermäßig!? 日本 \t x", " a", "", "we'll see")
_CODERS: dict[str, ByteCoder] = {}


class ByteCoder:
    """Encodes texts with the tokenizer file at ``path``; make one for each worker with :func:`byte_coder`."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # printable bytes are spelled as themselves, the others as the characters from 256 on
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = iter(range(256, 512))
        byte = {chr(b if b in printable else next(spare)): b for b in range(256)}
        try:
            ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
            self.model = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            same = all(ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                       for text, ids in zip(_SAMPLES, self.encode(_SAMPLES), strict=True))
        except (KeyError, ValueError):
            same = False
        if not same:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer of the usual split")
        #: the bytes of each id
        self.bytes = np.full(tokenizer.get_vocab_size(), b"", object)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes[i] = token

    def encode(self, texts: Iterable[str], special: bool = True) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        Names of special tokens inside a text are those tokens, or plain text
        without ``special``.
        """
        known = "all" if special else set()
        return [self.model.encode_to_numpy(text, allowed_special=known, disallowed_special=()).astype("<u4", copy=False).tobytes() for text in texts]


def byte_coder(path: str) -> ByteCoder:
    """This worker's coder for the tokenizer file at ``path``."""
    if path not in _CODERS:
        _CODERS[path] = ByteCoder(path)
    return _CODERS[path]

"""SentencePiece encoding and decoding of whole text columns.

The models this serves merge byte pairs by rank, and no piece has a space but
at its start. A text is therefore encoded word by word, each different word of
a batch once, and the pieces of its words are joined. Decoding looks every id
up in one table of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spokes.llm.arrow import pieces
from spokes.llm.words import Alphabet, split_words

#: Only spaces part words here; line breaks are pieces like any other.
SPACED_WORDS = Alphabet((0x20,), fold_case=False)
#: What a piece begins with where the text has a space.
SPACE = "▁"
_MODELS: dict[str, PieceCoder] = {}


class PieceCoder:
    """Encodes and decodes with one model; make one for each worker with :func:`coder`."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        names = self.model.id_to_piece(list(range(size)))
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("this model has pieces that reach over spaces")
        bare = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else name.replace(SPACE, " ").encode()
                for i, name in enumerate(names)]
        self.bytes = np.array(bare, object)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text; none for null and empty texts."""
        words = split_words(texts, SPACED_WORDS)
        # a text whose words aren't parted by single spaces is encoded whole
        plain = np.ones(len(texts), bool)
        gaps = words.starts[1:] - words.ends[:-1]
        owner = words.owners
        plain[owner[1:][(owner[1:] == owner[:-1]) & (gaps > 1)]] = False
        _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        spans = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        ids = self.model.encode(spans, num_threads=1) if spans else []
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for row in ids for x in row), np.int32, sizes.sum())
        begins, length = np.cumsum(sizes) - sizes, sizes[number]
        bounds = np.append(0, np.cumsum(length))
        out = flat[np.repeat(begins[number] - bounds[:-1], length) + np.arange(bounds[-1])] if len(number) else flat
        ends = bounds[words.bounds]
        rows: list = []
        for i, text in enumerate(texts.to_pylist()):
            if text and (not plain[i] or text[0] == " " or text[-1] == " "):
                rows.append(np.array(self.model.encode(text), np.int32))
            else:
                rows.append(out[ends[i]:ends[i + 1]])
        return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32),
                                        np.concatenate([np.zeros(0, np.int32), *rows]))

    def decode(self, ids: pa.Array) -> list[str]:
        """The texts that lists of piece ids stand for."""
        return [b"".join(self.bytes[row]).decode("utf-8", "replace")[1:] for row in map(np.asarray, (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in ids))]


def coder(path: str) -> PieceCoder:
    """This worker's coder for the model file at ``path``."""
    if path not in _MODELS:
        _MODELS[path] = PieceCoder(path)
    return _MODELS[path]


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, pieces, text)``: each document's piece ids, and the text decoded from them.

    Null and empty texts have no pieces and decode to an empty text. Rows are
    encoded one by one, so repeated rows and null ids are kept as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = coder(model).encode(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(coder(model).decode(ids), pa.string())], ["doc_id", "pieces", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>, text string")

"""A quality classifier: ordinal regression on graded ratings of hashed text.

One weight for each hashed feature gives a text a score, and ordered
thresholds cut the scores into grades (a cumulative-link model). It is fitted
on a bounded sample of rated texts; every text is then scored where it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import pieces
from spokes.llm.words import FOLDED_WORDS, mix, split_words

#: Hash buckets, each with one weight.
BUCKETS = 1 << 20
#: Texts of the sample that must have a feature for it to count.
MIN_TEXTS = 15
#: Rated texts that a model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 6000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features, and where each text's begin: per word its first letters, its last ones, and whether it repeats."""
    words = split_words(texts, FOLDED_WORDS)
    data = np.append(words.data, np.zeros(8, np.uint8))
    folded = np.where((data >= 65) & (data < 91), data + 32, data)
    size = words.ends - words.starts
    begin, end = np.full(len(size), 1, np.uint64), np.full(len(size), 2, np.uint64)
    for i in range(5):
        begin = (begin << np.uint64(8)) + np.where(i < size, folded[words.starts + i], 0).astype(np.uint64)
    for i in range(1, 3):
        end = (end << np.uint64(8)) + np.where(i <= size, data[words.ends - i], 0).astype(np.uint64)
    again = np.zeros(len(size), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return (mix(np.stack([begin, end, again], 1)) % np.uint64(BUCKETS)).astype(np.uint32).ravel(), 3 * words.bounds


@dataclass
class GradeModel:
    """Scores texts and turns scores into the chance of each grade from 0 on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(self.weights[buckets], dtype=np.float64))
        return np.diff(total[bounds]) / np.sqrt(np.maximum(np.diff(bounds), 1))

    def at_least(self, scores: np.ndarray, grade: int) -> np.ndarray:
        """The chance of ``grade`` or more."""
        return _logistic(scores - self.thresholds[grade - 1])

    @classmethod
    def fit(cls, owner: np.ndarray, buckets: np.ndarray, shares: np.ndarray, grades: np.ndarray, steps: int = 60, rate: float = 0.5, penalty: float = 2e-4) -> GradeModel:
        """By gradient steps on the likelihood of all grades at once.

        ``shares[i]`` is how often text ``owner[i]`` has feature ``buckets[i]``,
        by the root of its size, and ``grades`` holds the grade of each text.
        Features of few texts are left out and frequent ones count for less.
        Without texts the model gives every text the same middle grade.
        """
        n, top = len(grades), max(1, int(grades.max(initial=1)))
        found = np.bincount(buckets, minlength=BUCKETS)
        telling = np.where(found >= MIN_TEXTS, np.log((n + 1) / (found + 1)), 0)
        used = telling[buckets] > 0
        owner, buckets = owner[used], buckets[used]
        value = (shares[used] * telling[buckets]).astype(np.float32)
        parameters = np.concatenate([np.zeros(BUCKETS), np.arange(top) * 2.0 - 2 * top + 1])
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, steps + 1 if n else 1):
            weights, thresholds = parameters[:BUCKETS], np.sort(parameters[BUCKETS:])
            score = np.bincount(owner, weights[buckets] * value, n)
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above, below = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
            chance = np.maximum(above - below, 1e-9)
            slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
            gradient = np.bincount(buckets, ((slope_above - slope_below) / n)[owner] * value, BUCKETS) + penalty * weights
            moved = np.bincount(grades, slope_below, top + 1)[1:] - np.bincount(grades, slope_above, top + 1)[:top]
            gradient = np.append(gradient, moved / n)
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient**2
            pace = rate * (1 - 0.9 * step / steps)
            parameters -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        return cls((parameters[:BUCKETS] * telling).astype(np.float32), np.sort(parameters[BUCKETS:]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(docs: DataFrame, ratings: DataFrame) -> GradeModel:
    """Fits a model to ``ratings(doc_id, grade)`` of documents, with grades from 0; null grades and texts are left out."""
    chosen = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "grade").limit(SAMPLE_ROWS)
    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, bounds = features(batch["text"])
            each = [np.unique(found[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            shares = [(counts / np.sqrt(max(1, counts.sum()))).astype(np.float32).tobytes() for _, counts in each]
            yield pa.RecordBatch.from_arrays(
                [batch["grade"], pa.array([buckets.tobytes() for buckets, _ in each], pa.binary()), pa.array(shares, pa.binary())],
                ["grade", "buckets", "shares"])

    rows = sample.select("text", F.col("grade").cast("long")).mapInArrow(run, "grade long, buckets binary, shares binary").toArrow()
    buckets = np.frombuffer(b"".join(rows["buckets"].to_pylist()), np.uint32).astype(np.int32)
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32)
    sizes = pc.binary_length(rows["buckets"]).to_numpy() // 4
    grades = rows["grade"].to_numpy()
    del rows
    return GradeModel.fit(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), buckets, shares, grades)


def graded(docs: DataFrame, model: GradeModel, min_chance: float = 0.6) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_chance`` and ``kept``.

    ``top_chance`` is the chance of the best grade; rows that reach
    ``min_chance`` are kept. Null and empty texts have a score of zero, the
    model's middle. Columns with these names are replaced.
    """
    added = ["expected_grade", "top_chance", "kept"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "0D AS expected_grade", "0D AS top_chance", "true AS kept").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = model.scores(*features(batch["text"]))
            chances = [model.at_least(scores, g) for g in range(1, len(model.thresholds) + 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sum(chances)), pa.array(chances[-1]), pa.array(chances[-1] >= min_chance)], [*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2: one point for good quality, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))

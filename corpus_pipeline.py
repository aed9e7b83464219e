"""Turns a raw document table into clean, encoded training text, stage by stage.

Each stage takes all that the one before kept, and is written as a table of
its own before the next reads it. Rejected documents are gone from then on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.grading import graded, ratings_of, train
from spokes.llm.phrases import benchmark_matches
from spokes.llm.pieces import encoded
from spokes.llm.repeats import cut_repeats
from spokes.llm.similarity import Similarity, one_of_each_group
from spokes.session import work_dir
from spokes.sources.tables import read_table, write_table

#: Words in a row that make a passage repeated, or leaked from a benchmark.
REPEATED_WORDS, LEAKED_WORDS = 50, 10
PIECES = "piece_bpe_32k.model"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted to the rated ones, rejects."""
    model = train(docs, ratings_of(read_table(spark, tables_dir, "labels")))
    return graded(docs, model).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops all but one document of each group of near copies: five-word shingles, similarity 0.8."""
    return one_of_each_group(docs, Similarity(width=5, percent=80))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that several documents share, or one repeats, out of the texts."""
    cut = cut_repeats(docs, REPEATED_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with a passage of a benchmark item."""
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), LEAKED_WORDS)
    return found.where("n_hit = 0").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document that is left, and its text decoded from them."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("shared passages", cut_shared_passages),
    ("benchmark leaks", drop_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents of ``tables_dir``."""
    work = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs

"""Jobs that apply each operator, with its production settings, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.addresses import Rule, address_key, host_of, judged_addresses, path_of
from spokes.llm.alignment import aligned
from spokes.llm.columns import words_of
from spokes.llm.grading import graded, ratings_of, train
from spokes.llm.packing import packed, token_pieces
from spokes.llm.phrases import benchmark_matches
from spokes.llm.pieces import encoded
from spokes.llm.quality import judged
from spokes.llm.repeats import cut_repeats
from spokes.llm.resampling import Draw, resampled
from spokes.llm.similarity import Similarity, similar_documents
from spokes.llm.tokens import length_histogram, read_token_files, write_token_files
from spokes.llm.warc import read_archives, write_archives
from spokes.session import work_dir
from spokes.sources.tables import read_table

#: Near copies share 85% of their four-word shingles.
NEAR_COPIES = Similarity(width=4, percent=85)
#: Words in a row that make a passage repeated, or leaked from a benchmark.
REPEATED_WORDS, LEAKED_WORDS = 35, 10
#: Which parts of the web to crawl.
ADDRESS_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
                 Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
#: A file in the folder of public tokenizers, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: A byte-level tokenizer in the same folder, and the most tokens a training sequence takes.
BYTE_TOKENIZER, SEQUENCE_TOKENS = "byte_bpe_50k.json", 1024
#: A tenth of the documents is drawn to read like the benchmark.
BENCHMARK_DRAW = Draw(percent=10, min_words=20, buckets=10_000, seed=2024)
#: A SentencePiece model in the same folder.
PIECES = "piece_bpe_32k.model"
#: Insults that get a page's address on the block list.
ABUSE = r"(?i)\b(?:idiot|moron|loser|scum|worthless|pathetic|disgusting|stupid)\b"


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"), NEAR_COPIES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the words that stay."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), REPEATED_WORDS)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words_of("text"), " "), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of them."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              read_table(spark, tables_dir, "benchmark"), LEAKED_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like running text of their language."""
    return judged(read_table(spark, tables_dir, "documents"))


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled again: by path rules, else by what their text held last time."""
    pages = read_table(spark, tables_dir, "pages")
    seen = pages.where(F.col("html").rlike(ABUSE)).select(host_of("url").alias("host"), path_of("url").alias("path"))
    return judged_addresses(pages, ADDRESS_RULES, seen.select(address_key().alias("key")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages as read back from the WARC archives they are written to."""
    path = f"{work_dir(spark, 'archived-pages')}/warc"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")


def token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the corpus, as read back from the token files."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    width = write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer(TOKENIZER, tokenizers), END_ID)
    return read_token_files(spark, path, width)


def token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How long documents are in tokens, and what every context limit would keep of them."""
    return length_histogram(read_table(spark, tables_dir, "documents"), _tokenizer(TOKENIZER, tokenizers), END_ID)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grade that a classifier, fitted to the rated documents, expects of each document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, ratings_of(read_table(spark, tables_dir, "labels")))
    return graded(docs.select("doc_id", "text"), model).drop("text")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and its text decoded from them."""
    return encoded(read_table(spark, tables_dir, "documents"), _tokenizer(PIECES, tokenizers))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words spread like those of the benchmark."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), BENCHMARK_DRAW)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are."""
    found = aligned(read_table(spark, tables_dir, "documents"), _tokenizer(BYTE_TOKENIZER, tokenizers), _tokenizer(PIECES, tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of one length."""
    cut = token_pieces(read_table(spark, tables_dir, "documents"), _tokenizer(BYTE_TOKENIZER, tokenizers), END_ID, SEQUENCE_TOKENS)
    return packed(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)

"""Quality rules: how far a document's make-up diverges from its language's.

Each document gets two histograms: of character classes, and of common words.
References are the same histograms summed over all documents of a language
that pass the base rules. A document far from its reference, by
Jensen-Shannon distance, isn't running text in that language: tables of
symbols, shouted lists, mislabelled or machine-made text. Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.columns import let, words_of
from spokes.operators.sizing import broadcast_if_small
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that",
    "le", "la", "les", "de", "des", "et", "un",
    "der", "die", "und", "das", "den", "zu", "ein",
    "que", "el", "en", "y", "los", "por", "con",
)
#: Character classes beside letters in lower case and everything else.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": "[.,;:]", "mark": r"[!?\"'()\-]", "symbol": "[#*$%&|<>]"}


@dataclass(frozen=True)
class Limits:
    """What a document may reach before it is rejected."""

    min_words: int = 50  #: shorter documents fail the base rules
    max_repeated_percent: int = 50  #: words in repeated three-word windows
    max_class_distance: float = 0.3  #: from the language's character classes
    max_word_distance: float = 0.22  #: from the language's common words
    min_words_to_compare: int = 100  #: common words of shorter documents vary too much to be judged


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a three-word window that the text has more than once."""
    def windows(w: Column) -> Column:
        n = F.greatest(F.size(w) - 2, F.lit(0))
        return F.transform(F.arrays_zip(F.slice(w, 1, n).alias("a"), F.slice(w, 2, n).alias("b"), F.slice(w, 3, n).alias("c")),
                           lambda x: F.xxhash64(x["a"], x["b"], x["c"]))

    def covered(places: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, zero, lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n"), (i + 3).alias("end")), lambda s: s["n"])

    def places(ranked: Column) -> Column:
        def same(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(ranked, i)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ranked, lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, lambda r: covered(places(r))))

    return let(let(words, windows), count).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules need, in a struct ``m``."""
    def counts(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(*COMMON_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            let(common, lambda c: F.array(*((F.size(c) - F.size(F.array_remove(c, w))).cast("double") for w in COMMON_WORDS))).alias("common"))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("m", F.struct(
        let(words_of("text"), counts).alias("w"),
        F.array(*(F.regexp_count(text, F.lit(p)).cast("double") for p in CHARACTER_CLASSES.values())).alias("classes"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))


def distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance, from 0 to 1, of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def _shares(counts: Column, total: Column) -> Column:
    """``counts`` and what is left of ``total``, as shares."""
    rest = F.greatest(total - F.aggregate(counts, F.lit(0.0), lambda s, x: s + x), F.lit(0.0))
    return F.transform(F.array_append(counts, rest), lambda x: x / F.greatest(total, F.lit(1.0)))


def judged(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every row of ``docs(doc_id, text, lang)`` with its counts and the verdict ``kept``.

    Documents without a language are compared with those without one. Null
    and empty texts have no words and fail the base rules, as does a text
    under ``min_words``. Repeated rows are judged alike.
    """
    m = measured(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")).select("doc_id", "lang", "m.*")
    m = m.select("doc_id", "lang", "w.*", "classes", "n_dup_lines", F.element_at("classes", len(CHARACTER_CLASSES)).cast("long").alias("n_symbols"))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words"))
    m = write_table(m.withColumn("base_failed", failed), work_dir(docs.sparkSession, "judged"))

    def summed(name: str, size: int) -> Column:
        return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size)))
    references = m.where("not base_failed").groupBy("lang").agg(
        _shares(summed("classes", len(CHARACTER_CLASSES)), F.sum("word_chars").cast("double")).alias("usual_classes"),
        _shares(summed("common", len(COMMON_WORDS)), F.sum("n_words").cast("double")).alias("usual_words"))
    m = m.join(broadcast_if_small(references), "lang", "left").withColumns({
        "class_distance": distance(_shares(F.col("classes"), F.col("word_chars").cast("double")), F.col("usual_classes")),
        "word_distance": distance(_shares(F.col("common"), F.col("n_words").cast("double")), F.col("usual_words"))})
    far = [F.col("class_distance") > limits.max_class_distance,
           (F.col("n_words") >= limits.min_words_to_compare) & (F.col("word_distance") > limits.max_word_distance)]
    kept = ~F.col("base_failed") & ~reduce(Column.__or__, [F.coalesce(x, F.lit(False)) for x in far])
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"),
                    "class_distance", "word_distance")

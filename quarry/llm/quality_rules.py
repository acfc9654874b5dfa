"""Rule-based quality filter: repetition limits and divergence from the language's usual text.

A document is compared with the other documents of its language in two histograms: classes
of characters, and the language's most common words. Text that is cut up by separators,
written in capitals or salted with symbols has the words of its language but not the shape
of its text, and lies far from the reference in Jensen-Shannon distance. The references are
counted over all documents of a language, so no list of languages or words is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import bind, blank_separated_words, fresh_name, read_corpus, text_of
from quarry.session import materialize, temporary_tables

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
COMMON_WORDS = 24
#: Distances above these reject a document; 0 is the reference itself, 1 has nothing in common.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.50
#: Shorter documents are judged by the base rules alone: their histograms are mostly chance.
MIN_WORDS_TO_COMPARE = 50
#: A language with fewer words than this has no reference, and its documents pass.
MIN_REFERENCE_WORDS = 5000
#: Counters that the sketch of common words keeps per language.
TRACKED_WORDS = 10_000

#: Classes of characters, each as the characters that do not belong to it; what no class holds
#: (small letters, mostly) forms the last one.
NOT_IN_CLASS = {
    "blank": r"[^\x20\x09-\x0D]+",
    "upper": r"[^\p{Lu}]+",
    "digit": r"[^0-9]+",
    "symbol": r"[^#*$%&|<>]+",
    "punctuation": r"""[^.,;:!?'"()\-]+""",
}


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside a run of ``window`` words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(pairs, lambda s: F.filter(
            s, lambda e, i: (F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"])))
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        # A run adds its whole length or, if the run before reaches into it, only the rest.
        added = bind(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(window), x - F.get(p, i - 1))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def of_hashes(h: Column) -> Column:
        runs = F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (window - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))))
        return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of equal length; null when
    one of them is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)
    half = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    def distance(both: Column) -> Column:
        terms = F.zip_with(p, q, lambda x, y: bind(
            F.struct((x / both["p"]).alias("x"), (y / both["q"]).alias("y")),
            lambda v: (half(v["x"], (v["x"] + v["y"]) / 2) + half(v["y"], (v["x"] + v["y"]) / 2)) / 2))
        return F.sqrt(F.greatest(F.lit(0.0), total(terms)))

    sums = F.struct(F.nullif(total(p), F.lit(0.0)).alias("p"), F.nullif(total(q), F.lit(0.0)).alias("q"))
    return bind(sums, lambda s: F.when(s["p"].isNotNull() & s["q"].isNotNull(), distance(s)))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per language (``language``, '' for null) its most common words, by a mergeable sketch
    over every word of every document."""
    words = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("language"),
                        F.explode(blank_separated_words(text_of(text_col))).alias("word"))
    top = words.groupBy("language").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    return top.select("language", F.transform("top", lambda t: t["item"]).alias("common"))


def measure(docs: DataFrame, common: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """The base counts and both histograms of each document, in one pass over the texts."""
    text = F.col("text")
    base = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"),
                       F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("language"))
    base = base.join(common, "language", "left").withColumn("words", blank_separated_words(text))
    # No class holds a-z, so the classes are counted in the short text that is left without them.
    base = base.withColumn("marks", F.regexp_replace(text, "[a-z]+", ""))
    frequent = F.filter("words", lambda w: F.array_contains(F.col("common"), w))
    counted = base.select(
        "id", "language", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(text).cast("long").alias("n_chars"),
        *(F.char_length(F.regexp_replace("marks", pattern, "")).cast("long").alias(name)
          for name, pattern in NOT_IN_CLASS.items()),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        bind(frequent, lambda hits: F.transform(
            "common", lambda c: F.size(F.filter(hits, lambda w: w == c)).cast("double"))).alias("common_counts"))
    classes = [F.col(name) for name in NOT_IN_CLASS]
    characters = [*classes, F.col("n_chars") - reduce(Column.__add__, classes)]
    known = F.coalesce("common_counts", F.array().cast("array<double>"))
    others = F.col("n_words") - F.aggregate(known, F.lit(0.0), lambda s, x: s + x)
    return counted.select(
        "id", "text_hash", "language", "n_words", (F.col("n_chars") - F.col("blank")).alias("word_chars"),
        F.col("symbol").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.array(*(c.cast("double") for c in characters)).alias("characters"),
        F.concat(known, F.array(others)).alias("word_counts"))


def references(measured: DataFrame) -> DataFrame:
    """Both histograms of each language, summed over all its documents."""
    summed = lambda name, n: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(n)))
    table = measured.groupBy("language").agg(
        summed("characters", len(NOT_IN_CLASS) + 1).alias("language_characters"),
        summed("word_counts", COMMON_WORDS + 1).alias("language_words"),
        F.max(F.size("word_counts")).alias("bins"), F.sum("n_words").alias("reference_words"))
    return table.withColumn("language_words", F.slice("language_words", F.lit(1), F.col("bins"))).drop("bins")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every row of ``docs``.

    ``base_failed``: fewer than ten words, or more than 20% of the words in repeated runs.
    ``kept``: the base rules hold and neither distance exceeds its limit. A distance is null,
    and does not reject, for a short document or a language with little text. Null and empty
    texts have no words and fail. Rows that repeat are judged one by one; a null language is
    a language of its own; an empty table gives an empty result.
    """
    common = materialize(common_words(docs, text_col, lang_col), "common-words")
    measured = materialize(measure(docs, common, id_col, text_col, lang_col), "quality-counts")
    usual = materialize(references(measured), "language-references")
    compared = (F.col("n_words") >= MIN_WORDS_TO_COMPARE) & (F.col("reference_words") >= MIN_REFERENCE_WORDS)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    near = (F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return (measured.join(usual, "language")
            .withColumn("character_distance", F.when(
                compared, jensen_shannon(F.col("characters"), F.col("language_characters"))))
            .withColumn("word_distance", F.when(
                compared, jensen_shannon(F.col("word_counts"), F.col("language_words"))))
            .select("id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & near).alias("kept"),
                    "character_distance", "word_distance"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects; all columns stay as they are."""
    key, text_hash = fresh_name(docs, "judged_id"), fresh_name(docs, "judged_text")
    with temporary_tables(docs.sparkSession):
        verdicts = judge(docs, id_col, text_col, lang_col)
        rejected = materialize(verdicts.filter(~F.col("kept")).select(
            F.col("id").alias(key), F.col("text_hash").alias(text_hash)).distinct(), "rejected", keep=True)
    same = docs[id_col].eqNullSafe(rejected[key]) & (F.xxhash64(text_of(docs[text_col])) == rejected[text_hash])
    return docs.join(rejected, same, "left_anti")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge(read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang"))
    return judged.withColumnRenamed("id", "doc_id").drop("text_hash")

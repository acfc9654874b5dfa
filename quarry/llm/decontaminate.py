"""Benchmark decontamination: find and remove benchmark passages in training documents.

The benchmark is cut into windows of 13 words. Every window of every document is looked up
in the broadcast set of those windows by a fingerprint, and a hit counts only when all its
words are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import ascii_lower, bind, fresh_name, read_corpus, split_words, text_of
from quarry.session import materialize

WINDOW = 13
#: A document is contaminated when at least one word in so many lies in a benchmark window.
WORDS_PER_HIT = 20
#: Up to so many pairs of a distinct window and an item with it (about 200 bytes each) are
#: broadcast; a larger benchmark is joined by shuffling fingerprints and places.
MAX_BROADCAST_WINDOWS = 1_000_000

#: Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def fingerprint(hashes: Column, start: Column, length: int) -> Column:
    """A hash over four words of the window, spread over its length."""
    return F.xxhash64(F.lit(length), *(F.get(hashes, start + k * (length - 1) // 3) for k in range(4)))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: ``length``, its words as ``wording``, and the ``items`` that
    contain it. An item shorter than a window is one window; null and empty items have none."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             normalised_words(text_of(text_col)).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    cut = items.select("item", length.alias("length"), F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("wording"))
    return cut.groupBy("length", "wording").agg(F.collect_set("item").alias("items"))


def equal_windows(at: Column, windows: Column) -> Column:
    """Those of ``windows`` whose words a text has at a place, with their start and end there."""
    start = at % F.size("words")
    equal = F.filter(windows, lambda w: F.array_join(F.slice("words", start + 1, w["length"]), " ") == w["wording"])
    return F.transform(equal, lambda w: F.struct(start.alias("start"), (start + w["length"]).alias("end"),
                                                 w["items"].alias("items")))


def scan(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the windows of a benchmark hit in each document.

    Returns a row for each distinct pair of id and text: ``id``, ``text_hash``, ``copies`` (rows
    of ``docs`` with this pair), ``n_words``, ``hits`` (start and end of the hit windows, in
    words, end exclusive) and ``items``. The texts are read once and nothing but hits and
    one row per document is shuffled. With a benchmark too large to broadcast, the fingerprints
    of all windows are shuffled too, and the documents once, to compare the words of hits.
    """
    lengths = [r[0] for r in windows.select("length").distinct().orderBy("length").collect()] or [WINDOW]
    table = windows.withColumn("words", word_hashes(F.split("wording", " ")))
    prints = F.coalesce(*(F.when(F.col("length") == n, fingerprint(F.col("words"), F.lit(0), n)) for n in lengths))
    table = (table.select(prints.alias("print"), F.struct("length", "wording", "items").alias("window"))
             .groupBy("print").agg(F.collect_list("window").alias("windows")))
    text = text_of(text_col)
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        normalised_words(text).alias("words"))
    # One array of fingerprints: for each window length in turn, one for every word of the text.
    of_length = lambda h, n: F.transform(h, lambda _, i: fingerprint(h, i, n))
    prints = bind(word_hashes(F.col("words")), lambda h: of_length(h, lengths[0]) if len(lengths) == 1 else F.concat(
        *(of_length(h, n) for n in lengths)))
    if (windows.agg(F.sum(F.greatest(F.size("items"), F.lit(1)))).first()[0] or 0) <= MAX_BROADCAST_WINDOWS:
        looked_up = (words.select("id", "text_hash", "words", F.posexplode_outer(prints).alias("at", "print"))
                     .join(F.broadcast(table), "print", "left")
                     .filter(F.col("windows").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)))
        first, hits = F.coalesce("at", F.lit(0)) == 0, equal_windows(F.col("at"), F.col("windows"))
    else:
        places = (words.select("id", "text_hash", F.posexplode(prints).alias("at", "print")).join(table, "print")
                  .groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_text"))
                  .agg(F.collect_set(F.struct("at", "windows")).alias("places")))
        looked_up = words.join(places, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_text")),
                               "left")
        first, hits = F.lit(True), F.flatten(F.transform("places", lambda p: equal_windows(p["at"], p["windows"])))
    found = looked_up.select("id", "text_hash", F.size("words").alias("n_words"), first.alias("first"), hits.alias("found"))
    return (found.groupBy("id", "text_hash")
            .agg(F.sum(F.col("first").cast("long")).alias("copies"), F.max("n_words").cast("long").alias("n_words"),
                 F.flatten(F.collect_set(F.when(F.size("found") > 0, F.col("found")))).alias("found"))
            .select("id", "text_hash", "copies", "n_words",
                    F.sort_array(F.array_distinct(F.transform("found", lambda f: F.struct(f["start"], f["end"]))))
                    .alias("hits"),
                    F.sort_array(F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))).alias("items")))


def hit_words(hits: Column) -> Column:
    """Words in the union of the hit windows, which come sorted by their start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda s, h: F.struct(
        (s["n"] + F.greatest(h["end"] - F.greatest(h["start"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], h["end"]).alias("end"))
    return F.aggregate(hits, start, add, lambda s: s["n"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``scan`` with ``n_hit``, the words inside any hit window, and ``contaminated``: at least
    one word in 20 is hit. Null and empty documents have no words and are clean; with an empty
    benchmark every document is."""
    windows = materialize(benchmark_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    found = scan(docs, windows, id_col, text_col).withColumn("n_hit", hit_words(F.col("hits")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents or, with ``spans_only``, with all documents
    but without the benchmark's words in the contaminated ones. Other columns stay as they are."""
    key, text_hash, hits = (fresh_name(docs, n) for n in ("hit_id", "hit_text", "hit_words"))
    found = contamination(docs, benchmark, id_col, text_col).filter("contaminated")
    found = materialize(found.select(F.col("id").alias(key), F.col("text_hash").alias(text_hash),
                                     F.col("hits").alias(hits)), "contaminated")
    same = docs[id_col].eqNullSafe(found[key]) & (F.xxhash64(text_of(docs[text_col])) == found[text_hash])
    if not spans_only:
        return docs.join(found, same, "left_anti")
    joined = docs.join(found, same, "left")
    cut = F.when(F.col(hits).isNull(), F.col(text_col)).otherwise(without_words(F.col(text_col), F.col(hits)))
    return joined.select(*(cut.alias(c) if c == text_col else F.col(c) for c in docs.columns))


def without_words(text: Column, hits: Column) -> Column:
    """The text without the words in ``hits`` and the separators after them."""
    # Between every two separators stands a word; the text may begin or end with either.
    between = F.split(text, WORDS)
    outside = lambda i: ~F.exists(hits, lambda h: (i >= h["start"]) & (i < h["end"]))
    pieces = F.zip_with(split_words(text, SEPARATORS), F.slice(between, F.lit(2), F.size(between)),
                        lambda w, s: F.concat(w, F.coalesce(s, F.lit(""))))
    return F.concat(F.get(between, F.lit(0)), F.array_join(F.filter(pieces, lambda _, i: outside(i)), ""))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document: hit words, items found, and the verdict."""
    found = contamination(read_corpus(spark, base_dir, "documents").select("doc_id", "text"),
                          read_corpus(spark, base_dir, "benchmark"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"))

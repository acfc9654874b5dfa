"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. Its documents are first taken whole as often as the
target allows; the rest of the target is filled with a random sample of them. For that,
documents are ranked by the odds of a random number divided by the odds of their inclusion,
and the lowest ranks are taken until the words are reached. The odds of inclusion grow with a
document's length, so few long documents rather than many short ones fill the rest. The random
number is a hash of the document, so a rerun takes the same documents.

The outcome is one small row per source (copies, highest rank taken), which any table
with the same documents can be joined with. No source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus, text_of, word_count
from quarry.session import materialize

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 20240229
#: Ranks are summed in so many ranges per source; only one range of each is sorted.
RANGES = 1 << 14


def uniform(id_col: Column, text: Column, seed: int = SEED) -> Column:
    """A repeatable random number between 0 and 1, both excluded."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def odds(p: Column) -> Column:
    return p / (1 - p)


def rank_of(draw: Column, size: Column, inclusion: Column, mean_size: Column) -> Column:
    """Place of a document in the order of sampling; null for one without words."""
    return F.try_divide(odds(draw), odds(inclusion) * size / mean_size)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to a table with ``source`` and ``source_size``.

    The total size is shared by weight. No target exceeds ``max_copies`` times its source;
    what is cut off is shared again among the others. This is the level at which every
    source gets ``level * weight`` or its limit: the highest mean level over the sources
    that fill up last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    table = table.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return table.select(*sizes.columns, target.alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words, ``copies`` that every
    document gets, ``inclusion`` (share of the source that gets one more: the odds for a document of
    the ``mean_size``, others have theirs in proportion to their size), ``last_rank`` (the
    highest rank among those) and ``extra_rank``, a single document beyond it whose size fills
    what is still open. Rows that repeat have one rank and are taken together.
    """
    text = text_of(text_col)
    drawn = docs.select(F.col(source_col).alias("source"), word_count(text).alias("size"),
                        uniform(F.col(id_col), text).alias("draw"))
    drawn = materialize(drawn.groupBy("source", "draw", F.col("size").alias("own_size")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "draws")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), (F.sum("size") / F.sum("rows")).alias("mean_size"))
    sizes = materialize(sizes, "source-sizes")
    shares = targets(sizes, weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = materialize(
        shares.withColumn("copies", F.floor(ratio).cast("int")).withColumn("inclusion", ratio - F.col("copies"))
        .withColumn("open", F.col("target") - F.col("copies") * F.col("source_size")), "source-targets")

    def join(left: DataFrame, right: DataFrame, kind: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "source_")
        return left.join(right, left["source"].eqNullSafe(right["source_"]), kind).drop("source_")

    ranked = join(drawn, shares.filter("inclusion > 0").select("source", "inclusion", "mean_size", "open"))
    ranked = ranked.withColumn("rank", rank_of(*map(F.col, ("draw", "own_size", "inclusion", "mean_size")))).filter("rank is not null")
    # rank / (1 + rank) lies between 0 and 1.
    ranked = ranked.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    so_far = Window.partitionBy("source").orderBy("range")
    sums = (ranked.groupBy("source", "range").agg(F.sum("size").alias("sum"))
            .withColumn("before", F.sum("sum").over(so_far) - F.col("sum")))
    # In each source, the range in which the open words are reached.
    crossing = join(sums, shares.select("source", "open")).filter(F.col("before") <= F.col("open"))
    crossing = crossing.groupBy("source").agg(F.max("range").alias("last"), F.max("before").alias("before"))
    crossing = materialize(crossing, "crossing-ranges")
    near = join(ranked, crossing)
    in_order = Window.partitionBy("source").orderBy("rank")
    inside = (near.filter(F.col("range") == F.col("last"))
              .withColumn("filled", F.col("before") + F.sum("size").over(in_order)))
    fits = F.col("filled") <= F.col("open")
    taken = join(crossing, inside.groupBy("source").agg(
        F.max(F.when(fits, F.col("rank"))).alias("in_range"), F.max(F.when(fits, F.col("filled"))).alias("filled")))
    taken = materialize(taken.select(
        "source", F.coalesce("in_range", inverse_range(F.col("last"))).alias("last_rank"),
        F.coalesce("filled", "before").alias("filled")), "last-ranks")
    # One document more, if it brings the sum closer to the target.
    gap = F.col("open") - F.col("filled")
    spare = join(ranked, taken).filter((F.col("rank") > F.col("last_rank")) & (F.abs(gap - F.col("size")) < gap))
    extra = spare.groupBy("source").agg(F.min(F.struct(F.abs(gap - F.col("size")), "rank"))["rank"].alias("extra_rank"))
    plan = join(join(shares, taken.select("source", "last_rank"), "left"), extra, "left")
    return materialize(plan.select("source", "source_size", "mean_size", "target", "copies", "inclusion", "last_rank", "extra_rank"),
                       "mix")


def inverse_range(index: Column) -> Column:
    """A rank just below all ranks of a range."""
    start = index / F.lit(float(RANGES))
    return start / (1 - start) * (1 - 1e-12) - 1e-300


def add_copies(docs: DataFrame, plan: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """``docs`` with the columns of ``plan`` and, as ``name``, how often the mix takes each row."""
    text = text_of(text_col)
    rank = rank_of(uniform(F.col(id_col), text), word_count(text), F.col("mix.inclusion"), F.col("mix.mean_size"))
    more = (rank <= F.col("mix.last_rank")) | (rank == F.col("mix.extra_rank"))
    plan = plan.select(F.struct("*").alias("mix"))
    joined = docs.join(plan, docs[source_col].eqNullSafe(plan["mix.source"]), "left")
    return joined.withColumn(name, F.col("mix.copies") + F.coalesce(more, F.lit(False)).cast("int"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged.

    Rows without a source form a source of their own, named last. Null and empty texts have no
    words and follow their source's copies. An empty table gives an empty mix.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, weights, max_copies)
    columns = docs.columns
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.col(source_col).alias("source"))
    taken = add_copies(packed, plan, "times", "id", "text", "source").filter("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select(
        *(F.col("row")[c].alias(c) for c in columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = add_copies(docs, plan_mix(docs), "times").withColumn("size", word_count(text_of("text")))
    return mixed.select("doc_id", "size", F.col("mix.source_size").alias("source_size"),
                        F.col("mix.target").alias("target"), (F.col("size") * F.col("times")).alias("taken"),
                        "source")

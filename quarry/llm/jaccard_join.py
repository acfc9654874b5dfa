"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Two sets can only be similar if they share a token among the first few of each, in an order
that all sets follow. The order puts rare tokens first. A set is therefore indexed by its
prefix: each rare token there is a key of its own, while tokens of the frequent classes,
which stand in passages that many documents share, are indexed in pairs over a prefix that
is one token longer. Candidates are then verified on their whole sets.

Documents with equal sets form one class and are joined as one, so copies cost nothing. Nor
are all pairs of a large family of near-copies compared. Under each key a set first meets a
few neighbours and the set with the fewest rare tokens, which is closest to what the family
has in common. After that only sets that no link has connected yet can be missing a link, and
they share no rare token with each other. So their frequent tokens alone decide: sets that have
the same ones are compared as one, and only with sets of a size that these tokens can match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import ascii_lower, blank_separated_words, fresh_name, read_corpus, text_of
from quarry.session import materialize, temporary_tables

SHINGLE_WORDS = 4
MIN_PERCENT = 85
#: A token that so many documents have, or twice, four times ... as many, is of a frequent class.
FREQUENT = 32
#: Frequent tokens that tasks hold in memory (9 bytes each). If there would be more, tokens count as
#: frequent from twice, four times ... as many documents on.
MAX_FREQUENT_TOKENS = 4_000_000
#: Larger sets index frequent tokens one by one: their pairs would be too many.
MAX_PAIRED_SET = 400
#: Up to so many ids of documents (24 bytes each) are broadcast to find their texts again.
MAX_BROADCAST_ROWS = 2_000_000
#: Tokens that a task sorts at once, and keys that one range of the candidate search holds.
TOKENS_AT_ONCE = 4_000_000
KEYS_PER_RANGE = 1_000_000
#: Pairs of neighbours that are tried at once.
PAIRS_AT_ONCE = 3_000_000
#: Sets of a key that one part of the second search holds.
SLICE = 10_000
#: Sets whose sizes differ by this factor at most are searched together.
SIZE_STEP = 1.05

#: Keys that agree in these bits are next to each other. Keys made of two tokens have them from the
#: first one, so a pair of sets that shares many such keys is found in few ranges.
GROUP_BITS = 0xFFFFFF

#: What the candidate search finds: pairs, members of crowded keys, and ends of ranges.
MET = {"a": pa.int64(), "b": pa.int64(), "shared": pa.int64(), "needed": pa.int64(), "possible": pa.bool_(),
       "key": pa.int64(), "n": pa.int64(), "place": pa.int32(), "mixed": pa.bool_(), "listed": pa.bool_(), "part": pa.int32()}
MET_SCHEMA = ("a long, b long, shared long, needed long, possible boolean, key long, n long, place int, mixed boolean, "
              "listed boolean, part int")

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray, more: np.ndarray | np.uint64) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * MIX + more
    return h ^ (h >> np.uint64(32))


def shingle_sets(words: pa.ListArray, size: int) -> Iterator[np.ndarray]:
    """For each list of word hashes its set of shingles, as sorted 64-bit tokens. A text shorter
    than a shingle has one token for all its words, an empty text none."""
    flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = words.offsets.to_numpy()
    runs = mixed(flat, np.uint64(size))
    for k in range(1, size):
        runs[:-k] = mixed(runs[:-k], flat[k:])
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:
            token = np.full(min(1, end - start), end - start, np.uint64)
            for word in flat[start:end]:
                token = mixed(token, word)
            yield token


def count_tokens(size: int, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the tokens of a partition's sets by range, 6 bytes each."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(held) >> np.uint64(16)
        part = (tokens % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(ranges + 1))
        data = tokens[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        return pa.record_batch({"part": pa.array(np.arange(ranges, dtype=np.int32)),
                                "tokens": pa.array([data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for tokens in shingle_sets(batch["words"], size):
                held.append(tokens)
                n += len(tokens)
                if n >= TOKENS_AT_ONCE:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    return run


def frequent_in_part(table: pa.Table) -> pa.Table:
    data = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint8).reshape(-1, 6)
    tokens, counts = np.unique(np.pad(data, ((0, 0), (0, 2))).view("<u8").ravel(), return_counts=True)
    often = counts >= FREQUENT
    classes = np.log2(counts[often] / FREQUENT).astype(np.int32) + 1
    return pa.table({"token": tokens[often].astype(np.int64), "class": classes})


def frequent_tokens(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The tokens (upper 48 bits, sorted) that many documents share, and their classes: one more for
    each doubling. Counted over all documents. All other tokens are in fewer documents than the last value."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (texts.select("words").mapInArrow(count_tokens(size, 4 * partitions), "part int, tokens binary")
               .groupBy("part").applyInArrow(frequent_in_part, "token long, class int"))
    counted = materialize(counted, "frequent-tokens")
    lowest, total = 1, 0
    for row in counted.groupBy("class").count().orderBy(F.desc("class")).collect():
        total += row["count"]
        if total > MAX_FREQUENT_TOKENS:
            lowest = row["class"] + 1
            break
    table = counted.filter(F.col("class") >= lowest).orderBy("token").toArrow()
    return table["token"].to_numpy().view(np.uint64), table["class"].to_numpy().astype(np.uint8), FREQUENT << lowest - 1


def classes_of(tokens: np.ndarray, often: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The class of each token, 0 for rare ones."""
    if not len(often):
        return np.zeros(len(tokens), np.uint8)
    at = np.searchsorted(often, tokens >> np.uint64(16))
    at[at == len(often)] = 0
    return np.where(often[at] == tokens >> np.uint64(16), levels[at], 0)


def hash_of(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefix_length(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Tokens of a set of which any similar set has at least one."""
    return n - -(-n * percent // 100) + 1


def prefix_keys(tokens: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set and, for each, the place of its last token in the common order; places of
    keys that are not rare tokens are negative, counted from -1."""
    prefix = prefix_length(len(tokens), percent)
    order = np.lexsort((tokens, classes))
    rare = int(np.count_nonzero(classes == 0))
    tokens = tokens[order]
    keys, places = [tokens[:min(prefix, rare)]], [np.arange(min(prefix, rare))]
    if rare < prefix:
        # Sets near the limit use both ways, so that any two similar sets share one.
        if len(tokens) * percent <= MAX_PAIRED_SET * 100:
            common = tokens[rare:prefix + 1]
            first, second = np.triu_indices(len(common), 1)
            rest = mixed(common[first], common[second]) & ~np.uint64(GROUP_BITS)
            keys.append(rest | common[first] & np.uint64(GROUP_BITS))
            places.append(-1 - (rare + second - 1))
        if len(tokens) > MAX_PAIRED_SET:
            keys.append(tokens[rare:prefix])
            places.append(-1 - np.arange(rare, prefix))
    return np.concatenate(keys), np.concatenate(places)


def index_sets(size: int, percent: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives every document its class (a hash of its set), the set's size and its keys, how many of its tokens
    are ``common``, and a hash of these and the size as ``core``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, keys, places, common, cores = [], [], [], [], [], []
            for tokens in shingle_sets(batch["words"], size):
                classes = classes_of(tokens, *frequent.value)
                found = prefix_keys(tokens, classes, percent) if len(tokens) else (tokens, tokens)
                shared = tokens[classes > 0]
                sets.append(hash_of(tokens))
                sizes.append(len(tokens))
                common.append(len(shared))
                cores.append(hash_of(np.append(shared, np.uint64(len(tokens)))))
                keys.append(found[0].view(np.int64))
                places.append(found[1].astype(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            lists = lambda parts, kind: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))
            yield pa.record_batch({
                "id": batch["id"], "text_hash": batch["text_hash"], "set": pa.array(sets, pa.int64()),
                "n": pa.array(sizes, pa.int64()), "common": pa.array(common, pa.int64()), "core": pa.array(cores, pa.int64()),
                "keys": lists(keys, pa.int64()), "places": lists(places, pa.int32())})

    return run


def possible(n: np.ndarray, place: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` can be similar if the key's tokens are the first that they share."""
    place = np.where(place < 0, -1 - place, place)
    return np.minimum(n[a] - place[a], n[b] - place[b]) >= least_overlap(n[a], n[b], percent)


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that similar sets of these sizes share at least."""
    return -(-(n + m) * percent // (100 + percent))


def neighbours(percent: int, reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of each set with the next ``reach`` sets (by size) under each key, in a range of postings.

    Each pair ``a``, ``b`` comes with the rare tokens that both prefixes ``shared`` here, how many
    are ``needed`` in all ranges together, and whether one of them is ``possible`` as the first.
    Keys with more sets than that are crowded. There a set also meets the one with the fewest tokens
    before the key, and the members follow, as ``a`` with their ``key``. Last come the range's first
    and last postings with its number as ``part``, for the pairs across ranges. Postings that already
    have a ``part`` are such ends: only pairs across ranges are new there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        table = table.append_column("bits", pc.bit_wise_and(table["key"], GROUP_BITS)).sort_by(
            [(c, "ascending") for c in ("bits", "key", "n", "set")])
        key, sets, n, place, mixed_prefix, part, listed = (
            table[c].to_numpy() for c in ("key", "set", "n", "place", "mixed", "part", "listed"))
        ends = part[0] >= 0
        behind = n - prefix_length(n, percent)
        starts = np.flatnonzero(np.diff(key, prepend=~key[0]))
        lengths = np.diff(starts, append=len(key))
        crowded = np.repeat(lengths > reach + 1, lengths)

        def pairs_of(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
            if ends:
                across = part[left] != part[right]
                left, right = left[across], right[across]
            # Shared tokens lie in both prefixes or behind the prefix that ends first.
            needed = least_overlap(n[left], n[right], percent) - np.maximum(behind[left], behind[right])
            needed[mixed_prefix[left] | mixed_prefix[right]] = 0
            first = possible(n, place, left, right, percent)
            useful = first | (needed > 0)
            left, right = left[useful], right[useful]
            pairs = pa.table({"a": np.minimum(sets[left], sets[right]), "b": np.maximum(sets[left], sets[right]),
                              "needed": needed[useful], "possible": first[useful]})
            pairs = pairs.group_by(["a", "b"]).aggregate([("needed", "max"), ("possible", "max"), ("needed", "count")])
            yield from met_rows(a=pairs["a"], b=pairs["b"], shared=pairs["needed_count"], needed=pairs["needed_max"],
                                possible=pairs["possible_max"])

        at_once = max(1, PAIRS_AT_ONCE // reach)
        for start in range(0, len(key), at_once):
            left, found = np.arange(start, min(start + at_once, len(key))), []
            for step in range(1, reach + 1):
                left = left[left + step < len(key)]
                # Under a key sizes rise, so once a partner is too large, all later ones are.
                left = left[(key[left] == key[left + step]) & (n[left] * 100 >= n[left + step] * percent)]
                if not len(left):
                    break
                found.append(np.stack([left, left + step]))
            if found:
                yield from pairs_of(*np.concatenate(found, axis=1))
        if crowded.any():
            many = np.flatnonzero(crowded)
            own = -1 - place[many].astype(np.int64)  # only frequent tokens have crowded keys
            run_of = np.repeat(np.arange(len(starts)), lengths)[many]
            first = np.r_[0, np.flatnonzero(np.diff(run_of)) + 1]
            order = np.lexsort((own, run_of))
            middle = np.repeat(many[order[first]], np.diff(first, append=len(many)))
            near = (many != middle) & (np.minimum(n[many], n[middle]) * 100 >= np.maximum(n[many], n[middle]) * percent)
            yield from pairs_of(many[near], middle[near])
        new = crowded & ~listed
        yield from met_rows(a=sets[new], key=key[new], n=n[new], place=place[new])
        if not ends:
            at = np.unique(np.r_[:min(len(key), reach + 1), max(0, len(key) - reach - 1):len(key)])
            yield from met_rows(a=sets[at], key=key[at], n=n[at], place=place[at], mixed=mixed_prefix[at],
                                listed=crowded[at], part=np.full(len(at), TaskContext.get().partitionId()))

    return run


def met_rows(**columns) -> Iterator[pa.RecordBatch]:
    """The given columns of ``MET``, the others null."""
    size = len(columns["a"])
    yield from pa.table({name: pa.chunked_array([columns[name]]).cast(kind) if isinstance(columns.get(name), np.ndarray)
                         else columns[name].cast(kind) if name in columns else pa.nulls(size, kind)
                         for name, kind in MET.items()}).to_batches(max_chunksize=100_000)


def in_ranges(postings: DataFrame, ranges: int) -> DataFrame:
    """Postings in ranges of about equal length, by key and size. A key with many sets is cut."""
    return postings.repartitionByRange(ranges, F.col("key").bitwiseAND(GROUP_BITS), "key", "n", "set")


def largest_partner(percent: int) -> Column:
    """Size of the largest set that a set can be similar to if they share frequent tokens only."""
    return F.floor(F.col("common") * (100 + percent) / percent) - F.col("n")


def unconnected_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs under each key whose sets are in different components and can be similar, though they share
    no rare tokens.

    The largest component of a key needs no search of its own: the others find it. They meet the key's
    sets by size, and in slices of bounded length."""
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    keys = sizes.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("largest"),
                                    F.sum("size").alias("sets"), F.count(F.lit(1)).alias("components"))
    keys = materialize(keys.filter("components > 1").select(
        "key", "largest", F.ceil(F.col("sets") / SLICE).cast("int").alias("slices")), "divided-keys")
    step = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))
    divided = placed.join(keys, "key")
    members = divided.withColumn("slice", F.pmod(F.xxhash64("set"), F.col("slices")).cast("int")).withColumn("step", step(F.col("n")))
    least, most = F.ceil(F.col("n") * percent / 100), F.least(F.col("largest_partner"), F.floor(F.col("n") * 100 / percent))
    others = (divided.filter("component != largest").withColumn("step", F.explode(F.sequence(step(least), step(most))))
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    x, y = others.alias("x"), members.alias("y")
    before = lambda side: F.when(F.col(f"{side}.place") < 0, -1 - F.col(f"{side}.place")).otherwise(F.col(f"{side}.place"))
    left = F.least(F.col("x.n") - before("x"), F.col("y.n") - before("y"), F.col("x.common"), F.col("y.common"))
    can_be = left * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.slice") == F.col("y.slice"))
                 & (F.col("x.step") == F.col("y.step")) & (F.col("x.component") != F.col("y.component")) & can_be)
    return met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()


def token_lists(size: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The whole sets, and their frequent tokens once more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tokens in enumerate(shingle_sets(batch["words"], size)):
                common = tokens[classes_of(tokens, *frequent.value) > 0]
                yield pa.record_batch({"set": batch["set"].slice(i, 1), "tokens": pa.array([tokens.view(np.int64)]),
                                       "common_tokens": pa.array([common.view(np.int64)], pa.list_(pa.int64()))})

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """For each end of a link (``a``, ``b``) the smallest node that links lead to, as ``node`` and
    ``root``. Alternates two steps that tie each node's neighbours to the smallest of them; the
    number of rounds grows with the logarithm of the longest chain."""

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        near = both.join(least, "u")
        if larger:
            tied = near.filter("v > u").select("v", "m")
        else:
            tied = near.filter("v < u").select("v", "m").union(least.select("u", "m"))
        return tied.toDF("a", "b").filter("a != b").distinct()

    state = lambda t: t.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, state(edges)
    while before != now:
        edges = materialize(tie(tie(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())


def similar(candidates: DataFrame, sets: DataFrame, percent: int, tokens: str = "tokens") -> DataFrame:
    """The candidate pairs whose sets are similar by the given tokens."""
    side = lambda c: sets.select(F.col("set").alias(c), F.col(tokens).alias(f"tokens_{c}"), F.size("tokens").alias(f"n_{c}"))
    both = candidates.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("shared"), (F.col("n_a") + F.col("n_b")).alias("total"))
    return both.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def similarity_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """All documents with their class, and the components that similar classes form.

    Two sets are similar when they have at least ``percent`` percent of their union in common.
    Returns ``(members, components)``. ``members`` has a row for each row of ``docs``: ``id``,
    ``text_hash``, ``set`` (its class: documents with equal sets) and ``n``, the number of
    distinct shingles. ``components`` has ``node`` and ``root`` for each class that is similar
    to another; a chain of similar classes has one root. Null and empty texts have an empty
    set and no links; an empty table gives two empty ones.
    """
    text = text_of(text_col)
    words = F.transform(blank_separated_words(ascii_lower(text)), lambda w: F.xxhash64(w))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), words.alias("words"))
    spark = docs.sparkSession
    *held, rare_below = frequent_tokens(texts, size)
    frequent = spark.sparkContext.broadcast(held)
    search = neighbours(percent, rare_below - 1)  # so each pair that shares a rare token meets
    id_type = texts.schema["id"].dataType.simpleString()
    indexed = materialize(texts.mapInArrow(index_sets(size, percent, frequent), (
        f"id {id_type}, text_hash long, set long, n long, common long, core long, keys array<long>, places array<int>")), "indexed-sets")
    members = indexed.select("id", "text_hash", "set", "n")

    classes = indexed.filter("n > 0").select("set", "n", "common", "core", "keys", "places").dropDuplicates(["set"])
    # Told here once per set; beside the explode below it would be told once per key.
    classes = classes.withColumn("mixed", F.exists("places", lambda p: p < 0))
    keys = indexed.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEYS_PER_RANGE)
    postings = classes.select("set", "n", "mixed", F.explode(F.arrays_zip("keys", "places")).alias("k")).select(
        "set", "n", "mixed", F.col("k.keys").alias("key"), F.col("k.places").alias("place"),
        F.lit(-1).alias("part"), F.lit(False).alias("listed"))
    within = materialize(in_ranges(postings, ranges).mapInArrow(search, MET_SCHEMA), "neighbours")
    ends = within.filter("part is not null").select(F.col("a").alias("set"), "n", "mixed", "key", "place", "part", "listed")
    across = materialize(ends.repartition("key").mapInArrow(search, MET_SCHEMA), "neighbours-across")
    met = within.filter("part is null").union(across)
    candidates = met.filter("b is not null").groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.max("needed").alias("needed"), F.max("possible").alias("possible"))
    candidates = materialize(candidates.filter("possible and shared >= needed").select("a", "b"), "candidates")

    # Sets of one size with the same frequent tokens have the same crowded keys: one stands for all.
    crowded = met.filter("b is null").select(F.col("a").alias("set"), "key", "place")
    alike = classes.select("set", "n", "common", "core").join(crowded.select("set").distinct(), "set")
    alike = alike.withColumn("largest_partner", largest_partner(percent)).filter(F.col("largest_partner") * 100 >= F.col("n") * percent)
    alike = materialize(alike.withColumn("one", F.min("set").over(Window.partitionBy("core"))), "alike-sets")

    # One document of each class that may have links is read again for its whole set.
    wanted = candidates.select("a").union(candidates.select("b")).union(alike.select("one")).distinct().toDF("set")
    chosen = (members.join(wanted, "set").groupBy("set").agg(F.min(F.struct("id", "text_hash")).alias("one"))
              .select("set", F.col("one.id").alias("chosen_id"), F.col("one.text_hash").alias("chosen_hash")))
    chosen = materialize(chosen, "chosen")
    if chosen.count() <= MAX_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    same = texts["id"].eqNullSafe(chosen["chosen_id"]) & (texts["text_hash"] == chosen["chosen_hash"])
    sets = texts.join(chosen, same).select("set", "words").mapInArrow(
        token_lists(size, frequent), "set long, tokens array<long>, common_tokens array<long>")
    sets = materialize(sets.dropDuplicates(["set"]), "whole-sets")

    # Equal frequent tokens may be enough for a link.
    linked = alike.filter(F.col("set") != F.col("one")).select(F.col("set").alias("a"), F.col("one").alias("b"), "n", "common")
    enough = linked.filter(F.col("common") * (100 + percent) >= 2 * F.col("n") * percent).select("a", "b")
    components = connected_components(materialize(similar(candidates, sets, percent).union(enough), "links"))
    roots = alike.join(components, alike["set"] == components["node"], "left").withColumn("component", F.coalesce("root", "set"))
    roots = roots.groupBy("one").agg(*(F.first(c).alias(c) for c in ("n", "common", "largest_partner")),
                                     F.min("component").alias("component"), F.max("component").alias("other"))
    # Sets that are alike and yet not linked may all be linked to others: they count as a component of their own.
    roots = roots.withColumn("component", F.when(F.col("component") == F.col("other"), F.col("component"))
                             .otherwise(F.xxhash64("one", "other")))
    placed = crowded.join(roots.drop("other").withColumnRenamed("one", "set"), "set")
    missed = unconnected_pairs(materialize(placed, "crowded-keys"), percent)
    more = materialize(similar(missed, sets, percent, "common_tokens"), "more-links")
    if not more.isEmpty():
        ends = more.select("a").union(more.select("b")).distinct().toDF("b")
        known = components.filter("node != root").toDF("a", "b")
        components = connected_components(known.union(more).union(linked.select("a", "b").join(ends, "b").select("a", "b")))
    return members, components


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``id``, ``text_hash`` and ``n`` of every row with its ``component``, the smallest id that
    links lead to. Rows without words keep their own id, also a null one. ``group`` tells groups
    apart whose rows have no id; it is null for rows without words."""
    with temporary_tables(docs.sparkSession):
        members, components = similarity_join(docs, id_col, text_col, size, percent)
        classes = members.filter("n > 0").groupBy("set").agg(F.min("id").alias("first"))
        linked = components.join(classes, components["node"] == classes["set"]).select("node", "root", "first")
        smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
        linked = linked.join(smallest, "root").select(F.col("node").alias("set"), "root", "smallest")
        classes = materialize(classes.join(linked, "set", "left").select(
            "set", F.coalesce("root", "set").alias("group"), F.coalesce("smallest", "first").alias("component")), "components")
        component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component")
        groups = members.join(classes, "set", "left").select("id", "text_hash", "n", component, "group")
        return materialize(groups, "near-duplicate-groups", keep=True)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: one with the smallest id, or any if
    none has an id. Rows without words are in no group and stay."""
    key, text_hash = fresh_name(docs, "group_id"), fresh_name(docs, "group_text")
    groups = near_duplicate_groups(docs, id_col, text_col, size, percent).filter("n > 0")
    rows = groups.groupBy("group", "id", "text_hash").agg(F.count(F.lit(1)).alias("times"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    first = rows.groupBy("group").agg(F.min(order).alias("first"))
    rows = materialize(rows.join(first, "group").select(
        F.col("id").alias(key), F.col("text_hash").alias(text_hash), "times", order.eqNullSafe(F.col("first")).alias("kept"))
        .filter("not kept or times > 1"), "surplus")

    def among(table: DataFrame, wanted: DataFrame, kind: str) -> DataFrame:
        same = table[id_col].eqNullSafe(wanted[key]) & (F.xxhash64(text_of(table[text_col])) == wanted[text_hash])
        return table.join(wanted, same, kind)

    repeated = rows.filter("kept")
    if repeated.isEmpty():
        return among(docs, rows, "left_anti")
    once = among(docs, repeated, "left_semi").dropDuplicates([id_col, text_col])
    return among(docs, rows, "left_anti").unionByName(once)


def document_similarity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of near-duplicates of every document."""
    groups = near_duplicate_groups(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                         F.col("component").alias("component_id"))

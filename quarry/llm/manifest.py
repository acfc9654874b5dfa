"""Merkle manifest of a dataset: one hash that vouches for every row, and a short proof for each.

Rows are leaves, ordered by id inside their group (such as a source). Runs of ``FAN_OUT`` nodes
become their hash until one node per group is left; the groups' nodes are reduced alike to the
root. Builders work on aligned segments of a tree at once. Each appends its nodes to a log in the
order in which they are complete, children before their parent, so the place of any node follows
from the sizes of the subtrees before it. Proofs read the siblings of a row's path at these places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

FAN_OUT = 16
#: Levels that one builder adds: a segment has up to 256 leaves.
SEGMENT_LEVELS = 2
SEGMENT = FAN_OUT ** SEGMENT_LEVELS
#: Bytes of a digest in the logs.
DIGEST = 32
PROOF = "array<struct<place: int, others: string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in front, as hex text. Nulls count as ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def node_digest(children: list[bytes]) -> bytes:
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def complete_nodes(leaves: int, end: int, level: int) -> int:
    """Nodes of a level that are complete once ``end`` of all ``leaves`` are there."""
    width = FAN_OUT ** level
    return -(-end // width) if end == leaves else end // width


def log_place(level: int, index: int, leaves: int, levels: int) -> int:
    """Place of a node in the log of a segment that has ``levels`` levels above its leaves."""
    end = min((index + 1) * FAN_OUT ** level, leaves)
    below = sum(complete_nodes(leaves, end, k) for k in range(level + 1))
    # Of the levels above only what ended with an earlier leaf is written before this node.
    return below - 1 + sum((end - 1) // FAN_OUT ** k for k in range(level + 1, levels + 1))


def segment_levels(leaves: int, whole_tree: int) -> int:
    """Levels above the leaves of a segment: all of them if it is the whole tree."""
    if whole_tree > SEGMENT:
        return SEGMENT_LEVELS
    return next(k for k in range(SEGMENT_LEVELS + 1) if FAN_OUT ** k >= leaves)


def build_log(leaves: list[bytes], levels: int) -> bytes:
    """The nodes over the given leaves, in the order of their completion. The last one is the top."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def append(digest: bytes, level: int, last: bool) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and (last or len(waiting[level]) == FAN_OUT):
            children, waiting[level] = waiting[level], []
            append(node_digest(children), level + 1, last)

    for k, leaf in enumerate(leaves, 1):
        append(leaf, 0, k == len(leaves))
    return b"".join(log)


def segment_paths(log: bytes, leaves: int, levels: int) -> list[list[tuple[int, str]]]:
    """For each leaf and level: the node's place in its run, and the run's other nodes as hex text."""
    steps: list[list[tuple[int, str]]] = []
    nodes = leaves
    for level in range(levels):
        places = [log_place(level, k, leaves, levels) * DIGEST for k in range(nodes)]
        digests = [log[p:p + DIGEST].hex() for p in places]
        runs = [digests[k - k % FAN_OUT:k - k % FAN_OUT + FAN_OUT] for k in range(nodes)]
        steps.append([(k % FAN_OUT, "".join(run[:k % FAN_OUT] + run[k % FAN_OUT + 1:])) for k, run in enumerate(runs)])
        nodes = -(-nodes // FAN_OUT)
    return [[found[leaf // FAN_OUT ** level] for level, found in enumerate(steps)] for leaf in range(leaves)]


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``index`` inside their ``tree`` and its number of ``nodes``. They are sorted in ranges,
    so a tree may be larger than a task."""
    placed = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("place", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("place", 33)
    # One row for each tree and partition in which it has nodes.
    runs = placed.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("of")
    runs = runs.select("of", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
                       F.sum("n").over(tree).alias("nodes"))
    return placed.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *nodes.columns, (F.col("place") - F.col("first") + F.col("before")).alias("index"), "nodes")


def build_segments(nodes: DataFrame) -> DataFrame:
    """One row per segment: ``tree``, ``segment``, ``log``, and the number of ``nodes`` that the whole tree has on
    the level of the segment's leaves."""

    def build(table: pa.Table) -> pa.Table:
        leaves = table.sort_by("index")["digest"].to_pylist()
        log = build_log(leaves, segment_levels(len(leaves), table["nodes"][0].as_py()))
        return table.slice(0, 1).select(["tree", "segment", "nodes"]).append_column("log", pa.array([log], pa.binary()))

    tree_type = nodes.schema["tree"].dataType.simpleString()
    return (nodes.select("tree", segment_of_index(), "index", "nodes", "digest").groupBy("tree", "segment")
            .applyInArrow(build, f"tree {tree_type}, segment long, nodes long, log binary"))


def segment_of_index() -> Column:
    return F.floor(F.col("index") / SEGMENT).alias("segment")


def top_digest() -> Column:
    return F.expr(f"substring(log, -{DIGEST}, {DIGEST})").alias("digest")


def grow(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Nodes and segments of each round of builders, up to one top per tree. ``nodes`` has ``tree``, ``index``,
    ``nodes`` (of the tree) and ``digest``."""
    rounds = []
    while not rounds or not nodes.isEmpty():
        segments = materialize(build_segments(nodes), "merkle-log")
        rounds.append((nodes, segments))
        nodes = segments.filter(F.col("nodes") > SEGMENT).select(
            "tree", F.col("segment").alias("index"), F.ceil(F.col("nodes") / SEGMENT).alias("nodes"), top_digest())
    return rounds


def tops(rounds: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The last node of each tree."""
    found = [segments.filter(F.col("nodes") <= SEGMENT).select("tree", top_digest()) for _, segments in rounds]
    return reduce(DataFrame.union, found)


def extract_proofs(rounds: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The nodes of the first round with their ``proof``. ``above`` has the proof of each ``tree``'s top."""
    proofs = None
    for nodes, segments in reversed(rounds):
        known = above.withColumnRenamed("tree", "of")
        upper = segments.filter(F.col("nodes") <= SEGMENT).join(known, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if proofs is not None:
            known = proofs.select(F.col("tree").alias("of"), "index", "proof")
            same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("index"))
            upper = upper.unionByName(segments.join(known, same).drop("of", "index"))
        kept = [f for f in nodes.schema.fields if f.name not in ("nodes", "digest")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + f", proof {PROOF}"
        proofs = (nodes.withColumn("segment", segment_of_index()).groupBy("tree", "segment")
                  .cogroup(upper.groupBy("tree", "segment")).applyInArrow(add_proofs([f.name for f in kept]), schema))
    return proofs


def add_proofs(kept: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to the nodes of a segment the steps to its top, read from its log, and those above it."""

    def run(nodes: pa.Table, segment: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        above = [(s["place"], s["others"]) for s in segment["proof"][0].as_py()]
        found = segment_paths(segment["log"][0].as_py(), len(nodes), segment_levels(len(nodes), segment["nodes"][0].as_py()))
        steps = [step for own in found for step in own + above]
        ends = np.arange(len(nodes) + 1) * (len(found[0]) + len(above))
        flat = pa.StructArray.from_arrays([pa.array([s[0] for s in steps], pa.int32()), pa.array([s[1] for s in steps], pa.string())],
                                          ["place", "others"])
        return nodes.select(kept).append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))

    return run


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the manifest's root only for the unchanged row."""
    def parent(digest: Column, step: Column) -> Column:
        before = step["place"] * F.lit(2 * DIGEST)
        return F.sha2(F.concat(F.substring(step["others"], F.lit(1), before), digest,
                               F.substring(step["others"], before + 1, F.octet_length(step["others"]))), 256)
    return F.aggregate(proof, leaf, parent)


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, id_col: str = "doc_id", group_col: str = "source",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's ``id``, ``leaf``, ``proof``, the ``subroot`` of its group and the ``root`` of all, and the columns to ``keep``.

    ``columns`` are what the manifest vouches for. A proof lists for each level the ``place`` of the row's node in its
    run and the ``others`` there, as hex text. Groups follow each other in byte order, null first, rows by id, null first.
    Rows with equal ids go by their leaves, so repeated rows have different proofs but one root. Null and empty
    values give different leaves. An empty table has no root and no rows.
    """
    carried = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    leaves = docs.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"),
                         F.unhex(leaf_digest([F.col(c) for c in columns])).alias("digest"), *carried)
    leaves = materialize(numbered(leaves, ["id", "digest"]).withColumn("leaf", F.col("digest")), "leaves")
    forest = grow(leaves)
    groups = materialize(tops(forest), "subroots")
    whole = grow(numbered(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]))
    root = tops(whole).first()
    end = docs.sparkSession.createDataFrame([(0, [])], f"tree int, proof {PROOF}")
    above = materialize(extract_proofs(whole, end).select(F.col("group").alias("tree"), "proof"), "group-proofs")
    proofs = extract_proofs(forest, above)
    subroots = groups.select(F.col("tree").alias("of"), F.lower(F.hex("digest")).alias("subroot"))
    return proofs.join(subroots, F.col("tree").eqNullSafe(F.col("of"))).select(
        "id", F.lower(F.hex("leaf")).alias("leaf"), "subroot", F.lit(root and root["digest"].hex()).cast("string").alias("root"), "proof",
        *(F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)))

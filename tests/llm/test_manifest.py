"""Merkle manifests against a literal construction of the trees. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, nodes int"
H = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return H("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def plain_tree(leaves):
    """The top and, for each leaf, the siblings on its way there."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            first = k - k % 16
            proof += [d for j, d in enumerate(level[first:first + 16], first) if j != k]
        at, level = [k // 16 for k in at], [H(level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in groups[source]))
        trees[source] = leaves, *plain_tree([leaf for *_, leaf in leaves])
    root, above = plain_tree([trees[s][1] for s in order])
    return [(i if there else None, leaf, trees[s][1], root, "".join(own + up)) for s, up in zip(order, above)
            for (there, i, leaf), own in zip(trees[s][0], trees[s][2])]


@pytest.fixture(scope="module")
def rows():
    sizes = {"a": 4200, None: 300, "b": 1, "é": 16, "c": 17, "": 256, "Z": 257} | {f"s{k}": 2 for k in range(20)}
    found = [(i, s, None if i % 7 == 0 else "xy", i, ("", None, f"Text {i} é")[i % 3], "own", 5) for s, n in sizes.items() for i in range(n)]
    return found + [found[3], found[3], (None, "c", None, None, None, "own", 5), (None, None, None, None, None, "own", 5)]


def test_manifest_matches_literal_trees(spark, rows):
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("leaf", "nodes"))
    assert found.columns == ["id", "leaf", "subroot", "root", "proof", "leaf", "nodes"]
    found = found.toDF("id", "leaf", "subroot", "root", "proof", "own_leaf", "own_nodes").cache()
    assert found.filter("own_leaf = 'own' and own_nodes = 5").count() == len(rows)
    siblings = F.array_join(F.transform("proof", lambda s: s["others"]), "").alias("siblings")
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, found.select("id", "leaf", "subroot", "root", siblings).collect()), key=key) == sorted(
        plain_manifest(rows), key=key)
    folded = found.select("root", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("right"),
                          manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("wrong"))
    assert folded.filter("right != root or wrong = root").count() == 0


def test_one_row_and_none(spark):
    one = [(5, "a", None, 3, "abc", "own", 5)]
    found = manifest.build_manifest(spark.createDataFrame(one, SCHEMA)).first()
    assert found.leaf == found.subroot == found.root == plain_leaf(one[0]) and found.proof == []
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 33, 255, 256])
def test_places_in_the_log(leaves):
    levels = manifest.segment_levels(leaves, 10_000)
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(leaves)]
    log, level = manifest.build_log(digests, levels), digests
    for k in range(levels + 1):
        places = [32 * manifest.log_place(k, i, leaves, levels) for i in range(len(level))]
        assert [log[p:p + 32] for p in places] == level
        level = [manifest.node_digest(level[i:i + 16]) for i in range(0, len(level), 16)]

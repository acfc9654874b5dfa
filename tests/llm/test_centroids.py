"""Clusters of made-up vectors against a plain calculation with Python integers."""

import hashlib
import math
import random

from quarry.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, id int"


def plain_clusters(vectors, k, rounds, seed=2):
    """``(id, cluster, distance)`` of each vector, and the centroids."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{'' if v[0] is None else v[0]}".encode()).hexdigest()))
    centres = [list(v) for _, v in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(near(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, near(v)[1], near(v)[0]) for i, v in vectors], centres


def made_up_vectors(dimensions):
    rng = random.Random(9)
    middle = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middle)]) for i in range(300)]
    return rows + [(300 + i, rows[7][1]) for i in range(50)] + [(None, rows[1][1]), (0, rows[0][1])]


def test_clusters_match_plain_calculation(spark):
    rows = made_up_vectors(5)
    bad = [(900, None), (901, [1.0] * 4), (902, [1.0] * 6), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [math.nan] * 5),
           (905, [math.inf] * 5), (906, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + bad], SCHEMA)
    expected, centres = plain_clusters([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 8, 5)
    for partitions in (1, 7):
        placed, found = centroids.cluster_vectors(vectors.repartition(partitions), clusters=8, dimensions=5)
        assert found.tolist() == centres
        assert sorted(map(str, map(tuple, placed.collect()))) == sorted(map(str, expected))


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, -0.5], "x", 1), (2, [0.0, 0.0], "x", 1)], SCHEMA)
    placed, found = centroids.cluster_vectors(vectors, dimensions=2)
    assert sorted(r.distance for r in placed.collect()) == [0, 0] and len(found) == 2
    placed, found = centroids.cluster_vectors(vectors.limit(0), dimensions=2)
    assert placed.count() == 0 and len(found) == 0


def test_embedding_clusters_report_spread_and_centroids(spark, tmp_path):
    rows = [(i, v) for i, v in made_up_vectors(64) if i is not None][:200]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = spark.read.parquet(str(tmp_path / "embeddings.parquet")).collect()
    expected, centres = plain_clusters([(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in stored], 40, 5)
    spread = {}
    for _, cluster, distance in expected:
        spread[cluster] = spread.get(cluster, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    found = centroids.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((i, c, d, spread[c], sum(spread.values()), digest[c]) for i, c, d in expected)

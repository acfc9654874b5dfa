"""Learned quality score: random-indexing word vectors under a small neural network.

Every word has a fixed sparse random index vector. Its word vector is the sum of the index
vectors of its neighbours over the whole corpus, so words used alike get similar vectors
without any training. A document is the mean of its word vectors; a two-layer network
trained on labelled documents turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus, text_of
from quarry.session import materialize

#: Words are hashed into so many slots, each with a vector of DIMENSIONS numbers.
SLOTS = 1 << 14
DIMENSIONS = 32
#: Neighbours on each side, and non-zero entries of an index vector.
REACH = 2
ENTRIES = 2
#: Labelled documents that the network is trained on at most: the first ones in hash order.
MAX_TRAINING_ROWS = 20_000
SEED = 7
THRESHOLD = 0.3
#: Rows of the table of word vectors that are summed together.
BLOCK = 256


def word_slots(text: Column) -> Column:
    """Runs of letters and digits, and runs of other characters, each as the slot of its hash."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int"))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the non-zero entries of each slot's index vector."""
    random = np.random.default_rng(SEED)
    return random.integers(0, DIMENSIONS, (ENTRIES, SLOTS)), random.choice([-1.0, 1.0], (ENTRIES, SLOTS))


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed neighbours of each slot over a partition, cut into blocks of slots."""
    places, signs = index_vectors()
    total = np.zeros(SLOTS * DIMENSIONS)
    for batch in batches:
        words = batch["words"].flatten().to_numpy().astype(np.int64)
        # Neighbours are only counted inside a document.
        document = np.repeat(np.arange(len(batch)), np.diff(batch["words"].offsets.to_numpy()))
        for step in range(1, REACH + 1):
            same = document[step:] == document[:-step]
            a, b = words[:-step][same], words[step:][same]
            for word, other in ((a, b), (b, a)):
                for place, sign in zip(places, signs):
                    total += np.bincount(word * DIMENSIONS + place[other], sign[other], len(total))
    yield pa.record_batch({"block": pa.array(range(SLOTS // BLOCK), pa.int32()),
                           "sums": pa.array([s.tobytes() for s in total.reshape(-1, BLOCK * DIMENSIONS)])})


def add_blocks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(s.as_py()) for s in table["sums"])
    return pa.table({"block": table["block"][:1], "sums": [total.tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One vector of length one for each slot, from all words of all documents."""
    sums = (texts.select("words").mapInArrow(context_sums, "block int, sums binary")
            .groupBy("block").applyInArrow(add_blocks, "block int, sums binary").orderBy("block").toArrow())
    total = np.zeros((SLOTS, DIMENSIONS))
    for block, data in zip(sums["block"].to_pylist(), sums["sums"].to_pylist()):
        total[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(data).reshape(BLOCK, DIMENSIONS)
    # Roots keep the few most common neighbours from deciding everything.
    total = np.sign(total) * np.sqrt(np.abs(total))
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(vectors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's mean word vector, over all words and over distinct words, and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vectors.value
        for batch in batches:
            pooled = np.zeros((len(batch), 2 * DIMENSIONS + 2), np.float32)
            words, ends = batch["words"].values.to_numpy(), batch["words"].offsets.to_numpy()
            for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                if end > start:
                    slots, times = np.unique(words[start:end], return_counts=True)
                    found = table[slots]
                    pooled[i] = *(times @ found / (end - start)), *found.mean(axis=0), np.log(end - start), \
                        len(slots) / (end - start)
            yield pa.record_batch({"id": batch["id"], "pooled": pa.array(list(pooled), pa.list_(pa.float32()))})

    return run


class Network:
    """Two dense layers, trained by Adam on the log loss, then scaled by a temperature."""

    HIDDEN = 32
    STEPS = 1500
    BATCH = 256

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        random = np.random.default_rng(SEED)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.scale
        held = np.arange(len(x)) % 10 == 0 if len(x) >= 100 else np.ones(len(x), bool)
        train = np.flatnonzero(~held) if len(x) >= 100 else np.arange(len(x))
        self.w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], self.HIDDEN)), np.zeros(self.HIDDEN),
                  random.normal(0, self.HIDDEN ** -0.5, self.HIDDEN), np.zeros(())]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.w]
        for step in range(1, self.STEPS + 1):
            rows = random.choice(train, self.BATCH)
            hidden = np.tanh(x[rows] @ self.w[0] + self.w[1])
            error = (sigmoid(hidden @ self.w[2] + self.w[3]) - y[rows]) / self.BATCH
            back = np.outer(error, self.w[2]) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * self.w[0], back.sum(axis=0), hidden.T @ error, error.sum()]
            for i, (slope, m) in enumerate(zip(slopes, moments)):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.999 * m[1] + 0.001 * slope ** 2
                rate = 0.005 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                self.w[i] = self.w[i] - rate * m[0] / (np.sqrt(m[1]) + 1e-8)
        # The temperature that fits documents best which the weights have not seen.
        raw, truth = self.raw(x[held]), y[held]
        loss = lambda t: np.mean(np.logaddexp(0, raw / t) - truth * raw / t)
        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw((x - self.mean) / self.scale) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> DataFrame:
    """``id`` and ``score``, the probability of label 1, for every row of ``docs``.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1) for some documents; null labels and
    ids are ignored. Only the text decides a score. Null and empty texts are scored as
    documents without words. Without any label every score is 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), word_slots(text_of(text_col)).alias("words"))
    vectors = spark.sparkContext.broadcast(word_vectors(texts))
    id_type = texts.schema["id"].dataType.simpleString()
    pooled = materialize(texts.mapInArrow(pool(vectors), f"id {id_type}, pooled array<float>"), "pooled-documents")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    sample = (pooled.join(known, "id").orderBy(F.xxhash64("id"), "pooled").limit(MAX_TRAINING_ROWS)
              .select("pooled", "label").toArrow())
    network = None
    if len(sample):
        x = np.stack(sample["pooled"].to_numpy()).astype(float)
        network = Network(x, sample["label"].to_numpy())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["pooled"].flatten().to_numpy().reshape(len(batch), -1).astype(float)
            scores = network(rows) if network else np.full(len(batch), 0.5)
            yield pa.record_batch({"id": batch["id"], "score": pa.array(scores, pa.float64())})

    return pooled.mapInArrow(apply, f"id {id_type}, score double")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document. One fifth of the ids, by checksum, is never trained on."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, base_dir, "labels").select("doc_id", "quality").filter(~held_out("doc_id"))
    scored = score(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shuffle.

Each stage takes the session, the documents that the stage before kept, and the folder of
the source tables. Stages return all columns of the documents; the last one adds the place
of each row in the shuffled corpus. Between stages the documents are written and read again,
so a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontaminate import remove_contaminated
from quarry.llm.jaccard_join import keep_one_of_each_group
from quarry.llm.quality_rules import drop_low_quality
from quarry.llm.sharding import write_shards
from quarry.llm.source_mix import mix_sources
from quarry.llm.text import read_corpus
from quarry.session import materialize, scratch_path

#: Near-duplicates in training data: runs of five words, four fifths of them in common.
NEAR_DUPLICATE = {"size": 5, "percent": 80}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near-copies."""
    return keep_one_of_each_group(docs, **NEAR_DUPLICATE)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order, with their shard and slot."""
    return write_shards(docs, scratch_path(spark, "training-shards"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

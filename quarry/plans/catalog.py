"""Data-quality profiles across all twelve source tables of the analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.quality import key_audit, null_profile
from quarry.sources.schemas import SCHEMAS, SOURCE_TABLES
from quarry.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of every source table, as count and share."""
    return _union([null_profile(read_table(spark, base_dir, t), t) for t in SOURCE_TABLES])


def table_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source table's first column audited as a key: nulls, repeats, row copies."""
    return _union([key_audit(read_table(spark, base_dir, t), t) for t in SOURCE_TABLES])


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

TABLE_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing, "
    f"(count(*) - count({c})) / count(*) AS share FROM {t}"
    for t in SOURCE_TABLES for c in SCHEMAS[t].fieldNames())

TABLE_KEY_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{SCHEMAS[t].fieldNames()[0]}' AS key_column, count(*) AS rows, "
    f"count(*) - count({SCHEMAS[t].fieldNames()[0]}) AS null_keys, "
    f"count(DISTINCT {SCHEMAS[t].fieldNames()[0]}) AS distinct_keys, "
    f"count({SCHEMAS[t].fieldNames()[0]}) - count(DISTINCT {SCHEMAS[t].fieldNames()[0]}) AS repeated_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS row_copies FROM {t}"
    for t in SOURCE_TABLES)

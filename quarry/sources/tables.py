"""Reading tables by name from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def read_csv_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.csv`` (a file or folder of header CSV files) with the
    table's declared schema. A value that doesn't parse raises when it is read."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("escape", '"').option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(f"{base_dir.rstrip('/')}/{name}.csv"))


def load_named_tables(spark: SparkSession, base_dir: str, names: list[str], fmt: str = "parquet"):
    """Load each named table (Parquet or header CSV), tolerating only tables that do not exist.

    Returns ``(tables, missing, report)``: the loaded DataFrames by name, the names
    that were not found, and a lazy report with one row per requested name
    (position, table_name, loaded, rows). Any other read error propagates.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    parts = []
    for position, name in enumerate(names, start=1):
        try:
            df = read_csv_table(spark, base_dir, name) if fmt == "csv" else read_table(spark, base_dir, name)
        except AnalysisException as error:
            if not _is_missing_path(error):
                raise
            missing.append(name)
            parts.append(spark.range(1).select(
                F.lit(position).alias("position"), F.lit(name).alias("table_name"),
                F.lit(False).alias("loaded"), F.lit(None).cast("bigint").alias("rows")))
            continue
        tables[name] = df
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(position).alias("position"), F.lit(name).alias("table_name"),
            F.lit(True).alias("loaded"), F.col("rows")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return tables, missing, report

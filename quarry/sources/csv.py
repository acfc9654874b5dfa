"""Header CSV files: ingest with a declared schema, or with types found from the data.

Every field is read as text first, so a bad value never silently turns into a null:
missing-value tokens become null, every other field is cast to its declared type, and
a row with any field that does not parse, and a line with too few or too many fields,
goes to the quarantine table with the names of the failing columns. The valid rows are
written as a typed Parquet table.

Exports without a known schema are read as text once to find the narrowest type that every
value of a column fits, then written as typed tables. Quoted fields may hold line breaks, so
a file is read by one task; large exports should come as a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegralType, LongType, NumericType, StringType, StructField, StructType, TimestampNTZType,
)

from quarry.operators.columns import normalize_columns
from quarry.operators.quality import distinct_values
from quarry.sources.versioned import read_output, write_table

DEFAULT_NULL_TOKENS = ("", "NA", "NaN")
# A line whose number of fields differs from the declared columns, kept as it was read.
MALFORMED = "_malformed_line"
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
#: Types that a column can turn out to have, narrowest first, with the form of their values.
FOUND_TYPES: list[tuple[DataType, str]] = [
    (LongType(), r"\A[+-]?[0-9]+\z"),
    (DoubleType(), r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
    (DateType(), r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    (TimestampNTZType(), r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"),
]
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """All declared columns as strings, in file order, with header, comma separator and
    double-quote quoting; Cyrillic and other UTF-8 text is kept as is. ``_malformed_line``
    holds a line with too few or too many fields, else null."""
    text_schema = StructType([StructField(name, StringType(), True) for name in [*schema.fieldNames(), MALFORMED]])
    return (spark.read.schema(text_schema).option("header", True).option("sep", ",").option("quote", '"')
            .option("escape", '"').option("encoding", "UTF-8").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", False)
            .option("multiLine", True).option("nullValue", None).option("emptyValue", "").csv(paths if isinstance(paths, str) else list(paths)))


def _typed(raw: Column, data_type, tokens: Sequence[str]) -> tuple[Column, Column]:
    """(typed value, parse failed) for one text field."""
    missing = raw.isNull() | raw.isin(*tokens)
    text = F.when(~missing, raw)
    if isinstance(data_type, StringType):
        return text, F.lit(False)
    if isinstance(data_type, NumericType):
        # A cast alone would also take texts such as 1d.
        text_form = WHOLE_NUMBER if isinstance(data_type, IntegralType) else NUMBER
        value = F.when(text.rlike(text_form), text).try_cast(data_type)
    else:
        value = text.try_cast(data_type)
    return value, text.isNotNull() & value.isNull()


def parse_typed(raw: DataFrame, schema: StructType, null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Typed columns plus ``_failed``: the names of columns whose text did not parse, or
    ``_malformed_line``; ``_raw`` is the row's text."""
    typed, failed = [], [F.when(F.col(MALFORMED).isNotNull(), F.lit(MALFORMED))]
    for f in schema.fields:
        value, bad = _typed(F.col(f.name), f.dataType, null_tokens)
        typed.append(value.alias(f.name))
        failed.append(F.when(bad, F.lit(f.name)))
    return raw.select(*typed, F.array_compact(F.array(*failed)).alias("_failed"),
                      F.coalesce(MALFORMED, F.to_json(F.struct(*schema.fieldNames()))).alias("_raw"))


def ingest_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType, out_dir: str,
               null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Job: read CSV files with a declared schema, write valid rows to ``out_dir/table``
    and failing rows (raw text and failed columns) to ``out_dir/quarantine`` as versioned
    tables; return the typed table. A rerun replaces what readers of both see."""
    parsed = parse_typed(read_csv_text(spark, paths, schema), schema, null_tokens)
    valid = parsed.where(F.size("_failed") == 0).select(*schema.fieldNames())
    bad = parsed.where(F.size("_failed") > 0).select(
        F.array_join("_failed", ",").alias("failed_columns"), F.col("_raw").alias("raw_row"))
    write_table(valid, f"{out_dir}/table")
    write_table(bad, f"{out_dir}/quarantine")
    return read_output(spark, f"{out_dir}/table", schema=schema)


def read_csv_export(spark: SparkSession, paths: str | Sequence[str], null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """All columns of header CSV files as text, missing-value tokens as nulls, with column names in
    snake case. Other text is kept as it is, blanks and line breaks included."""
    raw = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"').option("escape", '"')
           .option("encoding", "UTF-8").option("multiLine", True).csv(paths if isinstance(paths, str) else list(paths)))
    named = normalize_columns(raw)
    return named.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in named.columns])


def find_types(raw: DataFrame) -> StructType:
    """The narrowest type of each text column that all its non-null values fit: whole number, number, date,
    time, else text, which is also the type of a column without values. One aggregate over the table."""
    fits = [F.every(F.when(F.col(c).isNotNull(), F.coalesce(F.col(c).rlike(form) & F.col(c).try_cast(kind).isNotNull(), F.lit(False))))
            for c in raw.columns for kind, form in FOUND_TYPES]
    found = raw.agg(*[fit.alias(f"f{i}") for i, fit in enumerate(fits)]).first()
    types = len(FOUND_TYPES)
    return StructType([StructField(c, next((kind for j, (kind, _) in enumerate(FOUND_TYPES) if found[i * types + j]), StringType()))
                       for i, c in enumerate(raw.columns)])


def load_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Job: write each CSV export (name -> path) as a typed table ``out_dir/<name>.parquet`` and report its columns.

    One row per table and column: table_name, column_name, data_type, rows, missing, distinct_values (non-null
    ones) and longest, the most characters of a text value."""
    reports = []
    for name, path in exports.items():
        raw = read_csv_export(spark, path)
        schema = find_types(raw)
        raw.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{out_dir}/{name}.parquet")
        table = spark.read.parquet(f"{out_dir}/{name}.parquet")
        # Minus zero equals zero.
        values = distinct_values(table.select(*[(F.col(f.name) + 0.0).alias(f.name) if f.dataType == DoubleType() else f.name
                                                for f in schema]), schema.fieldNames())
        counts = values.groupBy("column_name").agg(
            F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("missing"),
            F.count("value").alias("distinct_values"), F.max(F.char_length("value")).cast("bigint").alias("longest"))
        columns = spark.createDataFrame([(name, f.name, f.dataType.simpleString()) for f in schema],
                                        "table_name string, column_name string, data_type string")
        whole = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("rows", "missing", "distinct_values")}
        reports.append(columns.join(counts, "column_name", "left").select(
            "table_name", "column_name", F.upper("data_type").alias("data_type"), *[v.alias(c) for c, v in whole.items()],
            F.when(F.col("data_type") == "string", F.col("longest")).alias("longest")))
    return reduce(DataFrame.unionByName, reports)

"""The six analyses, each a set of queries over its source tables.

Every query has two forms: a transform over DataFrames (for composing and testing),
and a function of ``(spark, base_dir)`` that reads the declared tables from a folder
of Parquet datasets and returns the result DataFrame.
"""

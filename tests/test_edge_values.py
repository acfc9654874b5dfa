"""Results at bin edges, without variance, with missing sort values and after an empty rerun."""

from quarry.operators.aggregate import head_tail
from quarry.operators.inference import levene_and_t_test
from quarry.operators.phik import _bin_expr
from quarry.sources.versioned import read_output, write_table
from pyspark.sql import functions as F


def test_constant_sample_has_no_statistics(spark):
    rows = [("A", 2.0)] * 4 + [("B", float(v)) for v in range(5)]
    found = levene_and_t_test(spark.createDataFrame(rows, "arm string, v double"), "arm", "v").first()
    assert (found.n_a, found.n_b) == (4, 5)
    assert [found[c] for c in ("levene_f", "levene_p", "equal_var", "t_stat", "df", "t_p")] == [None] * 6


def test_values_on_bin_edges_belong_to_the_upper_bin(spark):
    edges = [1 + k * ((5.0 - 1.0) / 10) for k in range(10)]
    df = spark.createDataFrame([(v,) for v in edges], "x double").withColumns({"_x_lo": F.lit(1.0), "_x_hi": F.lit(5.0)})
    assert [r[0] for r in df.select(_bin_expr("x", 10)).collect()] == list(range(10))


def test_last_rows_include_missing_values(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (2,)], "x int")
    assert [r.x for r in head_tail(df, 2, ["x"], last=True).collect()] == [None, 3]
    assert [r.x for r in head_tail(df, 2, [("x", "desc")], last=True).collect()] == [None, 1]
    assert [r.x for r in head_tail(df, 2, ["x"]).collect()] == [1, 2]


def test_empty_rerun_replaces_the_table(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_table(df, str(tmp_path / "t"))
    write_table(df.limit(0), str(tmp_path / "t"))
    assert read_output(spark, str(tmp_path / "t"), df).count() == 0

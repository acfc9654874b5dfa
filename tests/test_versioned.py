"""Append-only versioned tables: latest committed version wins, uncommitted data is invisible."""

from pyspark.sql import functions as F

from quarry.sources.versioned import VERSION, new_version, read_latest, read_versions, write_version


def test_latest_version_and_uncommitted_data(spark, tmp_path):
    root = str(tmp_path / "t")
    df1 = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, n int")
    assert read_latest(spark, root, df1.schema) is None
    v1, v2 = new_version(), new_version()
    assert v1 < v2
    write_version(df1, root, v1, ["day"])
    write_version(spark.createDataFrame([("d1", 10)], "day string, n int"), root, v2, ["day"])
    whole = {(r.day, r.n) for r in read_latest(spark, root, df1.schema).collect()}
    assert whole == {("d1", 10)}
    per_day = {(r.day, r.n) for r in read_latest(spark, root, df1.schema, per=["day"]).collect()}
    assert per_day == {("d1", 10), ("d2", 2)}
    # data written without a commit record (a write that stopped) is never read
    (spark.createDataFrame([("d3", 99)], "day string, n int").withColumn(VERSION, F.lit(new_version()))
     .write.mode("append").partitionBy("day", VERSION).parquet(f"{root}/data"))
    assert {r.day for r in read_latest(spark, root, df1.schema, per=["day"]).collect()} == {"d1", "d2"}
    assert read_versions(spark, root, df1.schema).count() == 3

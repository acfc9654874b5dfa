import os

from quarry.session import materialize, temporary_tables


def folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_temporary_tables_go_with_their_block_and_kept_ones_stay(spark):
    before = materialize(spark.range(3), "before")
    with temporary_tables(spark):
        inside = folder(materialize(spark.range(4), "inside"))
        kept = materialize(spark.range(5), "kept", keep=True)
        assert os.path.isdir(inside)
    after = materialize(spark.range(6), "after")
    assert not os.path.exists(inside)
    assert [t.count() for t in (before, kept, after)] == [3, 5, 6]

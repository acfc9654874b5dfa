"""Results per segment, value overlap, feature correlations, owners and exports on small built tables."""

import datetime as dt
import random

import pytest

from quarry.operators.inference import levene_and_t_test, proportion_z_test
from quarry.operators.joins import shared_values
from quarry.operators.phik import phik_against, phik_matrix
from quarry.operators.sampling import sample_rows
from quarry.plans import ab_test, startups
from quarry.sources.csv import find_types, load_exports, read_csv_export


def test_each_segment_equals_a_run_on_its_rows(spark, data_root):
    sessions = spark.read.parquet(f"{data_root}/odd/app_sessions.parquet")
    # One segment without an arm, one without history.
    sessions = sessions.where("not coalesce(device = 'PC' and test_group = 'B', false) and not (region = 'EU' and test_group is null)").cache()
    report = {(r.covariate, r.value): r for r in ab_test.segment_report(sessions).collect()}
    assert len(report) == 7
    for (covariate, value), r in report.items():
        rows = sessions.where(sessions[covariate] == value)
        test = ab_test.test_rows(rows)
        z = proportion_z_test(test, "test_group", ab_test.is_good()).first()
        t = ab_test.daily_sessions_test(test).first()
        days = ab_test.plan(ab_test.history(rows)).first().days_two_arms
        assert (r.sessions_a, r.sessions_b, r.days_two_arms, r.equal_var) == (z.n_a, z.n_b, days, t.equal_var)
        for got, expected in ((r.z, z.z), (r.p_value, z.p_value), (r.t_stat, t.t_stat), (r.t_p, t.t_p)):
            assert got == (expected if expected is None else pytest.approx(expected, rel=1e-9))
    assert report["device", "PC"].rate_b is None and report["device", "PC"].z is None
    assert report["region", "EU"].days_two_arms is None


def test_group_columns_may_be_called_value(spark):
    rows = [(g, s, float(i % 7 + (s == "B"))) for g in "xy" for s in "AB" for i in range(20)] + [(None, "A", 1.0)]
    found = levene_and_t_test(spark.createDataFrame(rows, "value string, s string, x double"), "s", "x", by="value").collect()
    assert {r.value: (r.n_a, r.n_b) for r in found} == {"x": (20, 20), "y": (20, 20)}


def test_shared_values_equal_set_intersections(spark):
    rng = random.Random(3)
    tables = {"a": [(rng.choice([None, *range(9)]), rng.choice("pqr"), 1.0) for _ in range(30)],
              "b": [(i, rng.choice([None, "p", "s"])) for i in range(5, 12)], "c": [(None, None)]}
    names = {"a": ["id", "t", "x"], "b": ["id", "u"], "c": ["k", "t"]}
    types = {"a": "id long, t string, x double", "b": "id long, u string", "c": "k long, t string"}
    found = shared_values({t: spark.createDataFrame(rows, types[t]) for t, rows in tables.items()}).collect()
    columns = {(t, n): [r[i] for r in rows if r[i] is not None] for t, rows in tables.items() for i, n in enumerate(names[t])}
    kinds = {("a", "id"): 1, ("b", "id"): 1, ("c", "k"): 1, ("a", "t"): 2, ("b", "u"): 2, ("c", "t"): 2}
    expected = {(*x, *y, len(set(columns[x])), len(set(columns[x]) & set(columns[y])),
                 len(set(columns[x]) & set(columns[y])) / len(set(columns[x])) if columns[x] else None,
                 len(columns[y]) == len(set(columns[y]))) for x in kinds for y in kinds if x[0] != y[0] and kinds[x] == kinds[y]}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_phik_matrix_is_symmetric_and_agrees_with_one_row(spark):
    rng = random.Random(2)
    rows = [(x := rng.gauss(0, 1), x + rng.gauss(0, 1), rng.choice("ab"), None if rng.random() < 0.1 else "cd"[x > 0]) for _ in range(3000)]
    df = spark.createDataFrame(rows, "x double, y double, c string, d string")
    found = {(r.column_a, r.column_b): r for r in phik_matrix(df, ["x", "y", "c", "d"], ["x", "y"]).collect()}
    assert len(found) == 16
    for (a, b), r in found.items():
        assert (r.pairs, r.chi2, r.phik) == (found[b, a].pairs, found[b, a].chi2, found[b, a].phik)
    assert all(found[c, c].phik == 1 for c in "xycd")
    assert found["x", "y"].phik == pytest.approx(0.7, abs=0.05) and found["x", "c"].phik < 0.1 and found["x", "d"].phik > 0.8
    for r in phik_against(df, "x", ["y", "c", "d"], ["x", "y"]).collect():
        assert (r.pairs, r.phik) == (found["x", r.other_column].pairs, pytest.approx(found["x", r.other_column].phik, abs=1e-9))


def test_owners_of_long_chains_and_circles(spark):
    day = dt.date(2020, 1, 1)
    buys = [(i, i + 1, i, day) for i in range(1, 40)]  # 1 is owned by 2, and so on up to 40
    buys += [(50, 101, 100, day), (51, 100, 101, day), (52, 100, 102, day), (53, 7, 7, day)]  # a circle, and one that feeds it
    buys += [(60, 99, 1, None), (61, 98, 1, dt.date(2019, 1, 1))]  # earlier purchases of 1
    found = startups.ultimate_owners(spark.createDataFrame(
        buys, "id long, acquiring_company_id long, acquired_company_id long, acquired_at date")).collect()
    assert {r.company_id: tuple(r)[2:] for r in found} == {
        **{i: (40, 40 - i, 39) for i in range(1, 40)}, 100: (None, None, None), 101: (None, None, None), 102: (None, None, None)}


def test_samples_don_t_depend_on_partitions_and_hold_copies(spark):
    df = spark.range(300).selectExpr("id % 3 as a", "if(id % 5 = 0, null, 'x') as b")
    one, other = (sorted(map(str, sample_rows(df.repartition(n), 40, 5).collect())) for n in (1, 7))
    assert one == other and len(one) == 40
    assert sample_rows(df.limit(0), 5, 1).count() == 0 and sample_rows(df, 1000, 1).count() == 300


def test_exports_of_unknown_types(spark, tmp_path):
    # Made-up values, among them a quoted line break, blanks to keep, and numbers beyond 64 bits.
    text = ('Id,Unit  Price,day,seen at,note,empty,big\n'
            '1,2.50,2024-01-31,2024-01-31 10:00:00,"two\nlines, ""quoted""",,1\n'
            '-2,1e3,NA,2024-02-01 00:00:00.5, blank ,NaN,99999999999999999999\n'
            '007,3,2024-02-29,,x,"",2\n')
    (tmp_path / "in.csv").write_text(text, encoding="utf-8")
    raw = read_csv_export(spark, str(tmp_path / "in.csv"))
    assert {f.name: f.dataType.simpleString() for f in find_types(raw)} == {
        "id": "bigint", "unit_price": "double", "day": "date", "seen_at": "timestamp_ntz", "note": "string", "empty": "string",
        "big": "double"}
    report = {r.column_name: tuple(r)[2:] for r in load_exports(spark, {"t": str(tmp_path / "in.csv")}, str(tmp_path / "out")).collect()}
    assert report["note"] == ("STRING", 3, 0, 3, 19) and report["empty"] == ("STRING", 3, 3, 0, None)
    assert report["day"] == ("DATE", 3, 1, 2, None) and report["id"] == ("BIGINT", 3, 0, 3, None)
    notes = {r.id: r.note for r in spark.read.parquet(str(tmp_path / "out/t.parquet")).collect()}
    assert notes == {1: 'two\nlines, "quoted"', -2: " blank ", 7: "x"}

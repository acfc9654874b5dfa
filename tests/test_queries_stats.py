"""Queries without an exact SQL form, checked on the real tables against what they promise."""

import math
from collections import Counter

import pytest

from oracle import sql_rows
from quarry.plans import ab_test, games, readers, tickets


def test_daily_buyers_within_five_percent(spark, sf001):
    _, exact = sql_rows(sf001, tickets.DAILY_BUYERS_EXACT_SQL)
    exact = {d: (o, b) for d, o, b in exact}
    got = tickets.daily_buyers_approx(spark, sf001).collect()
    assert {r.created_dt_msk for r in got} == set(exact)
    for r in got:
        orders, buyers = exact[r.created_dt_msk]
        assert r.orders == orders and r.buyers_approx <= r.orders
        assert abs(r.buyers_approx - buyers) <= 0.05 * buyers


def test_approximate_revenue_quantiles_are_data_values_within_rank_tolerance(spark, sf001):
    _, rows = sql_rows(sf001, "SELECT currency_code, revenue FROM ticket_orders WHERE revenue IS NOT NULL")
    by_cur = {}
    for c, v in rows:
        by_cur.setdefault(c, []).append(v)
    got = tickets.revenue_quantiles_approx(spark, sf001).collect()
    for cur in by_cur:
        vals = sorted(by_cur[cur])
        n = len(vals)
        mine = sorted((r.p, r.value) for r in got if r.currency_code == cur)
        assert [p for p, _ in mine] == [0.01, 0.25, 0.5, 0.75, 0.99]
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        for p, v in mine:
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


def test_sampled_games_are_stored_rows(spark, sf001):
    table = Counter(tuple(r) for r in spark.read.parquet(f"{sf001}/games.parquet").collect())
    one = games.games_sample_rows(spark, sf001).collect()
    assert len(one) == 5 and all(Counter(tuple(r) for r in one)[k] <= table[k] for k in map(tuple, one))
    again = games.games_sample_rows(spark, sf001).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, again), key=repr)
    other = games.games_sample_rows(spark, sf001, seed=7).collect()
    assert sorted(map(tuple, other), key=repr) != sorted(map(tuple, one), key=repr)


def test_experiment_plan(spark, sf001):
    r = ab_test.experiment_plan(spark, sf001).collect()[0]
    _, avg = sql_rows(sf001, ab_test.EXPERIMENT_PLAN_AVG_USERS_SQL)
    assert r.sample_per_arm == 17441 and r.avg_daily_users == pytest.approx(avg[0][0])
    assert r.days_one_arm == math.ceil(17441 / r.avg_daily_users)
    assert r.days_two_arms == math.ceil(2 * 17441 / r.avg_daily_users)


def test_z_test_against_sql_and_erfc(spark, sf001):
    r = ab_test.good_session_z_test(spark, sf001).collect()[0]
    _, (expected,) = sql_rows(sf001, ab_test.GOOD_SESSION_Z_STAT_SQL)
    assert (r.n_a, r.n_b, r.successes_a, r.successes_b) == tuple(expected[:4])
    assert r.z == pytest.approx(expected[4])
    assert r.p_value == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)))


def test_reader_rank_test_against_sql_ranks(spark, sf001):
    r = readers.reader_hours_rank_test(spark, sf001).collect()[0]
    _, ((n1, n2, u),) = sql_rows(sf001, readers.READER_HOURS_U_SQL)
    assert (r.n1, r.n2) == (n1, n2) and r.u == pytest.approx(float(u))
    assert r.p_value == pytest.approx(0.5 * math.erfc(r.z / math.sqrt(2)))
    assert r.reject == (r.p_value < 0.05)


def test_daily_sessions_t_test_against_daily_counts(spark, sf001):
    import numpy as np

    _, rows = sql_rows(sf001, ab_test.DAILY_SESSIONS_BY_ARM_SQL)
    a = np.array([s for _, g, s, _ in rows if g == "A"], float)
    b = np.array([s for _, g, s, _ in rows if g == "B"], float)
    r = ab_test.daily_sessions_t_test(spark, sf001).collect()[0]
    assert (r.n_a, r.n_b) == (len(a), len(b))
    if r.equal_var:
        sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
        t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    else:
        t = (a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert r.t_stat == pytest.approx(t) and 0 <= r.t_p <= 1 and 0 <= r.levene_p <= 1

"""App A/B test: history baseline, sizing, arm balance and overlap, traffic comparison
and significance of the good-session rate (a session viewing at least four pages).

History rows have a null ``test_group``; test rows carry 'A' or 'B'.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.flags import threshold_flag
from quarry.operators._util import as_list, attach_one_row, safe_div
from quarry.operators.aggregate import head_tail, sort_rows, value_counts
from quarry.operators.inference import levene_and_t_test, proportion_z_test, sample_size_per_arm
from quarry.operators.windows import ordinal_within_key, time_bucket
from quarry.session import materialize, scratch_path
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import read_table
from quarry.sources.versioned import read_output, write_table

SESSION_COLUMNS = SCHEMAS["app_sessions"].fieldNames()
GOOD_PAGES = 4


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_sessions")


def history(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("test_group").isNull())


def test_rows(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("test_group").isNotNull())


def first_test_day(sessions: DataFrame) -> DataFrame:
    """Test rows on the earliest test date."""
    test = test_rows(sessions)
    first = test.agg(F.min("session_date").alias("_first"))
    return attach_one_row(test, first).where(F.col("session_date") == F.col("_first")).drop("_first")


def is_good(page_counter: str = "page_counter"):
    return F.col(page_counter) >= GOOD_PAGES


# ---------------------------------------------------------------- transforms

def daily_users(hist: DataFrame) -> DataFrame:
    per_day = hist.groupBy("session_date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("registration_flag") == 1, F.col("user_id"))).alias("registered_users"))
    return per_day.select("session_date", "users", "registered_users",
                          F.when(F.col("registered_users") > 0,
                                 safe_div(F.col("registered_users"), F.col("users"))).alias("registered_share"))


def daily_good_rate(hist: DataFrame) -> DataFrame:
    per_day = hist.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(is_good()).alias("good_sessions"))
    return per_day.withColumn("good_rate", safe_div(F.col("good_sessions"), F.col("sessions")))


def plan(hist: DataFrame, effect: float = 0.03, alpha: float = 0.05, power: float = 0.8, by=None) -> DataFrame:
    """Per-arm sample for a standardized ``effect`` and the days needed at the mean
    historical daily traffic (distinct users per day) of each ``by`` group."""
    by = as_list(by)
    n = math.floor(sample_size_per_arm(effect, alpha, power))
    daily = hist.groupBy(*by, "session_date").agg(F.count_distinct("user_id").alias("_users"))
    avg = daily.groupBy(*by).agg(F.avg("_users").alias("avg_daily_users"))
    return avg.select(
        *by,
        F.lit(effect).alias("effect"), F.lit(alpha).alias("alpha"), F.lit(power).alias("power"),
        F.lit(n).cast("bigint").alias("sample_per_arm"), "avg_daily_users",
        F.ceil(F.try_divide(F.lit(float(n)), F.col("avg_daily_users"))).cast("int").alias("days_one_arm"),
        F.ceil(F.try_divide(F.lit(2.0 * n), F.col("avg_daily_users"))).cast("int").alias("days_two_arms"))


def arm_balance(first_day: DataFrame) -> DataFrame:
    counts = first_day.agg(
        F.min("session_date").alias("first_day"),
        F.count_distinct(F.when(F.col("test_group") == "A", F.col("user_id"))).alias("users_a"),
        F.count_distinct(F.when(F.col("test_group") == "B", F.col("user_id"))).alias("users_b"))
    return counts.withColumn(
        "diff_pct", F.when(F.col("users_a") > 0,
                           100.0 * F.abs(F.col("users_a") - F.col("users_b")) / F.col("users_a")))


def overlap_users(test: DataFrame) -> DataFrame:
    per_user = test.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("test_group") == "A", F.col("session_id"))).alias("sessions_a"),
        F.count_distinct(F.when(F.col("test_group") == "B", F.col("session_id"))).alias("sessions_b"),
        F.count_if(F.col("test_group") == "A").alias("_rows_a"),
        F.count_if(F.col("test_group") == "B").alias("_rows_b"))
    return per_user.where((F.col("_rows_a") > 0) & (F.col("_rows_b") > 0)).select(
        "user_id", "sessions_a", "sessions_b")


def covariate_balance(first_day: DataFrame, covariates=("device", "region")) -> DataFrame:
    long = first_day.select("test_group", F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("string").alias("value")) for c in covariates
    ])).alias("_c")).select("test_group", "_c.*").where(F.col("value").isNotNull())
    counts = long.groupBy("test_group", "covariate", "value").agg(F.count(F.lit(1)).alias("sessions"))
    totals = long.groupBy("test_group", "covariate").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, on=["test_group", "covariate"]).select(
        "test_group", "covariate", "value", "sessions", safe_div(F.col("sessions"), F.col("_total")).alias("share"))


def daily_sessions_test(test: DataFrame) -> DataFrame:
    daily = test.groupBy("session_date", "test_group").agg(F.count_distinct("session_id").alias("x"))
    return levene_and_t_test(daily, "test_group", "x", "A", "B")


def good_rate_lift(test: DataFrame) -> DataFrame:
    rates = test.agg(
        F.avg(F.when(F.col("test_group") == "A", threshold_flag("page_counter", GOOD_PAGES))).alias("rate_a"),
        F.avg(F.when(F.col("test_group") == "B", threshold_flag("page_counter", GOOD_PAGES))).alias("rate_b"))
    lift = F.col("rate_b") - F.col("rate_a")
    return rates.select("rate_a", "rate_b", lift.alias("lift"),
                        F.when(lift > 0, "B").when(lift < 0, "A").when(lift == 0, "tie").alias("leader"))


def by_segment(sessions: DataFrame, covariates=("device", "region")) -> DataFrame:
    """Each session once per covariate, with that ``covariate`` and its non-null ``value``."""
    segments = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("string").alias("value"))
                                   for c in covariates]))
    return sessions.select("test_group", "session_date", "session_id", "user_id", "page_counter", segments.alias("_s")).select(
        "*", "_s.*").drop("_s").where(F.col("value").isNotNull())


def segment_report(sessions: DataFrame) -> DataFrame:
    """The test's read-out within each device and region. All segments are tested in one grouped plan."""
    segment = ["covariate", "value"]
    rows = by_segment(sessions)
    test = test_rows(rows)
    rates = proportion_z_test(test, "test_group", is_good(), "A", "B", by=segment)
    daily = test.groupBy(*segment, "session_date", "test_group").agg(F.count_distinct("session_id").alias("x"))
    traffic = levene_and_t_test(daily, "test_group", "x", "A", "B", by=segment).select(*segment, "equal_var", "t_stat", "t_p")
    length = plan(history(rows), by=segment).select(*segment, "days_two_arms")
    rate_a, rate_b = (safe_div(F.col(f"successes_{arm}"), F.col(f"n_{arm}")) for arm in "ab")
    return rates.join(traffic, segment, "left").join(length, segment, "left").select(
        *segment, F.col("n_a").alias("sessions_a"), F.col("n_b").alias("sessions_b"), rate_a.alias("rate_a"),
        rate_b.alias("rate_b"), (rate_b - rate_a).alias("lift"), "z", "p_value", "equal_var", "t_stat", "t_p", "days_two_arms")


def heaviest_user(hist: DataFrame) -> DataFrame:
    """Every history row of the user with most distinct sessions (ties: smallest id)."""
    per_user = hist.groupBy("user_id").agg(F.count_distinct("session_id").alias("_s"))
    top = per_user.orderBy(F.col("_s").desc(), F.col("user_id").asc()).limit(1).select("user_id")
    return hist.join(F.broadcast(top), on="user_id", how="left_semi")


def session_numbers(sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each distinct session's ordinal for its user, counted per user and hour plus the
    sessions of the user's earlier hours, so a heavy user is split over many tasks."""
    distinct = materialize(sessions.distinct(), "distinct-sessions")  # read twice below
    numbered = ordinal_within_key(distinct, "user_id", ["session_start_ts", "session_id"],
                                  time_bucket("session_start_ts", bucket_seconds), out="computed_number")
    return numbered.select("session_id", "user_id", "session_number", "computed_number",
                           (F.col("session_number") == F.col("computed_number")).alias("matches"))


# ------------------------------------------------------------------- queries

def history_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct users, registered users and registered share in the history."""
    return daily_users(history(_sessions(spark, base_dir)))


def history_page_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """History sessions per number of pages viewed, and their share."""
    return value_counts(history(_sessions(spark, base_dir)), "page_counter", name="sessions")


def history_good_session_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of history sessions that viewed at least four pages."""
    return daily_good_rate(history(_sessions(spark, base_dir)))


def heaviest_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All history sessions of the user with the most distinct sessions."""
    return heaviest_user(history(_sessions(spark, base_dir)))


def experiment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample per arm for a 0.03 standardized effect and the test duration in days."""
    return plan(history(_sessions(spark, base_dir)))


def first_day_arm_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per arm on the first test day and their percent difference."""
    return arm_balance(first_test_day(_sessions(spark, base_dir)))


def arm_overlap_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with sessions in both arms and their distinct sessions in each."""
    return overlap_users(test_rows(_sessions(spark, base_dir)))


def arm_covariate_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device and region mix per arm on the first test day, as shares of sessions."""
    return covariate_balance(first_test_day(_sessions(spark, base_dir)))


def daily_sessions_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levene test, then Student or Welch t-test, on daily distinct sessions per arm."""
    return daily_sessions_test(test_rows(_sessions(spark, base_dir)))


def good_session_z_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of the good-session rate, arm A against B."""
    return proportion_z_test(test_rows(_sessions(spark, base_dir)), "test_group", is_good(), "A", "B")


def ab_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good-session rates, their significance, traffic and test length within each device and region."""
    return segment_report(_sessions(spark, base_dir))


def good_session_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good-session rate per arm, B minus A, and the leading arm."""
    return good_rate_lift(test_rows(_sessions(spark, base_dir)))


def session_number_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed session ordinal per user against the delivered session_number."""
    return session_numbers(_sessions(spark, base_dir))


# ------------------------------------- the same results in DuckDB SQL (used by the tests)

HISTORY_DAILY_USERS_SQL = """
SELECT session_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) AS registered_users,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) = 0 THEN NULL
            ELSE count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) / count(DISTINCT user_id) END
         AS registered_share
FROM app_sessions WHERE test_group IS NULL GROUP BY session_date
"""

HISTORY_PAGE_DEPTH_SQL = """
SELECT page_counter, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM app_sessions WHERE test_group IS NULL AND page_counter IS NOT NULL GROUP BY page_counter
"""

HISTORY_GOOD_SESSION_RATE_SQL = """
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS good_rate
FROM app_sessions WHERE test_group IS NULL GROUP BY session_date
"""

HEAVIEST_USER_SESSIONS_SQL = """
WITH h AS (SELECT * FROM app_sessions WHERE test_group IS NULL),
top AS (SELECT user_id FROM h GROUP BY user_id ORDER BY count(DISTINCT session_id) DESC, user_id ASC LIMIT 1)
SELECT h.* FROM h WHERE h.user_id IN (SELECT user_id FROM top)
"""

FIRST_DAY_ARM_BALANCE_SQL = """
WITH t AS (SELECT * FROM app_sessions WHERE test_group IS NOT NULL),
f AS (SELECT * FROM t WHERE session_date = (SELECT min(session_date) FROM t)),
c AS (SELECT min(session_date) AS first_day,
             count(DISTINCT user_id) FILTER (WHERE test_group = 'A') AS users_a,
             count(DISTINCT user_id) FILTER (WHERE test_group = 'B') AS users_b FROM f)
SELECT first_day, users_a, users_b,
       CASE WHEN users_a > 0 THEN 100.0 * abs(users_a - users_b) / users_a END AS diff_pct FROM c
"""

ARM_OVERLAP_USERS_SQL = """
SELECT user_id, count(DISTINCT session_id) FILTER (WHERE test_group = 'A') AS sessions_a,
       count(DISTINCT session_id) FILTER (WHERE test_group = 'B') AS sessions_b
FROM app_sessions WHERE test_group IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE test_group = 'A') > 0 AND count(*) FILTER (WHERE test_group = 'B') > 0
"""

ARM_COVARIATE_BALANCE_SQL = """
WITH t AS (SELECT * FROM app_sessions WHERE test_group IS NOT NULL),
f AS (SELECT * FROM t WHERE session_date = (SELECT min(session_date) FROM t)),
long AS (SELECT test_group, 'device' AS covariate, device AS value FROM f
         UNION ALL SELECT test_group, 'region', region FROM f),
c AS (SELECT test_group, covariate, value, count(*) AS sessions FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT test_group, covariate, value, sessions,
       sessions / sum(sessions) OVER (PARTITION BY test_group, covariate) AS share FROM c
"""

GOOD_SESSION_LIFT_SQL = """
WITH r AS (SELECT avg(CASE WHEN page_counter >= 4 THEN 1 ELSE 0 END) FILTER (WHERE test_group = 'A') AS rate_a,
                  avg(CASE WHEN page_counter >= 4 THEN 1 ELSE 0 END) FILTER (WHERE test_group = 'B') AS rate_b
           FROM app_sessions WHERE test_group IS NOT NULL)
SELECT rate_a, rate_b, rate_b - rate_a AS lift,
       CASE WHEN rate_b - rate_a > 0 THEN 'B' WHEN rate_b - rate_a < 0 THEN 'A'
            WHEN rate_b - rate_a = 0 THEN 'tie' END AS leader FROM r
"""

SESSION_NUMBER_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_sessions),
n AS (SELECT session_id, user_id, session_number,
             CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) AS INTEGER)
               AS computed_number FROM d)
SELECT session_id, user_id, session_number, computed_number, session_number = computed_number AS matches FROM n
"""

# Counts and z statistic of the good-session z-test; p-values have no SQL form in DuckDB.
GOOD_SESSION_Z_STAT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE test_group = 'A') AS n_a, count(*) FILTER (WHERE test_group = 'B') AS n_b,
                  count(*) FILTER (WHERE test_group = 'A' AND page_counter >= 4) AS successes_a,
                  count(*) FILTER (WHERE test_group = 'B' AND page_counter >= 4) AS successes_b
           FROM app_sessions WHERE test_group IS NOT NULL),
p AS (SELECT *, successes_a / n_a AS pa, successes_b / n_b AS pb,
             (successes_a + successes_b) / (n_a + n_b) AS pp FROM c)
SELECT n_a, n_b, successes_a, successes_b,
       CASE WHEN pp > 0 AND pp < 1 THEN (pa - pb) / sqrt(pp * (1 - pp) * (1.0 / n_a + 1.0 / n_b)) END AS z
FROM p
"""

EXPERIMENT_PLAN_AVG_USERS_SQL = """
SELECT avg(u) AS avg_daily_users FROM (
  SELECT session_date, count(DISTINCT user_id) AS u FROM app_sessions WHERE test_group IS NULL GROUP BY session_date)
"""


# ------------------------------------------------------------- load and report

def session_rules() -> dict:
    """Validation rules of a raw session row: name -> condition a valid row meets."""
    return {
        "ids_and_times_present": (F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                                  & F.col("session_date").isNotNull() & F.col("session_start_ts").isNotNull()),
        "page_counter_at_least_one": F.col("page_counter") >= 1,
        "registration_flag_is_0_or_1": F.col("registration_flag").isin(0, 1),
        "test_group_is_null_a_or_b": F.col("test_group").isNull() | F.col("test_group").isin("A", "B"),
        "install_not_after_session": (F.col("install_date").isNull()
                                      | (F.col("install_date") <= F.col("session_date"))),
        "start_on_session_date": F.to_date(F.col("session_start_ts")) == F.col("session_date"),
    }


def validate_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules a row breaks (empty when valid)."""
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in session_rules().items()]
    return sessions.withColumn("failed_rules", F.array_compact(F.array(*failed)))


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Valid rows, whole-row repeats collapsed, with the 0/1 good-session flag."""
    checked = validate_sessions(sessions)
    valid = checked.where(F.size("failed_rules") == 0).select(*SESSION_COLUMNS).distinct()
    return valid.withColumn("good_session", threshold_flag("page_counter", GOOD_PAGES).cast("int"))


def app_sessions_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated distinct sessions with the good-session flag."""
    return valid_sessions(_sessions(spark, base_dir))


def run_app_sessions_load(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Job: read sessions with the declared schema, write rows that break a rule to
    ``out_dir/quarantine`` (with the broken rules) and valid distinct sessions to
    ``out_dir/sessions`` partitioned by session_date; a rerun replaces both."""
    sessions = _sessions(spark, base_dir)
    quarantine = validate_sessions(sessions).where(F.size("failed_rules") > 0).withColumn(
        "failed_rules", F.array_join("failed_rules", ","))
    valid = valid_sessions(sessions)
    write_table(quarantine, f"{out_dir}/quarantine")
    write_table(valid, f"{out_dir}/sessions", partition_by=["session_date"])
    return read_output(spark, f"{out_dir}/sessions", valid)


def app_sessions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid sessions as the load job wrote them, in a new shared folder."""
    return run_app_sessions_load(spark, base_dir, scratch_path(spark, "app-sessions"))


def _section(df: DataFrame, section: str, item, value) -> DataFrame:
    item_col = F.lit(item) if isinstance(item, str) and not item.startswith("col:") else F.col(item[4:])
    return df.select(F.lit(section).alias("section"), item_col.cast("string").alias("item"),
                     F.col(value).cast("double").alias("value"))


def ab_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole A/B test as one long table: (section, item, value)."""
    sessions = _sessions(spark, base_dir)
    hist, test, first = history(sessions), test_rows(sessions), first_test_day(sessions)
    plan_row = plan(hist)
    # Sections below read the (raw, declared-schema) sessions directly: every one of them
    # is a single aggregate, so Spark reads only the columns each needs.
    balance = arm_balance(first)
    traffic = daily_sessions_test(test)
    z = proportion_z_test(test, "test_group", is_good(), "A", "B")
    lift = good_rate_lift(test)
    parts = [
        _section(daily_users(hist), "history_daily_users", "col:session_date", "users"),
        _section(daily_good_rate(hist), "history_good_rate", "col:session_date", "good_rate"),
        _section(plan_row, "plan", "sample_per_arm", "sample_per_arm"),
        _section(plan_row, "plan", "avg_daily_users", "avg_daily_users"),
        _section(plan_row, "plan", "days_two_arms", "days_two_arms"),
        _section(balance, "first_day_balance", "diff_pct", "diff_pct"),
        _section(overlap_users(test).agg(F.count(F.lit(1)).alias("n")), "overlap", "users_in_both_arms", "n"),
        _section(traffic, "daily_sessions_test", "levene_p", "levene_p"),
        _section(traffic, "daily_sessions_test", "t_p", "t_p"),
        _section(z, "good_session_z_test", "z", "z"),
        _section(z, "good_session_z_test", "p_value", "p_value"),
        _section(lift, "good_session_lift", "lift", "lift"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


APP_SESSIONS_LOAD_SQL = """
SELECT DISTINCT *, CASE WHEN page_counter >= 4 THEN 1 ELSE 0 END AS good_session FROM app_sessions
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_date IS NOT NULL AND session_start_ts IS NOT NULL
  AND page_counter >= 1 AND registration_flag IN (0, 1) AND (test_group IS NULL OR test_group IN ('A', 'B'))
  AND (install_date IS NULL OR install_date <= session_date) AND CAST(session_start_ts AS DATE) = session_date
"""


def retention(sessions: DataFrame) -> DataFrame:
    """Share of the users installed on a day who had a session on each later day.

    Sessions are first reduced to one row per user and day, so the window over a user's
    days is small however many sessions the user had."""
    days = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id", "session_date").agg(
        F.min("install_date").alias("_install"))
    user = Window.partitionBy("user_id")
    placed = days.withColumns({"install_day": F.min("_install").over(user),
                               "_first": (F.row_number().over(user.orderBy("session_date")) == 1).cast("int")})
    per = placed.where(F.col("install_day").isNotNull()).groupBy("install_day", "session_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_first").alias("_first"))
    cohort = F.sum("_first").over(Window.partitionBy("install_day"))
    return per.withColumns({"cohort_users": cohort, "day_number": F.datediff("session_date", "install_day")}).where(
        F.col("day_number") >= 0).select("install_day", "day_number", "cohort_users", "active_users",
                                         safe_div(F.col("active_users"), F.col("cohort_users")).alias("retention"))


def app_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of app users by install day."""
    return retention(_sessions(spark, base_dir))


APP_RETENTION_COHORTS_SQL = """
WITH u AS (SELECT user_id, min(install_date) AS install_day FROM app_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT install_day, count(*) AS cohort_users FROM u GROUP BY install_day),
a AS (SELECT u.install_day, CAST(s.session_date - u.install_day AS INTEGER) AS day_number, count(DISTINCT s.user_id) AS active_users
      FROM app_sessions s JOIN u USING (user_id) WHERE s.session_date >= u.install_day GROUP BY ALL)
SELECT install_day, day_number, cohort_users, active_users, active_users / cohort_users AS retention
FROM a JOIN c USING (install_day)
"""


def daily_sessions_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions and users per test day and arm: the daily samples behind the
    traffic t-test, for monitoring the split."""
    test = test_rows(_sessions(spark, base_dir))
    return test.groupBy("session_date", "test_group").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users"))


DAILY_SESSIONS_BY_ARM_SQL = """
SELECT session_date, test_group, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM app_sessions WHERE test_group IS NOT NULL GROUP BY session_date, test_group
"""


def session_log_edges(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first and last ``n`` sessions with a start time, in that order, to see where the log
    begins and whether it breaks off. Equal times are ordered by the other columns, so reruns
    return the same rows; a log of fewer than ``n`` sessions is at both edges."""
    started = _sessions(spark, base_dir).where(F.col("session_start_ts").isNotNull())
    order = ["session_start_ts", *(c for c in SESSION_COLUMNS if c != "session_start_ts")]
    edges = [head_tail(started, n, order, last).select(F.lit(edge).alias("edge"), *SESSION_COLUMNS)
             for edge, last in (("first", False), ("last", True))]
    return sort_rows(edges[0].unionByName(edges[1]), ["edge", *order])


SESSION_LOG_EDGES_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY session_start_ts, user_id NULLS LAST, session_id NULLS LAST,
    session_date NULLS LAST, install_date NULLS LAST, session_number NULLS LAST, registration_flag NULLS LAST,
    page_counter NULLS LAST, region NULLS LAST, device NULLS LAST, test_group NULLS LAST) AS place, count(*) OVER () AS rows
  FROM app_sessions WHERE session_start_ts IS NOT NULL)
SELECT 'first' AS edge, * EXCLUDE (place, rows) FROM s WHERE place <= 20
UNION ALL SELECT 'last', * EXCLUDE (place, rows) FROM s WHERE place > rows - 20
"""

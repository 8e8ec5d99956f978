"""Jobs that make landed records useful to people on call: who is or was logged in,
whose logins fail, which records hold a word, which words suddenly burst or belong
together, and the templates behind the lines.

Each job takes ``(spark, data_dir)``; the ``*_SQL`` constants state its result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcounts.functions.time import bucket_start
from logcounts.operators import activity
from logcounts.operators import lines as ln
from logcounts.operators import records as rec
from logcounts.operators import words as w
from logcounts.plans import duck_sql as q
from logcounts.plans.words import record_words
from logcounts.session import fresh_dir, stored
from logcounts.sources import tables


def _audit_log(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    audit = rec.subscribe(tables.topic_messages(spark, data_dir), [topic])
    return rec.distinct_records(audit, ["appended_ts", "msg_value"])


def login_sessions(spark: SparkSession, data_dir: str, topic: str = "auth-audit") -> DataFrame:
    """Each user's login sessions from the audit log; ``ended_at`` is null while one is open."""
    return activity.sessions(activity.login_events(_audit_log(spark, data_dir, topic)))


def _sql_field(name: str) -> str:
    return f"substr(list_filter(string_split(line, ' '), lambda x: starts_with(x, '{name}='))[1], {len(name) + 2})"


LOGIN_SESSIONS_SQL = f"""
WITH {q.RECORDS}, {q.LINES},
fields AS (SELECT {_sql_field('user')} AS user_name, {_sql_field('action')} AS action,
    {_sql_field('result')} AS result, appended_ts, part_no, msg_offset FROM lines WHERE topic = 'auth-audit'),
ordered AS (SELECT *, coalesce(lag(action) OVER u, 'logout') AS before FROM fields
    WHERE user_name <> '' AND result = 'ok' AND action IN ('login', 'logout')
    WINDOW u AS (PARTITION BY user_name ORDER BY appended_ts, part_no, msg_offset)),
numbered AS (SELECT *, count(*) FILTER (action = 'login' AND before = 'logout') OVER
    (PARTITION BY user_name ORDER BY appended_ts, part_no, msg_offset) AS session_no FROM ordered)
SELECT user_name, session_no, min(appended_ts) FILTER (action = 'login') AS started_at,
    max(appended_ts) FILTER (action = 'logout') AS ended_at, count(*) FILTER (action = 'login') AS logins
FROM numbered WHERE action = 'login' OR before = 'login' GROUP BY user_name, session_no
"""


def active_logins_per_hour(spark: SparkSession, data_dir: str, topic: str = "auth-audit") -> DataFrame:
    """How many users were logged in at the same time, hour by hour."""
    events = stored(activity.login_events(_audit_log(spark, data_dir, topic)), "login-events")
    return activity.active_users(events)


ACTIVE_LOGINS_PER_HOUR_SQL = f"""
WITH {q.RECORDS}, {q.LINES},
fields AS (SELECT {_sql_field('user')} AS user_name, {_sql_field('action')} AS action,
    {_sql_field('result')} AS result, appended_ts, part_no, msg_offset FROM lines WHERE topic = 'auth-audit'),
ordered AS (SELECT *, coalesce(lag(action) OVER (PARTITION BY user_name ORDER BY appended_ts, part_no, msg_offset),
    'logout') AS before FROM fields WHERE user_name <> '' AND result = 'ok' AND action IN ('login', 'logout')),
instants AS (SELECT appended_ts AS t, sum(CASE WHEN action = before THEN 0 WHEN action = 'login' THEN 1 ELSE -1 END)
    AS change FROM ordered GROUP BY appended_ts),
levels AS (SELECT t, change, sum(change) OVER (ORDER BY t) AS active FROM instants)
SELECT date_trunc('hour', t) AS hour_start, greatest(max(active),
    max(active - change) FILTER (t > date_trunc('hour', t) AND t = first_t))::BIGINT AS peak,
    arg_max(active, t)::BIGINT AS at_end
FROM (SELECT *, min(t) OVER (PARTITION BY date_trunc('hour', t)) AS first_t FROM levels) GROUP BY 1
"""


def login_failure_runs(spark: SparkSession, data_dir: str, topic: str = "auth-audit") -> DataFrame:
    """Every unbroken run of a user's failed logins, and the success that followed, to spot guessed passwords."""
    return activity.failure_runs(activity.login_attempts(_audit_log(spark, data_dir, topic)))


LOGIN_FAILURE_RUNS_SQL = f"""
WITH {q.RECORDS}, {q.LINES},
fields AS (SELECT {_sql_field('user')} AS user_name, {_sql_field('action')} AS action, {_sql_field('result')} AS result,
    {_sql_field('src')} AS source, appended_ts AS t, part_no, msg_offset FROM lines WHERE topic = 'auth-audit'),
placed AS (SELECT *, result = 'ok' AS ok, count(*) FILTER (result = 'ok') OVER (PARTITION BY user_name
    ORDER BY t, part_no, msg_offset) - (result = 'ok')::INT AS past FROM fields
    WHERE user_name <> '' AND result <> '' AND action = 'login')
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY past) AS run_no,
    min(t) FILTER (NOT ok) AS started_at, max(t) FILTER (NOT ok) AS ended_at, count(*) FILTER (NOT ok) AS failures,
    count(DISTINCT source) FILTER (NOT ok AND source <> '') AS sources, max(t) FILTER (ok) AS succeeded_at
FROM placed GROUP BY user_name, past HAVING count(*) FILTER (NOT ok) > 0
"""


def _record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic``, ``appended_ts`` and ``words`` of each line of all landed records."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["appended_ts", "msg_value"])
    return records.select("topic", "appended_ts", F.explode(ln.line_words()).alias("words"))


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message templates behind the log lines, and how often each occurs."""
    return ln.templates(_record_lines(spark, data_dir))


def words_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of words that share log lines far more often than chance would have it."""
    return ln.words_together(_record_lines(spark, data_dir))


def log_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Index all records by word, written to ``out`` (default: a new folder) for :func:`activity.find_word`."""
    postings = activity.word_postings(tables.topic_messages(spark, data_dir))
    path = out or fresh_dir(spark, "search-index")
    activity.write_index(postings, path)
    return spark.read.schema(postings.schema).parquet(path)


LOG_SEARCH_INDEX_SQL = q.WITH_TOKENS + """
SELECT word, topic, part_no, appended_ts::DATE AS day, list_sort(list(DISTINCT msg_offset)) AS offsets
FROM tokens WHERE word <> '' GROUP BY ALL
"""


def word_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that appear far more often in an hour than in the day before, such as a new error."""
    hour = bucket_start("appended_ts", activity.HOUR)
    counts = w.count_words(record_words(spark, data_dir, keep=["appended_ts"])
                           .select(hour.alias("hour_start"), "word"), by=["hour_start"])
    first = tables.topic_messages(spark, data_dir).agg(F.min("appended_ts").alias("appended_ts")).select(hour).first()[0]
    return activity.bursts(counts, first)


WORD_BURST_ALERTS_SQL = q.WITH_TOKENS + """,
hourly AS (SELECT date_trunc('hour', appended_ts) AS hour_start, word, count(*) AS n FROM tokens GROUP BY ALL)
SELECT h.hour_start, h.word, h.n, coalesce(sum(p.n), 0)::BIGINT AS previous
FROM hourly h LEFT JOIN hourly p ON p.word = h.word AND p.hour_start < h.hour_start
    AND p.hour_start >= h.hour_start - INTERVAL 24 HOURS
WHERE h.n >= 10 AND h.hour_start >= (SELECT date_trunc('hour', min(appended_ts)) FROM records) + INTERVAL 24 HOURS
GROUP BY h.hour_start, h.word, h.n HAVING 24 * h.n > 5 * coalesce(sum(p.n), 0)
"""

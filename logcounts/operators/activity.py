"""What landed records tell about users and words: login sessions, active users,
failed logins, a search index from words to records, and sudden bursts of a word."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.text import decode_utf8, split_words
from logcounts.functions.time import bucket_start
from logcounts.operators.records import RECORD_KEY

HOUR = 3600


def _field(words: Column, name: str) -> Column:
    """What follows ``name=`` in the first of ``words`` that starts so."""
    first = F.get(F.filter(words, lambda word: F.startswith(word, F.lit(f"{name}="))), F.lit(0))
    return F.substr(first, F.lit(len(name) + 2))


def login_events(records: DataFrame) -> DataFrame:
    """Successful logins and logouts of named users: ``user_name``, ``action`` and their place in time, ``at``."""
    words = F.split(decode_utf8("msg_value"), " ", -1)
    fields = records.select(
        _field(words, "user").alias("user_name"), _field(words, "action").alias("action"),
        _field(words, "result").alias("result"), F.struct("appended_ts", "part_no", "msg_offset").alias("at"))
    return (fields.where((F.col("user_name") != "") & (F.col("result") == "ok") & F.col("action").isin("login", "logout"))
            .select("user_name", "action", "at"))


def sessions(events: DataFrame) -> DataFrame:
    """Sessions of each user, numbered from 1: from a login to the next logout.

    Events are ordered within each user's day only, so that one very busy account
    is spread over many tasks. What a day inherits (whether a session is open, and
    how many there were) comes from one summary row per user and day.
    """
    events = events.withColumn("day", F.to_date(bucket_start("at.appended_ts", 24 * HOUR)))
    in_day = Window.partitionBy("user_name", "day").orderBy("at")
    events = events.withColumn("before", F.lag("action").over(in_day))

    login = F.col("action") == "login"
    by_day = Window.partitionBy("user_name").orderBy("day")
    days = events.groupBy("user_name", "day").agg(
        F.min_by("action", "at").alias("first"), F.max_by("action", "at").alias("last"),
        F.count_if(login & (F.col("before") == "logout")).alias("opened"))
    days = days.withColumn("carried", F.coalesce(F.lag("last").over(by_day), F.lit("logout")))
    starts_open = ((F.col("first") == "login") & (F.col("carried") == "logout")).cast("bigint")
    days = days.withColumn("opened", F.col("opened") + starts_open)
    earlier = F.sum("opened").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_name", "day", "carried", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    placed = events.join(days, ["user_name", "day"]).withColumn("before", F.coalesce("before", "carried"))
    opens = (login & (F.col("before") == "logout")).cast("bigint")
    number = F.col("earlier") + F.sum(opens).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("session_no", number).where(login | (F.col("before") == "login"))
    return placed.groupBy("user_name", "session_no").agg(
        F.min(F.when(login, F.col("at.appended_ts"))).alias("started_at"),
        F.max(F.when(~login, F.col("at.appended_ts"))).alias("ended_at"),
        F.count_if(login).alias("logins"))


def active_users(events: DataFrame) -> DataFrame:
    """For each UTC hour with an event, the most users logged in at once (``peak``,
    with those of its first instant) and how many were at its end (``at_end``).

    Changes are added up by instant, and running totals restart every minute from one
    summary row a minute, so no task orders the events of all users.
    """
    found = sessions(events)
    changes = found.select(F.col("started_at").alias("at"), F.lit(1).alias("change")).unionAll(
        found.where("ended_at IS NOT NULL").select("ended_at", F.lit(-1))).unionAll(
        events.select("at.appended_ts", F.lit(0)))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", bucket_start("at", 60))
    by_minute = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(by_minute), F.lit(0)).alias("before"))
    in_minute = Window.partitionBy("minute").orderBy("at")
    active = instants.join(minutes, "minute").withColumn("active", F.col("before") + F.sum("change").over(in_minute))
    hours = active.groupBy(bucket_start("at", HOUR).alias("hour_start")).agg(
        F.max("active").alias("peak"), F.max_by("active", "at").alias("at_end"),
        F.min_by(F.struct("at", (F.col("active") - F.col("change")).alias("active")), "at").alias("first"))
    # What an hour inherits counts unless its very first instant already changed it.
    inherited = F.when(F.col("first.at") > F.col("hour_start"), F.col("first.active"))
    return hours.select("hour_start", F.greatest("peak", inherited).alias("peak"), "at_end")


def login_attempts(records: DataFrame) -> DataFrame:
    """Logins of named users, successful (``ok``) or not: ``user_name``, ``ok``, ``source`` and ``at``."""
    words = F.split(decode_utf8("msg_value"), " ", -1)
    fields = records.select(
        _field(words, "user").alias("user_name"), _field(words, "action").alias("action"),
        _field(words, "result").alias("result"), _field(words, "src").alias("source"),
        F.struct("appended_ts", "part_no", "msg_offset").alias("at"))
    return (fields.where((F.col("user_name") != "") & (F.col("result") != "") & (F.col("action") == "login"))
            .select("user_name", (F.col("result") == "ok").alias("ok"), "source", "at"))


def _counted_before(rows: DataFrame, counted: Column, name: str) -> DataFrame:
    """``rows`` with the number of the user's earlier rows where ``counted`` holds.

    Rows are ordered within each user's day only; what came before the day is one
    summary row per user and day.
    """
    rows = rows.withColumn("counted", counted.cast("bigint")).withColumn(
        "day", F.to_date(bucket_start("at.appended_ts", 24 * HOUR)))
    earlier = (Window.unboundedPreceding, -1)
    days = rows.groupBy("user_name", "day").agg(F.sum("counted").alias("counted")).select(
        "user_name", "day", F.coalesce(
            F.sum("counted").over(Window.partitionBy("user_name").orderBy("day").rowsBetween(*earlier)),
            F.lit(0)).alias("past days"))
    today = F.sum("counted").over(Window.partitionBy("user_name", "day").orderBy("at").rowsBetween(*earlier))
    return (rows.withColumn(name, F.coalesce(today, F.lit(0))).join(days, ["user_name", "day"])
            .withColumn(name, F.col(name) + F.col("past days")).drop("counted", "past days", "day"))


def failure_runs(attempts: DataFrame) -> DataFrame:
    """Each user's unbroken runs of failed logins, numbered from 1, with the number of
    distinct sources and the time of the successful login that ended the run."""
    failed = ~F.col("ok")
    runs = _counted_before(attempts, F.col("ok"), "successes").groupBy("user_name", "successes").agg(
        F.min(F.when(failed, F.col("at"))).alias("at"),
        F.max(F.when(failed, F.col("at.appended_ts"))).alias("ended_at"),
        F.count_if(failed).alias("failures"),
        F.count_distinct(F.when(failed & (F.col("source") != ""), F.col("source"))).alias("sources"),
        F.max(F.when(F.col("ok"), F.col("at.appended_ts"))).alias("succeeded_at"))
    return _counted_before(runs.where("failures > 0"), F.lit(True), "run_no").select(
        "user_name", (F.col("run_no") + 1).alias("run_no"), F.col("at.appended_ts").alias("started_at"),
        "ended_at", "failures", "sources", "succeeded_at")


WORD_PLACE = ["word", "topic", "part_no", "day"]


def word_postings(records: DataFrame) -> DataFrame:
    """For each word, topic, partition and UTC day, the offsets of the records that hold
    the word.

    ``records`` may hold copies: they share their offset, which is listed once, so texts
    are neither compared nor shuffled.
    """
    words = F.array_distinct(split_words(decode_utf8("msg_value")))
    day = F.to_date(bucket_start("appended_ts", 24 * HOUR))
    places = records.select(*RECORD_KEY, day.alias("day"), F.explode(words).alias("word")).where("word <> ''")
    return (places.groupBy(*WORD_PLACE)
            .agg(F.sort_array(F.array_distinct(F.collect_list("msg_offset"))).alias("offsets")))


def write_index(postings: DataFrame, path: str) -> None:
    """Store postings in the order of their words, so that each file, and each row
    group in it, covers a narrow range of words and a lookup skips all others."""
    postings.repartitionByRange(*WORD_PLACE).sortWithinPartitions(*WORD_PLACE).write.parquet(path)


def find_word(index: DataFrame, word: str) -> DataFrame:
    """``(topic, part_no, msg_offset)`` of every record that holds exactly ``word``."""
    return index.where(F.col("word") == word).select("topic", "part_no", F.explode("offsets").alias("msg_offset"))


def bursts(hourly: DataFrame, first_hour: dt.datetime | None, least: int = 10, times: int = 5) -> DataFrame:
    """Words with at least ``least`` occurrences in an hour and over ``times`` their
    hourly average of the 24 hours before.

    ``hourly`` has ``hour_start``, ``word`` and ``n``. Hours that start less than
    24 hours after ``first_hour`` have no full day before them and are left out.
    """
    day_before = (Window.partitionBy("word").orderBy(F.unix_seconds("hour_start")).rangeBetween(-24 * HOUR, -1))
    judged = hourly.withColumn("previous", F.coalesce(F.sum("n").over(day_before), F.lit(0)))
    full_day = F.col("hour_start") >= F.lit(first_hour).cast("timestamp") + F.expr("INTERVAL 24 HOURS")
    return (judged.where(full_day & (F.col("n") >= least) & (24 * F.col("n") > times * F.col("previous")))
            .select("hour_start", "word", "n", "previous"))

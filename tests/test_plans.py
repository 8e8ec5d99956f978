"""Physical plans: pruning, pushdown, no Python in the row path, bounded shuffles."""

import re

from logcounts.plans import counters, records, words


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_word_count_reads_two_columns_and_runs_in_the_jvm(spark, sf001, capsys):
    plan = plan_of(words.word_count(spark, sf001), capsys)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "msg_value" in schema and "msg_key" not in schema and "created_ts" not in schema
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # one shuffle removes record copies, one combines partial word counts
    assert len(re.findall(r"\n\(\d+\) Exchange\n", plan)) == 2
    assert "HashAggregate" in plan


def test_topic_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(words.topic_subscribe(spark, sf001), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*In\(topic", plan)


def test_top_words_per_topic_limits_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(words.top_words_per_topic(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan


def test_counter_totals_broadcast_the_small_batch_index(spark, sf001, capsys):
    plan = plan_of(counters.counter_totals(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_partition_stats_shuffle_no_values(spark, sf001, capsys):
    plan = plan_of(records.partition_stats(spark, sf001), capsys)
    shuffled = re.findall(r"\(\d+\) Exchange\n.*?\n\n", plan, flags=re.S)
    assert "msg_value" not in "".join(shuffled)

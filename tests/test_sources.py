"""Source readers: schema checks and the Kafka column mapping."""

import datetime as dt

import pytest

from logcounts.operators.records import start_positions, starting_offsets_json
from logcounts.sources import tables

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def test_schema_check_names_the_drifted_column(spark, tmp_path):
    path = str(tmp_path / "topic_messages.parquet")
    spark.range(2).selectExpr("'t' AS topic", "CAST(id AS bigint) AS part_no").write.parquet(path)
    with pytest.raises(ValueError, match="part_no: expected int, found bigint"):
        tables.topic_messages(spark, str(tmp_path), validate=True)


def test_starting_offsets_from_commits(spark, sf001):
    messages = tables.topic_messages(spark, sf001).where("topic = 'app-logs'")
    commits = tables.consumer_commits(spark, sf001)
    starts = start_positions(commits, messages, "wc-main")
    spec = starting_offsets_json(starts)
    import json
    parsed = json.loads(spec)
    assert set(parsed) == {"app-logs"}
    assert len(parsed["app-logs"]) == messages.select("part_no").distinct().count()

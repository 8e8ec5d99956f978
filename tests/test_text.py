"""Decoding and tokenizing edge cases, checked on small rows built here."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcounts.functions.text import (
    decode_utf8, header_epoch_millis, header_host, parse_topic_list, split_words)

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    ("a \n", ["a", "\n"]),
    ("a ", ["a "]),
    ("A a a,", ["A", "a", "a,"]),
    ("x　y", ["x　y"]),
    ("é café", ["é", "café"]),
    (None, None),
]


def java_split(line):
    """String.split(" ") semantics: drop trailing empty tokens."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


@pytest.mark.parametrize("line,expected", TOKEN_CASES)
def test_split_words_cases(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(split_words("line").alias("t")).first().t
    assert got == expected


def test_split_words_matches_java_rules_on_all_short_strings(spark):
    import itertools
    alphabet = ["a", " ", "\n", "\t", " "]
    lines = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.t for r in df.select("line", split_words("line").alias("t")).collect()}
    for line in lines:
        assert got[line] == java_split(line), repr(line)


# Byte strings made up for the test, most of them deliberately ill-formed UTF-8.
DECODE_CASES = [
    (b"a\xffb", "a�b"),
    (b"\xe2\x82", "�"),
    (b"\xf0\x80\x80\x80", "�" * 4),
    (b"\xed\xa0\x80", "�" * 3),
    (b"", ""),
    (b"caf\xc3\xa9", "café"),
    (b"\xc0\xaf", "��"),
    (b"a\xe2\x82b\xf0\x9f\x98", "a�b�"),
    (b"na\xefve", "na�ve"),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", DECODE_CASES)
def test_decode_utf8_replaces_maximal_subparts(spark, raw, expected):
    df = spark.createDataFrame([(bytearray(raw) if raw is not None else None,)], "b binary")
    got = df.select(decode_utf8("b").alias("s")).first().s
    assert got == expected
    if raw is not None:
        assert got == raw.decode("utf-8", "replace")


def test_parse_topic_list_keeps_case_and_spaces():
    assert parse_topic_list("app-logs, auth-audit,app-logs,,APP-LOGS") == [
        "app-logs", " auth-audit", "APP-LOGS"]
    assert parse_topic_list("") == []


HEADERS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                    T.StructField("value", T.StringType())]))


def test_header_host_and_time(spark):
    rows = [
        ([("Host", " WEB-1.LAN "), ("host", "other")], "web-1.lan", None),
        ([("timestamp", "not-a-time"), ("timestamp", "1700000000000")], None, 1700000000000),
        ([("timestamp", "12\n")], None, None),
        ([], None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], T.StructType([T.StructField("h", HEADERS)]))
    got = df.select(header_host("h").alias("host"), header_epoch_millis("h").alias("ms")).collect()
    assert [(g.host, g.ms) for g in got] == [(r[1], r[2]) for r in rows]


from collections import Counter

from hypothesis import given, settings, strategies as st

from logcounts.operators.words import count_words, tokens


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=["a", "B", " ", "\t", " ", "é", ","], max_size=12)),
                max_size=15))
def test_word_counts_match_a_direct_count(spark, lines):
    expected = Counter(t for line in lines if line is not None for t in java_split(line))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.n for r in count_words(tokens(df, "line", binary=False)).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(len(java_split(x)) for x in lines if x is not None)

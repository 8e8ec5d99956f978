"""Bounded readers for the landed Parquet tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logcounts.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of landed table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail fast when a landed table lacks a column or changed its type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        f"{actual[f.name].simpleString() if f.name in actual else 'nothing'}"
        for f in expected.fields if actual.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError(f"{name} does not match its schema: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               validate: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``validate`` the file's own schema is checked first (a footer read,
    no data scan), so a drifted producer fails the job instead of yielding nulls.
    """
    schema = TABLES[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark.read.parquet(path), schema, name)
    return spark.read.schema(schema).parquet(path)


def topic_messages(spark: SparkSession, data_dir: str, validate: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", validate)


def log_events(spark: SparkSession, data_dir: str, validate: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "log_events", validate)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_deltas")


def consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_commits")


def counter_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_lookups")


def stream_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_jobs")


def counter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_files")

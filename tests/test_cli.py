"""The command line runs a named job and the configured streaming jobs."""

import os

from logcounts.__main__ import main
from logcounts.operators.records import distinct_records, subscribe
from logcounts.operators.words import count_words, tokens
from logcounts.session import fresh_dir
from logcounts.sources import tables


def test_run_named_job_writes_its_result(spark, sf0001):
    out = fresh_dir(spark, "cli-run")
    main(["run", "--job", "word_count", "--data", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["word", "n"] and written.count() > 0


def test_run_jobs_drains_every_enabled_job(spark, sf0001):
    root = fresh_dir(spark, "cli-jobs")
    settings = os.path.join(sf0001, "stream_jobs.parquet")
    main(["run-jobs", "--settings", settings, "--landing", sf0001, "--root", root, "--drain"])
    enabled = spark.read.parquet(settings).where("enabled").select("table_name").distinct().count()
    local = root.removeprefix("file:")
    created = [d for d in os.listdir(os.path.join(local, "tables")) if not d.startswith(".")]
    assert len(created) == enabled

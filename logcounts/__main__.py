"""Command line for ``spark-submit``.

    spark-submit -m logcounts create-tables --settings jobs.parquet --root /shared/counters
    spark-submit -m logcounts run-jobs --settings jobs.parquet --landing /landing/topics \\
        --root /shared/counters [--drain]
    spark-submit -m logcounts run-jobs --settings jobs.parquet --kafka broker:9092 --root /shared/counters
    spark-submit -m logcounts run --job word_count --data /landing --out /shared/out/word_count

``run-jobs`` starts one checkpointed stream per enabled job and, without
``--drain``, keeps them running on their configured intervals. Started again with
the same ``--root`` it opens the tables it finds and reads on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from logcounts.operators.records import subscribe
from logcounts.plans import activity, counters, records, sketches, streams, words
from logcounts.session import STREAMING_CONF, build_session
from logcounts.sources import streams as src
from logcounts.sources.counter_table import CounterTable
from logcounts.sources.schemas import STREAM_JOBS
from logcounts.streaming.runner import counter_table_path, run_configured_jobs

JOB_MODULES = [words, records, activity, counters, sketches, streams]


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="logcounts")
    sub = parser.add_subparsers(dest="command", required=True)
    create = sub.add_parser("create-tables", help="create the counter tables named in the settings")
    create.add_argument("--settings", required=True)
    create.add_argument("--root", required=True)
    jobs = sub.add_parser("run-jobs", help="run every enabled configured counting job")
    jobs.add_argument("--settings", required=True)
    source = jobs.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder with landed topic records in topic_messages*.parquet, "
                                          "each a file or a folder of part files")
    source.add_argument("--kafka", help="bootstrap servers to read the topics from")
    jobs.add_argument("--root", required=True)
    jobs.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    run = sub.add_parser("run", help="run one named batch job and write its result")
    run.add_argument("--job", required=True)
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(conf=STREAMING_CONF if args.command == "run-jobs" else None)
    if args.command == "create-tables":
        settings = spark.read.schema(STREAM_JOBS).parquet(args.settings)
        # A handful of job definitions, read on the driver.
        for row in (settings.groupBy("table_name")
                    .agg(F.sort_array(F.collect_set("family")).alias("families")).collect()):
            CounterTable.create(spark, counter_table_path(args.root, row.table_name), row.table_name,
                                list(row.families))
    elif args.command == "run-jobs":
        settings = spark.read.schema(STREAM_JOBS).parquet(args.settings)
        trigger = {"availableNow": True} if args.drain else None
        if args.kafka:
            def stream(topics):
                return src.kafka_topic_stream(spark, args.kafka, topics, starting_offsets="earliest")
        else:
            def stream(topics):
                return subscribe(src.topic_file_stream(spark, args.landing), topics)
        run_configured_jobs(spark, settings, stream, args.root, trigger=trigger, redelivered=not args.kafka)
        if not args.drain:
            spark.streams.awaitAnyTermination()
    else:
        find_job(args.job)(spark, args.data).write.mode("error").parquet(args.out)


if __name__ == "__main__":
    main()

"""Command line: run one batch job over a folder of tables, publish all metrics, or start them as streams.

    python -m chatpulse publish --input /data/chat --output /data/out/metrics
    python -m chatpulse stream --files /data/chat/chat_records.parquet --output /data/live
    python -m chatpulse stream --servers broker:9092 --topic chat-topic --output /data/live
    python -m chatpulse list
    python -m chatpulse run message_rate --input /data/chat --output /data/out/message_rate
    python -m chatpulse run group_trends --input /data/chat --show 20

``--output`` writes the result as Parquet (the folder must not exist yet);
``--show`` prints the first rows instead.  ``--strict`` ends a run with an error at the
first record that fails validation.  Streams run until they are stopped, or for ``--seconds``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chatpulse import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__)


def run_streams(spark, args: argparse.Namespace) -> None:
    """Start all continuous metrics and wait; an error in any of them ends the run."""
    from chatpulse.streaming.runner import Layout, start_all
    from chatpulse.streaming.sources import TopicSource

    source = TopicSource("files", path=args.files) if args.files else TopicSource("kafka", servers=args.servers, topic=args.topic)
    kafka = {"servers": args.servers} if args.servers else None
    spark.streams.resetTerminated()  # queries that an earlier run in this session left behind
    queries = start_all(spark, source, Layout(args.output), kafka=kafka, strict=args.strict)
    try:
        spark.streams.awaitAnyTermination(args.seconds) if args.seconds else spark.streams.awaitAnyTermination()
    finally:
        for query in queries.values():
            query.stop()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m chatpulse", description="Run a chatpulse batch job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--input", required=True, help="folder with chat_records / message_log / metric_records Parquet tables")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write the result as Parquet to this new folder")
    target.add_argument("--show", type=int, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    publish = sub.add_parser("publish", help="run the three metrics over recorded records, write their topics and account for every record")
    publish.add_argument("--input", required=True, help="folder with the chat_records Parquet table")
    publish.add_argument("--output", required=True, help="new folder for the metric records and the quarantine")
    stream = sub.add_parser("stream", help="start the three metrics as continuous jobs")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of Parquet files with topic records")
    source.add_argument("--servers", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="chat-topic", help="Kafka topic to read")
    stream.add_argument("--output", required=True, help="folder for tables and checkpoints; a later start goes on from there")
    stream.add_argument("--seconds", type=int, help="stop after this time")
    for command in (publish, stream):
        command.add_argument("--strict", action="store_true", help="end with an error at a record that fails validation")
        command.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0

    from chatpulse.session import build_session

    spark = build_session(master=args.master)
    if args.command == "publish":
        jobs.publish_metrics(spark, args.input, args.output, args.strict).show(truncate=False)
        return 0
    if args.command == "stream":
        run_streams(spark, args)
        return 0
    result = getattr(jobs, args.job)(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

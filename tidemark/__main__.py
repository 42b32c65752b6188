"""Command line: run a job by name.

    python -m tidemark run JOB --data DIR --output PATH
    python -m tidemark load FEED --data DIR --output PATH [--mode failfast|quarantine] [--quarantine PATH]
    python -m tidemark stream JOB --source PATH --output PATH --checkpoint PATH [--trigger available|continuous]
                              [--param NAME=VALUE ...]

``run`` executes a batch job over the tables in DIR; ``load`` parses one feed of
the landing table strictly; ``stream`` starts a restartable streaming job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.session import prepare


def _value(text: str) -> object:
    """``true`` and ``false``, whole and decimal numbers by their type; anything else as text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _params(pairs: list[str]) -> dict[str, object]:
    split = (p.partition("=") for p in pairs)
    return {name: _value(value) for name, _, value in split}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--output", required=True)
    load = sub.add_parser("load")
    load.add_argument("feed", choices=["trades", "purchases", "employees", "pairs"])
    load.add_argument("--data", required=True)
    load.add_argument("--output", required=True)
    load.add_argument("--mode", default="failfast", choices=["failfast", "quarantine"])
    load.add_argument("--quarantine")
    stream = sub.add_parser("stream")
    stream.add_argument("job")
    stream.add_argument("--source", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="available", choices=["available", "continuous"])
    stream.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    spark = prepare(SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate())
    if args.command == "run":
        from tidemark.plans.catalog import JOBS, write_result

        write_result(spark, args.job, JOBS[args.job](spark, args.data), args.output, args.data)
    elif args.command == "load":
        from tidemark.sources.landing import load as load_feed
        from tidemark.sources.tables import read_table

        rows = load_feed(read_table(spark, args.data, "landing_lines"), args.feed, args.mode, args.quarantine)
        rows.write.mode("overwrite").parquet(args.output)
    else:
        from tidemark.streaming.jobs import JOBS as STREAMS

        query = STREAMS[args.job](
            spark, args.source, args.output, args.checkpoint, trigger=args.trigger, **_params(args.param)
        )
        if args.trigger == "continuous":
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a table-driven query, or start the feeds' silver streams.

    python -m emberwx list
    python -m emberwx run QUERY TABLES_DIR [--out PATH] [--format parquet] [--show N]
    python -m emberwx stream fire weather --silver-root PATH --checkpoint-root PATH
        (--topic-dir DIR | --bootstrap-servers HOST:PORT) [--format parquet] [--once]

``run`` writes the query's result to ``--out`` (replacing it) or shows its first rows.
``stream`` starts one silver stream per named feed with the feed's trigger pacing and
returns when any of them ends; with ``--once`` each drains the messages present and stops.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from emberwx.feeds import FIRE, WEATHER
from emberwx.plans import table_queries
from emberwx.sources.tables import overwrite_table
from emberwx.sources.topic import Topic
from emberwx.streaming.silver import AVAILABLE_NOW, run_feeds

FEEDS = {"fire": FIRE, "weather": WEATHER}


def query_names() -> list[str]:
    """The table-driven queries: public functions of ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(table_queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != table_queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "sf_dir"] and rest_optional:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emberwx")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of feed tables")
    run.add_argument("query", choices=query_names())
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream", help="stream feed topics into silver tables")
    stream.add_argument("feeds", nargs="+", choices=sorted(FEEDS))
    stream.add_argument("--silver-root", required=True)
    stream.add_argument("--checkpoint-root", required=True)
    src = stream.add_mutually_exclusive_group(required=True)
    src.add_argument("--topic-dir", help="folder holding one topic folder per feed name")
    src.add_argument("--bootstrap-servers")
    stream.add_argument("--format", default="parquet")
    stream.add_argument(
        "--once", action="store_true",
        help="process the messages present (in trigger-sized batches) and stop",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"emberwx-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(table_queries, args.query)(spark, args.tables_dir)
        if args.out:
            overwrite_table(df, args.out, args.format)
        else:
            df.show(args.show, truncate=False)
        return 0

    topics = {}
    for name in args.feeds:
        feed = FEEDS[name]
        if args.bootstrap_servers:
            topics[feed] = Topic(feed.topic, bootstrap_servers=args.bootstrap_servers)
        else:
            topics[feed] = Topic(feed.topic, path=f"{args.topic_dir.rstrip('/')}/{name}")
    run_feeds(
        spark, topics,
        silver_path=lambda f: f"{args.silver_root.rstrip('/')}/{f.name}",
        checkpoint=lambda n: f"{args.checkpoint_root.rstrip('/')}/{n}",
        fmt=args.format,
        trigger=AVAILABLE_NOW if args.once else None,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Start the live jobs from the command line.

    python -m chirpstream.live analyse --servers HOST:PORT --topic posts --root /shared/posts
    python -m chirpstream.live collect --servers HOST:PORT --topic incoming --to posts --phrases PATH --root /shared/collector

``analyse`` counts the posts of a topic and refreshes the reports; ``collect`` keeps the posts that match
a tracked phrase, publishes them to another topic and archives them.  Progress lies in a checkpoint
(``--checkpoint``, by default below ``--root``), so a job started again resumes where it stopped.  In place
of ``--servers``, ``--landed`` names a topic's landed Parquet copy.  ``--once`` ends the job when
everything available has been processed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chirpstream.session import build_session
from chirpstream.sources.folders import make_folder
from chirpstream.sources.topic import read_topic_stream
from chirpstream.streaming.collector import CollectorWriter
from chirpstream.streaming.history import stream_id_for
from chirpstream.streaming.pipeline import PipelineConfig, run_stream_post_analytics


def start_analytics(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Count the topic's posts in history tables and refresh the reports after every batch."""
    return run_stream_post_analytics(
        spark,
        PipelineConfig(
            history_root=f"{args.root}/history",
            reports_root=f"{args.root}/reports",
            checkpoint=args.checkpoint,
            topic=args.topic,
            servers=args.servers,
            landed_topic=args.landed,
            interval_seconds=args.interval,
            available_now=args.once,
            once_within=args.once_within,
            catalog_prefix=args.name,
        ),
    )


def start_collector(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Keep tracked posts of the topic, publish them to ``args.to`` and archive them."""
    writer = CollectorWriter(
        phrases=spark.read.parquet(args.phrases),
        kept_path=f"{args.root}/kept",
        archive_path=args.archive or f"{args.root}/archive",
        stream_id=stream_id_for(args.checkpoint),
        topic=args.to,
        servers=args.servers,
        landed_root=f"{args.root}/topics",
    )
    if not args.servers:
        make_folder(spark, writer.landed_root)  # so that readers of the topic can start first
    records = read_topic_stream(spark, args.topic, servers=args.servers, landed_path=args.landed)
    stream = records.writeStream.foreachBatch(writer).option("checkpointLocation", args.checkpoint)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}
    return stream.trigger(**trigger).start()


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    """The command line as settings of one job."""
    shared = argparse.ArgumentParser(add_help=False)
    source = shared.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--landed", help="folder of the topic's landed copy")
    shared.add_argument("--topic", default="posts", help="topic to read")
    shared.add_argument("--root", required=True, help="shared folder for the job's tables and files")
    shared.add_argument("--checkpoint", help="folder that holds the job's progress")
    shared.add_argument("--interval", type=int, default=10, help="seconds between batches")
    shared.add_argument("--once", action="store_true", help="process what is available, then end")
    parser = argparse.ArgumentParser(prog="chirpstream.live", description="Start a live job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    analyse = jobs.add_parser("analyse", parents=[shared])
    analyse.add_argument("--name", default="posts", help="what the names of the history and report tables begin with")
    analyse.add_argument("--once-within", help="for a topic filled by the collector: leave out what it sent again within, say, '1 day'")
    analyse.set_defaults(start=start_analytics)
    collect = jobs.add_parser("collect", parents=[shared])
    collect.add_argument("--phrases", required=True, help="Parquet table of tracked phrases")
    collect.add_argument("--to", required=True, help="topic that receives the kept posts")
    collect.add_argument("--archive", help="folder of the archive files")
    collect.set_defaults(start=start_collector)
    args = parser.parse_args(argv)
    if args.job == "collect" and args.servers and args.to == args.topic:
        parser.error("--to must name another topic than --topic, or the collector reads its own output")
    args.root = args.root.rstrip("/")
    args.checkpoint = args.checkpoint or f"{args.root}/checkpoint"
    return args


def run(spark: SparkSession, argv: list[str]) -> None:
    """Start the job that a command line describes and wait until it ends."""
    args = parse(argv)
    args.start(spark, args).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    """Start the job and wait until it ends; a failed batch ends it with an error."""
    args = parse(argv)
    args.start(build_session(app_name=f"chirpstream-{args.job}"), args).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

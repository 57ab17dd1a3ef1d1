"""Command-line entry points for the batch word count and the live streams.

    python -m trendlog.cli wordcount INPUT OUTPUT [--report REPORT]
    python -m trendlog.cli shell-wordcount INPUT
    python -m trendlog.cli trending FEED CHECKPOINT [--url URL] [--interval "10 seconds"]
    python -m trendlog.cli ship-logs EVENTS CHECKPOINT URL [--api-key KEY]

``wordcount`` counts the delimiter-separated words of the text files under
INPUT and writes ``word<TAB>count`` files to OUTPUT (which must not exist),
then logs two events per reduce task (its key span and key list) as JSON
lines under REPORT. ``shell-wordcount`` counts single-space tokens and
prints every word and count, each task printing its own rows. ``trending`` runs the hashtag leaderboard on a feed
folder until stopped, resuming from CHECKPOINT. ``ship-logs`` streams log
events from a folder to a log server in bounded batches.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trendlog.operators import export, telemetry, text
from trendlog.session import new_work_dir
from trendlog.sinks import http
from trendlog.sinks.text_files import print_on_executors, write_counts_tsv
from trendlog.sources.text_files import read_text_lines
from trendlog.streaming import logs, trending
from trendlog.streaming.runner import run_to_end, start


def wordcount(spark: SparkSession, source: str, output: str, report: str | None) -> None:
    counts = text.word_count(read_text_lines(spark, source), "text", "delimiters")
    if not report:
        write_counts_tsv(counts, output)
        return
    reduced = new_work_dir(spark, "reduced-keys")
    telemetry.time_reduce_tasks(counts).write.parquet(reduced)
    keys = spark.read.parquet(reduced)
    write_counts_tsv(keys.where(F.col("key").isNotNull()), output, "key")
    events = telemetry.reducer_report_events(keys)
    lines = export.to_json_events(events.withColumn("exception", F.lit(None).cast("string")), out="line")
    lines.select("line").write.mode("errorifexists").text(report)


def shell_wordcount(spark: SparkSession, source: str) -> None:
    print_on_executors(text.word_count(read_text_lines(spark, source), "text", "space").select("word", "count"))


def trending_stream(spark: SparkSession, feed: str, checkpoint: str, url: str, interval: str) -> None:
    publisher = trending.LeaderboardPublisher(f"{checkpoint}/snapshots", http.http_transport, url)
    rows = trending.hashtag_rows(trending.read_post_stream(spark, feed))
    query = trending.start_leaderboard(rows, "hashtag", f"{checkpoint}/state", publisher, interval)
    run_to_end(query)


def ship_logs(spark: SparkSession, source: str, checkpoint: str, url: str, api_key: str | None, interval: str) -> None:
    events = logs.read_event_stream(spark, source)
    handler = logs.LogServerBatches(f"{checkpoint}/out", url, http.http_transport, api_key)
    run_to_end(start(events.writeStream.foreachBatch(handler), f"{checkpoint}/state", interval))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlog")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("wordcount")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--report")
    sw = sub.add_parser("shell-wordcount")
    sw.add_argument("input")
    tr = sub.add_parser("trending")
    tr.add_argument("feed")
    tr.add_argument("checkpoint")
    tr.add_argument("--url", default=trending.DASHBOARD_URL)
    tr.add_argument("--interval", default="10 seconds")
    sl = sub.add_parser("ship-logs")
    sl.add_argument("events")
    sl.add_argument("checkpoint")
    sl.add_argument("url")
    sl.add_argument("--api-key")
    sl.add_argument("--interval", default="10 seconds")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"trendlog-{args.command}").getOrCreate()
    if args.command == "wordcount":
        wordcount(spark, args.input, args.output, args.report)
    elif args.command == "shell-wordcount":
        shell_wordcount(spark, args.input)
    elif args.command == "trending":
        trending_stream(spark, args.feed, args.checkpoint, args.url, args.interval)
    else:
        ship_logs(spark, args.events, args.checkpoint, args.url, args.api_key, args.interval)


if __name__ == "__main__":
    main()

"""Command line for the pipeline jobs, e.g. under ``spark-submit``.

    spark-submit --py-files cartflow.zip cartflow/cli.py nightly --lake hdfs:///lake
    python -m cartflow.cli silver --bronze /lake/bronze_orders --silver /lake/silver_orders
    python -m cartflow.cli ingest --topic-path /landing --lake /lake   # runs until stopped
    python -m cartflow.cli live --kafka-servers host:9092 --lake /lake --max-per-trigger 100000
    python -m cartflow.cli query top_products_5 --tables /data/tables

Paths name tables on storage every executor reaches; ``--format`` selects
the table format (parquet by default, delta when its jars are present).
"""

from __future__ import annotations

import argparse
import json
import logging

from cartflow.operators import metrics
from cartflow.plans import jobs
from cartflow.plans.catalog import named_queries
from cartflow.plans.compaction import compact_bronze_job
from cartflow.plans.erasure import erase_customers_job
from cartflow.plans.lake import Lake
from cartflow.session import build_session
from cartflow.sources.files import csv_export, overwrite_table
from cartflow.sources.topic import kafka_options, stream_topic
from cartflow.streaming import silver as live
from cartflow.streaming.ingest import start_bronze_ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cartflow")
    p.add_argument("--format", default="parquet", help="table format of the lake")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("nightly", "gold", "quality", "export", "validate", "dashboard"):
        s = sub.add_parser(name)
        s.add_argument("--lake", required=True, help="root folder of the lake tables")
        s.add_argument("--bronze", help="bronze table, if not <lake>/bronze_orders")
        s.add_argument("--pipeline-name", default=None)
        s.add_argument("--incremental", action="store_true",
                       help="merge only bronze rows newer than silver instead of rebuilding it")
        s.add_argument("--single-file", action="store_true", help="one CSV part per export folder")
    s = sub.add_parser("compact", help="copy closed days of bronze into large files behind a catalog view")
    s.add_argument("--lake", required=True)
    s.add_argument("--view", default="bronze_orders", help="catalog view by which readers reach bronze")
    s = sub.add_parser("erase", help="remove customers from every table of the lake")
    s.add_argument("--lake", required=True)
    s.add_argument("--user-id", type=int, nargs="+", required=True)
    s = sub.add_parser("silver")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--incremental", action="store_true")
    s = sub.add_parser("replay")
    s.add_argument("--orders", required=True)
    s.add_argument("--lines", required=True)
    s.add_argument("--topic-path", help="record folder to publish to")
    s.add_argument("--kafka-servers")
    s.add_argument("--topic", default="order_events")
    s.add_argument("--limit", type=int, default=None, help="first N events; 0 or absent for all")
    s.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("query", help="run a named query over a folder of input tables")
    s.add_argument("name")
    s.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    s.add_argument("--out", help="write the result here (parquet, or csv with --out-format csv)")
    s.add_argument("--out-format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    for name in ("ingest", "live"):
        s = sub.add_parser(name, help="stream the topic into bronze" if name == "ingest"
                           else "stream the topic into silver and the live tables")
        s.add_argument("--lake", required=True)
        s.add_argument("--topic-path", help="record folder to read")
        s.add_argument("--kafka-servers")
        s.add_argument("--topic", default="order_events")
        s.add_argument("--trigger", default="10 seconds")
        s.add_argument("--max-per-trigger", type=int, default=None,
                       help="records (Kafka) or files (folder) per micro-batch")
        if name == "ingest":
            s.add_argument("--partition-by-date", action="store_true",
                           help="lay bronze out by UTC ingestion date")
        if name == "live":
            s.add_argument("--refresh-seconds", type=float, default=60.0,
                           help="least time between rebuilds of the live tables")
    return p


def _topic(spark, args):
    """The topic stream the arguments name, with the per-batch cap applied."""
    if args.kafka_servers:
        opts = kafka_options(args.kafka_servers, args.topic, max_offsets_per_trigger=args.max_per_trigger)
        return stream_topic(spark, fmt="kafka", **opts)
    return stream_topic(spark, args.topic_path, max_files_per_trigger=args.max_per_trigger)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run one job and print its JSON summary."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"cartflow-{args.job}")
    fmt = args.format
    result: object
    if args.job == "silver":
        job = jobs.silver_incremental_job if args.incremental else jobs.silver_refresh_job
        result = {"silver_rows": job(spark, args.bronze, args.silver, fmt=fmt)}
    elif args.job == "replay":
        if args.kafka_servers:
            opts = {"kafka.bootstrap.servers": args.kafka_servers}
            records = jobs.replay_job(spark, args.orders, args.lines, None, args.limit, args.input_format,
                                      "kafka", args.topic, **opts)
        else:
            records = jobs.replay_job(spark, args.orders, args.lines, args.topic_path, args.limit,
                                      args.input_format)
        result = {"published": "done", "columns": records.columns}
    elif args.job == "query":
        df = named_queries()[args.name](spark, args.tables)
        if args.out:
            if args.out_format == "csv":
                csv_export(df, args.out)
            else:
                overwrite_table(df, args.out)
            result = {"query": args.name, "written": args.out}
        else:
            df.show(args.show, truncate=False)
            return
    elif args.job == "compact":
        lake = Lake(args.lake)
        days = compact_bronze_job(spark, lake.bronze, lake.bronze_days, args.view)
        result = [r.asDict() for r in days.collect()]
    elif args.job == "erase":
        result = [r.asDict() for r in erase_customers_job(spark, Lake(args.lake), args.user_id).collect()]
    elif args.job == "ingest":
        lake = Lake(args.lake)
        query = start_bronze_ingest(_topic(spark, args), lake.bronze, lake.checkpoint("bronze_orders"),
                                    trigger=args.trigger, fmt=fmt,
                                    partition_by_date=args.partition_by_date)
        query.awaitTermination()
        return
    elif args.job == "live":
        lake = Lake(args.lake)
        refreshers = [
            live.derived_refresher(lake.live_silver, lake.path("live", name), build, args.refresh_seconds)
            for name, build in (("product_counts", live.product_counts),
                                ("hourly_metrics", metrics.hourly_metrics))
        ]

        def refresh_all(session) -> None:
            for refresh in refreshers:
                refresh(session)

        query = live.start_stream_silver(_topic(spark, args), lake.live_silver, lake.checkpoint("silver_live"),
                                         trigger=args.trigger, after_batch=refresh_all)
        try:
            query.awaitTermination()
        finally:
            for refresh in refreshers:
                refresh(spark, force=True)
        return
    else:
        lake = Lake(args.lake, args.bronze)
        name = args.pipeline_name or jobs.DEFAULT_PIPELINE_NAME
        if args.job == "nightly":
            rows = jobs.nightly_refresh(spark, lake, name, fmt=fmt, incremental=args.incremental,
                                        single_file_exports=args.single_file)
            rows = rows.select("metric_name", "metric_value")
            result = {r.metric_name: r.metric_value for r in rows.collect()}
        elif args.job == "gold":
            result = jobs.gold_refresh_job(spark, lake.silver, lake.gold_paths(), fmt)
        elif args.job == "quality":
            result = {"status": jobs.quality_refresh_job(spark, lake.bronze, lake.silver, lake.quality,
                                                         name, fmt=fmt)}
        elif args.job == "export":
            result = jobs.export_job(spark, jobs.export_tables(lake), lake.exports, fmt, args.single_file)
        elif args.job == "dashboard":
            result = [r.asDict() for r in jobs.dashboard_job(spark, lake, fmt).collect()]
        else:
            profile = jobs.validate_layers(spark, jobs.layer_paths(lake), fmt)
            result = [r.asDict() for r in profile.collect()]
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()

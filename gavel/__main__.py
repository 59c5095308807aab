"""Command line for the ingest run and the table jobs.

    python -m gavel migrate  --legacy-master PATH --master DIR
    python -m gavel ingest   --topic-dump PATH --master DIR --staging DIR --rejects DIR [--fail-on-reject]
    python -m gavel refresh  --batch PATH --master DIR
    python -m gavel resume   --topic-dump PATH --offsets DIR --master DIR --staging DIR --rejects DIR
    python -m gavel replay-safe --topic-dump PATH --master DIR
    python -m gavel report   JOB TABLES_DIR OUT_PATH

``--topic-dump`` is a Parquet dump of the topic in the message-source layout;
``--kafka SERVERS --topic NAME`` reads a live topic instead. Master, staging,
reject and offset folders are snapshot tables. ``report`` runs one job of
``gavel.plans.table_jobs`` over a folder of tables and writes its result as
Parquet. Session settings come from ``spark-submit`` / ``--conf``.
"""

from __future__ import annotations

import argparse

from gavel.plans import pipeline, table_jobs
from gavel.session import build_session
from gavel.sources.snapshots import SnapshotTable
from gavel.sources.tables import read_legacy_table
from gavel.sources.topic import read_kafka_topic, read_topic_dump


def _messages(spark, args):
    if args.kafka:
        return read_kafka_topic(spark, args.kafka, args.topic)
    return read_topic_dump(spark, args.topic_dump)


def _add_topic(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--topic-dump")
    src.add_argument("--kafka", help="bootstrap servers")
    p.add_argument("--topic", default="auction-results")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gavel", description="Consolidate auction results into a master table.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("migrate", help="type the legacy master into the first snapshot")
    p.add_argument("--legacy-master", required=True)
    p.add_argument("--master", required=True)

    p = sub.add_parser("ingest", help="topic -> staging (+ rejects) -> new master")
    _add_topic(p)
    for name in ("--master", "--staging", "--rejects"):
        p.add_argument(name, required=True)
    p.add_argument("--fail-on-reject", action="store_true")

    p = sub.add_parser("refresh", help="upsert a staged batch (legacy-form Parquet) into the master")
    p.add_argument("--batch", required=True)
    p.add_argument("--master", required=True)

    p = sub.add_parser("resume", help="continue from committed offsets")
    _add_topic(p)
    for name in ("--offsets", "--master", "--staging", "--rejects"):
        p.add_argument(name, required=True)

    p = sub.add_parser("replay-safe", help="upsert the newest message per record identity")
    _add_topic(p)
    p.add_argument("--master", required=True)

    p = sub.add_parser("report", help="run one table job and write its result")
    p.add_argument("job")
    p.add_argument("tables_dir")
    p.add_argument("out_path")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"gavel-{args.command}")
    if args.command == "migrate":
        pipeline.migrate_legacy_master(spark.read.parquet(args.legacy_master), SnapshotTable(spark, args.master))
    elif args.command == "ingest":
        pipeline.ingest_feed_to_master(
            _messages(spark, args), SnapshotTable(spark, args.master), SnapshotTable(spark, args.staging),
            SnapshotTable(spark, args.rejects), on_error="fail" if args.fail_on_reject else "quarantine")
    elif args.command == "refresh":
        pipeline.refresh_master(SnapshotTable(spark, args.master), read_legacy_table(spark, args.batch))
    elif args.command == "resume":
        pipeline.resume_ingest_from_offsets(
            _messages(spark, args), SnapshotTable(spark, args.offsets), SnapshotTable(spark, args.master),
            SnapshotTable(spark, args.staging), SnapshotTable(spark, args.rejects))
    elif args.command == "replay-safe":
        pipeline.replay_safe_ingest(_messages(spark, args), SnapshotTable(spark, args.master))
    elif args.command == "report":
        job = getattr(table_jobs, args.job.replace("-", "_"), None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()

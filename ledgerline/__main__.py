"""Command line: run the lake's stages or one job, for spark-submit.

Examples::

    spark-submit -m ledgerline refresh --lake s3a://bucket/lake \\
        --bootstrap-servers broker:9092 --schema transaction.avsc
    python -m ledgerline silver --lake /data/lake --schema transaction.avsc --rebuild
    python -m ledgerline gold --lake /data/lake --register
    python -m ledgerline produce --offers /data/offers --work /data/producer \\
        --topic-path /data/topic --schema transaction.avsc
    python -m ledgerline job silver_jobs.customer_spending --tables /data/tables --out /data/out

Every stage resumes from its checkpoint, so a failed or interrupted run is
simply started again.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerline.plans import lake as stages
from ledgerline.schemas import DEFAULT_TOPIC
from ledgerline.session import build_session
from ledgerline.sources.tables import replace_table
from ledgerline.sources.topic import Topic


def _topic(args) -> Topic:
    return Topic(args.topic, path=args.topic_path, bootstrap_servers=args.bootstrap_servers)


def _schema(args) -> str:
    if not args.schema:
        raise SystemExit("--schema is required")
    with open(args.schema, encoding="utf-8") as fh:
        return fh.read()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "bronze", "silver", "gold"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True, help="lake root (any Hadoop file system URI)")
        p.add_argument("--topic", default=DEFAULT_TOPIC)
        p.add_argument("--topic-path", help="folder of envelope files standing in for the topic")
        p.add_argument("--bootstrap-servers", help="Kafka brokers, when the topic is on Kafka")
        p.add_argument("--schema", help="reader schema (.avsc)")
        p.add_argument("--rebuild", action="store_true", help="silver: re-derive from all of bronze")
        p.add_argument("--format", default="parquet", help="format of all tables of the lake")
        p.add_argument("--register", action="store_true", help="gold: register tables in the catalog")
    produce = sub.add_parser("produce")
    produce.add_argument("--offers", required=True, help="folder that offered records arrive in (Parquet)")
    produce.add_argument("--work", required=True, help="producer state, quarantine and report folder")
    produce.add_argument("--topic", default=DEFAULT_TOPIC)
    produce.add_argument("--topic-path", help="folder of envelope files standing in for the topic")
    produce.add_argument("--bootstrap-servers", help="Kafka brokers, when the topic is on Kafka")
    produce.add_argument("--schema", help="writer schema (.avsc)")
    produce.add_argument("--schema-id", type=int, default=1)
    job = sub.add_parser("job")
    job.add_argument("name", help="module.function under ledgerline.plans, e.g. silver_jobs.currency_stats")
    job.add_argument("--tables", required=True, help="folder holding the input tables")
    job.add_argument("--out", required=True, help="where to write the result (replaced table)")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "produce":
        from ledgerline.schemas import OFFER
        from ledgerline.streaming.producer import run_producer
        offers = spark.readStream.schema(OFFER).parquet(args.offers)
        run_producer(offers, _topic(args), args.work, _schema(args), args.schema_id)
        return
    if args.command == "job":
        module, func = args.name.rsplit(".", 1)
        fn = getattr(importlib.import_module(f"ledgerline.plans.{module}"), func)
        print(replace_table(fn(spark, args.tables), args.out))
        return
    lake = stages.Lake(args.lake, args.format)
    if args.command == "refresh":
        stages.refresh(spark, _topic(args), lake, _schema(args))
    elif args.command == "bronze":
        stages.land_bronze(spark, _topic(args), lake)
    elif args.command == "silver":
        schema = _schema(args)
        (stages.rebuild_silver if args.rebuild else stages.refine_silver)(spark, lake, schema)
    elif args.command == "gold":
        stages.refresh_gold(stages.read_silver(spark, lake), lake)
    if args.command in ("refresh", "gold") and args.register:
        print(stages.register_gold(spark, lake))


if __name__ == "__main__":
    main()

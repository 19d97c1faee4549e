"""Command line for the batch jobs.

    python -m cobuy.cli recommend  SOURCE TARGET [--top-n 5]
    python -m cobuy.cli evaluate   SOURCE [--top-n 5]
    python -m cobuy.cli quarantine SOURCE TARGET
    python -m cobuy.cli update     SOURCE TARGET [--until 2025-07-01T00:00:00Z]
    python -m cobuy.cli withdraw   SOURCE TARGET

SOURCE holds the exports (usuario, producto, pedido, pedxpro as Parquet).
Under spark-submit the master comes from the submission; ``--master`` is
for runs outside it.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import functions as F

from cobuy.operators.maintenance import ShopModel
from cobuy.operators.ranking import DEFAULT_TOP_N
from cobuy.plans import holdout, incremental, jobs
from cobuy.session import build_session
from cobuy.sources.shop import load_shop_tables

log = logging.getLogger("cobuy.cli")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cobuy", description="Co-purchase recommendation jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master outside spark-submit, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    commands = parser.add_subparsers(dest="command", required=True)

    recommend = commands.add_parser("recommend", help="publish each product's top-N related products")
    recommend.add_argument("source")
    recommend.add_argument("target")
    recommend.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)

    evaluate = commands.add_parser("evaluate", help="hold-out accuracy under three hit definitions")
    evaluate.add_argument("source")
    evaluate.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)

    quarantine = commands.add_parser("quarantine", help="set aside order lines that cannot become purchases")
    quarantine.add_argument("source")
    quarantine.add_argument("target")

    update = commands.add_parser("update", help="bring the stored tables up to date with newly arrived orders")
    update.add_argument("--until", default=None, help="take only orders that arrived before this time")
    withdraw = commands.add_parser("withdraw", help="take back purchases of deleted customers and products")
    for command in (update, withdraw):
        command.add_argument("source")
        command.add_argument("target")
        command.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"cobuy-{args.command}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "recommend":
        result = jobs.recommendation_batch_job(spark, args.source, args.target, args.top_n)
        log.info("recommendation rows: %d", result.select(F.count("*")).first()[0])
    elif args.command == "evaluate":
        holdout.holdout_evaluation_job(spark, args.source, args.top_n)
    elif args.command == "quarantine":
        jobs.order_line_quarantine(spark, args.source, args.target)
    elif args.command == "update":
        tables = load_shop_tables(spark, args.source)
        incremental.update_recommendations(tables, ShopModel.at(spark, args.target), args.until, args.top_n)
    elif args.command == "withdraw":
        incremental.recommendations_withdrawal_refresh(spark, args.source, args.target, args.top_n)
    spark.stop()


if __name__ == "__main__":
    main()

"""Command line: run the pipeline, one stage, or the opt-in full refresh.

    python -m tidemark run      --landing FOLDER --store ROOT [--csv]
    python -m tidemark bronze   --landing FOLDER --store ROOT [--csv]
    python -m tidemark silver   --landing FOLDER --store ROOT [--csv]
    python -m tidemark gold     --store ROOT --run-id ID
    python -m tidemark monitor  --store ROOT --run-id ID
    python -m tidemark refresh  --landing FOLDER --store ROOT [--csv]

FOLDER holds the landing tables as Parquet, or real CSV files with --csv.
ROOT is a folder every executor can reach. Submit with spark-submit so the
cluster decides master and resources; a failed quality gate exits with 2.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.operators.quality import QualityGateError
from tidemark.plans import stages
from tidemark.plans.store import Store, new_batch_id
from tidemark.session import build_session
from tidemark.sources.csv_folder import CsvLanding
from tidemark.sources.tables import Landing


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description="Sales medallion pipeline on Spark")
    parser.add_argument("command", choices=["run", "bronze", "silver", "gold", "monitor", "refresh"])
    parser.add_argument("--landing", help="landing folder (Parquet tables, or CSV files with --csv)")
    parser.add_argument("--store", required=True, help="root folder of the stored tables")
    parser.add_argument("--csv", action="store_true", help="the landing folder holds real CSV files")
    parser.add_argument("--run-id", help="gold run to build or check (gold, monitor)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    store = Store(spark, args.store)
    landing = None
    if args.landing:
        landing = CsvLanding(spark, args.landing, None if args.command == "refresh" else store.ledger()) if args.csv else Landing(spark, args.landing)
        rows = landing.rows_of if args.csv else landing.rows
    try:
        if args.command == "run":
            summary = stages.run_all(
                store, landing.files, rows, landing.seller_register, landing.product_register
            )
            print(f"published gold run {summary.run_id}")
        elif args.command == "bronze":
            result = stages.run_bronze(store, landing.files, rows)
            print(f"loaded {result.files_loaded} files, rejected {result.files_rejected}")
        elif args.command == "refresh":
            result = stages.full_refresh(store, landing.files, rows)
            print(f"reloaded {result.files_loaded} files")
        elif args.command == "silver":
            stages.run_silver(store, landing.seller_register, landing.product_register)
        elif args.command == "gold":
            run_id = args.run_id or new_batch_id()
            stages.run_gold(store, run_id)
            print(f"staged gold run {run_id}")
        elif args.command == "monitor":
            stages.run_monitor(store, args.run_id)
            print(f"published gold run {args.run_id}")
    except QualityGateError as blocked:
        print(str(blocked), file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())

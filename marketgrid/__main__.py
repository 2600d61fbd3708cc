"""Command-line entry points for scheduled runs.

    python -m marketgrid marts      --registers DIR --store DIR --start 202101 --end 202103
    python -m marketgrid indices    --registers DIR --store DIR --start 202101 --end 202103
    python -m marketgrid everything --registers DIR --store DIR --start 202101 --end 202103 [--resume]
    python -m marketgrid monthly    --registers DIR --store DIR --run-date 2021-04-15
    python -m marketgrid backfill   --registers DIR --store DIR --start 201801 --end 202012

Under spark-submit the session's settings apply; spark.checkpoint.dir must name
shared storage on a cluster. Each command prints the number of rows it stored.
"""

from __future__ import annotations

import argparse

from marketgrid.functions.months import Period
from marketgrid.plans import marts, pipeline
from marketgrid.session import build_session, checkpoint_root
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store

COMMANDS = ("marts", "indices", "everything", "monthly", "backfill")


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="marketgrid", description="Monthly food-service market indices")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--registers", required=True, help="folder holding <table>.parquet registers")
    parser.add_argument("--store", required=True, help="folder of the stored marts, scores and cache")
    parser.add_argument("--start", help="first month, yyyyMM")
    parser.add_argument("--end", help="last month, yyyyMM")
    parser.add_argument("--run-date", help="run date yyyy-MM-dd (monthly command)")
    parser.add_argument("--resume", action="store_true", help="skip writes a stopped run completed")
    parser.add_argument("--use-gazetteer", action="store_true",
                        help="resolve new addresses by the gazetteer, not by stored search responses")
    args = parser.parse_args(argv)
    if args.command == "monthly" and not args.run_date:
        parser.error("monthly needs --run-date")
    if args.command != "monthly" and not (args.start and args.end):
        parser.error(f"{args.command} needs --start and --end")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(argv)
    spark = build_session()
    checkpoint_root(spark)
    registers = Registers(spark, args.registers, use_gazetteer=args.use_gazetteer)
    store = Store(spark, args.store)
    if args.command == "monthly":
        result = pipeline.monthly_default_run(registers, store, args.run_date)
    else:
        period = Period.of(args.start, args.end)
        if args.command == "marts":
            result = marts.build_all_marts(registers, store, period)
        elif args.command == "indices":
            result = pipeline.build_all_indices(registers, store, period)
        elif args.command == "everything":
            result = pipeline.build_everything(registers, store, period, resume=args.resume)
        else:
            result = marts.backfill_marts(registers, store, period)
    print(f"{args.command}: {result.count()} rows stored")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

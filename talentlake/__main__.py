"""Command line for the daily jobs, for `spark-submit` or `python -m talentlake`.

    python -m talentlake refresh --pages PAGES --boards BOARDS --lake LAKE --day 2026-11-20
    python -m talentlake collect|parse|normalize|model --lake LAKE --day ... [--pages --boards]
    python -m talentlake ingest --inbox INBOX --boards BOARDS --lake LAKE --checkpoint CKPT

PAGES and BOARDS are Parquet tables of fetch responses and of the board registry.
Days are always given; `--day` may repeat. Outside a local run the lake, inbox and
checkpoint must be folders every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from talentlake import schemas
from talentlake.plans import daily
from talentlake.streaming.ingest import ingest_new_pages


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="talentlake", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["refresh", "collect", "parse", "normalize", "model", "ingest"])
    p.add_argument("--pages", help="Parquet table of fetch responses")
    p.add_argument("--boards", help="Parquet table of the board registry")
    p.add_argument("--lake", required=True, help="root folder of the lake")
    p.add_argument("--day", action="append", type=_day, default=[], help="run date (repeatable)")
    p.add_argument("--board", action="append", help="name of a board to run alone (repeatable; default: all)")
    p.add_argument("--inbox", help="folder where fetched pages land as Parquet files")
    p.add_argument("--checkpoint", help="progress folder of the incremental intake")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"talentlake-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    read = spark.read

    def table(path, schema):
        if not path:
            raise SystemExit(f"{args.job} needs --pages and --boards")
        df = read.parquet(path)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    if args.job == "ingest":
        if not (args.inbox and args.checkpoint):
            raise SystemExit("ingest needs --inbox and --checkpoint")
        ingest_new_pages(spark, args.inbox, table(args.boards, schemas.JOB_BOARDS), args.lake,
                         args.checkpoint)
        return 0
    if not args.day:
        raise SystemExit(f"{args.job} needs at least one --day")
    if args.job in ("refresh", "collect"):
        pages = table(args.pages, schemas.RAW_PAGES)
        boards = table(args.boards, schemas.JOB_BOARDS)
        run = daily.refresh_days if args.job == "refresh" else daily.collect_day
        run(spark, pages, boards, args.lake, args.day, args.board)
    elif args.job == "parse":
        daily.parse_day(spark, table(args.boards, schemas.JOB_BOARDS), args.lake, args.day,
                        args.board)
    elif args.job == "normalize":
        daily.normalize_day(spark, daily.read_parsed(spark, args.lake, args.day), args.lake,
                            args.day, args.board)
    else:
        daily.model_day(spark, args.lake, args.day)
    return 0


if __name__ == "__main__":
    sys.exit(main())

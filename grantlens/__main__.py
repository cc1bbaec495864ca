"""Command-line entry point.

    python -m grantlens full-refresh --input RAW_DIR --output OUT_DIR
        Raw files (Parquet, or tab-separated with --format tsv) -> clean tables -> summaries -> reports, stopping at the
        first failing stage; prints one line per stage and exits non-zero
        when a stage failed.

    python -m grantlens run JOB --input RAW_DIR [--rows N]
        Run one job of grantlens.plans.jobs (for example ``top_inventors``)
        and print its first rows.
"""

from __future__ import annotations

import argparse
import sys

from grantlens.plans import batch, jobs
from grantlens.session import build_session, checkpoint_root
from grantlens.sources.raw import RawTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grantlens")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="run the whole batch")
    full.add_argument("--input", required=True)
    full.add_argument("--output", required=True)
    full.add_argument("--format", choices=("parquet", "tsv"), default="parquet")
    full.add_argument("--master", default=None)
    one = sub.add_parser("run", help="run one job and show its rows")
    one.add_argument("job")
    one.add_argument("--input", required=True)
    one.add_argument("--rows", type=int, default=20)
    one.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "full-refresh":
        checkpoint_root(spark)
        if args.format == "tsv":
            raw = RawTables.read_tsv(spark, args.input, f"{args.output}/rejected")
        else:
            raw = RawTables.read(spark, args.input)
        stages = batch.full_refresh_run(raw, args.output).collect()
        for s in stages:
            print(f"{s.stage}\tok={s.ok}\trows_written={s.rows_written}")
        return 0 if all(s.ok for s in stages) else 1
    fn = getattr(jobs, f"run_{args.job}", None)
    if fn is None:
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    fn(spark, args.input).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

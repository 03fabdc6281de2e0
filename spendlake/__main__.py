"""Command line: ``python -m spendlake <command>`` (or through ``spark-submit``).

Commands:

``refresh``
    Refresh reference periods end to end (Bronze, gated Silver, staging,
    Gold, views) and print the per-period report::

        python -m spendlake refresh --raw /data/raw --lake s3a://lake/expenses \\
            --database gold --period 2026-03 --period 2026-04 --stages silver,staging,gold,views

``job``
    Run one named job of ``spendlake.jobs`` over a folder of raw tables and
    print or save its rows::

        python -m spendlake job spend_by_member --raw /data/raw --output /data/out/spend_by_member

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit``; the web UI stays off unless
``--ui`` is given.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone


SHOWN_ROWS = 1000


def _period(text: str) -> tuple[int, int]:
    year, _, month = text.partition("-")
    return int(year), int(month)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlake", description="Expense-claims lake on Spark")
    parser.add_argument("--ui", action="store_true", help="start the Spark web UI (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="refresh reference periods end to end")
    refresh.add_argument("--raw", required=True, help="folder of the raw tables")
    refresh.add_argument("--lake", required=True, help="root folder of Bronze, Silver and run state")
    refresh.add_argument("--database", required=True, help="catalog database of Gold and the views")
    refresh.add_argument("--staging-database", help="catalog database of the staging tables")
    refresh.add_argument("--period", action="append", type=_period, help="YYYY-MM; repeat; default all listed")
    refresh.add_argument("--stages", default="bronze,silver,staging,gold,views", help="comma-separated stages")
    refresh.add_argument("--load-ts", help="ISO load time (UTC); default now")
    refresh.add_argument("--extract", action="store_true", help="extract the captured API responses first")
    refresh.add_argument("--max-pages", type=int, help="page cap per request when extracting")

    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name", help="job name, e.g. spend_by_member")
    job.add_argument("--raw", required=True, help="folder of the raw tables")
    job.add_argument("--output", help="write the rows as Parquet here instead of printing them")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"spendlake-{args.command}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "refresh":
        from spendlake.plans.refresh import Refresh, enforce_member_gate, refresh_periods, stage_done
        from spendlake.sources.tables import RawTables

        load_ts = datetime.fromisoformat(args.load_ts) if args.load_ts else datetime.now(timezone.utc)
        if load_ts.tzinfo is None:
            load_ts = load_ts.replace(tzinfo=timezone.utc)
        cfg = Refresh(
            lake_root=args.lake,
            database=args.database,
            staging_database=args.staging_database,
            load_ts=load_ts,
            periods=args.period,
            max_pages=args.max_pages,
        )
        raw = RawTables(spark, args.raw)
        report = refresh_periods(
            spark,
            cfg,
            raw.roster,
            raw.expenses,
            raw.manifest,
            raw.responses if args.extract else None,
            stages=[s.strip() for s in args.stages.split(",") if s.strip()],
        )
        report.orderBy("ano_referencia", "mes_referencia").show(max(report.count(), 1), truncate=False)
        if stage_done(spark, cfg, "silver"):
            enforce_member_gate(spark, cfg)
        failed = report.where("NOT loaded").count()
        return 1 if failed else 0
    from spendlake import jobs

    job = getattr(jobs, args.name, None)
    if job is None or not callable(job):
        print(f"unknown job: {args.name}", file=sys.stderr)
        return 2
    df = job(spark, args.raw)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(SHOWN_ROWS, truncate=False)
        print(f"Up to {SHOWN_ROWS} rows are shown; --output writes all of them.", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())

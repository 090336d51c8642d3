"""Command line: build the lakehouse from landing folders and audit it.

    python -m consentlake build --root <lakehouse folder> --database <name>
    python -m consentlake refresh --root <lakehouse folder> --database <name> --stage <derived table>
    python -m consentlake audit --root <lakehouse folder> --database <name>

``build`` declares ``<root>/<entity>/landing`` as the landing tables (JSON
lines unless ``--landing-format`` says otherwise), refreshes the five
derived tables and prints the eight row counts. ``refresh`` rebuilds one
derived table from the stored ones it reads. ``audit`` prints the validation
results of an existing build. With ``--root``, tables that the session's
catalog does not know are declared over their folders first, so each command
can run as an application of its own.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from consentlake import schemas
from consentlake.plans import checks
from consentlake.plans.lakehouse import build_lakehouse, declare_stored_tables, refresh_stage, stored_zones


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="consentlake")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="refresh all derived tables")
    build.add_argument("--root", required=True)
    build.add_argument("--database", required=True)
    build.add_argument("--landing-format", default="json")
    build.add_argument("--hot-key-rows", type=int, default=None, help="rows per key above which a join salts it")
    build.add_argument("--broadcast-bytes", type=int, default=None, help="size up to which a join's key side is broadcast")
    refresh = sub.add_parser("refresh", help="rebuild one derived table")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--database", required=True)
    refresh.add_argument("--stage", required=True, choices=[s.name for s in schemas.DERIVED_TABLES])
    refresh.add_argument("--landing-format", default="json")
    audit = sub.add_parser("audit", help="validate a built lakehouse")
    audit.add_argument("--root", help="lakehouse folder, if the catalog may not know its tables")
    audit.add_argument("--landing-format", default="json")
    audit.add_argument("--database", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"consentlake-{args.command}").getOrCreate()
    if args.command == "build":
        options = {}
        if args.hot_key_rows is not None:
            options["hot_key_rows"] = args.hot_key_rows
        if args.broadcast_bytes is not None:
            options["broadcast_bytes"] = args.broadcast_bytes
        zones = build_lakehouse(spark, args.root, args.database, landing_format=args.landing_format, **options)
        checks.zone_counts(zones).show(truncate=False)
    elif args.command == "refresh":
        declare_stored_tables(spark, args.database, args.root, args.landing_format)
        print(f"{args.stage}: {refresh_stage(spark, args.database, args.root, args.stage).count()} rows")
    else:
        if args.root:
            declare_stored_tables(spark, args.database, args.root, args.landing_format)
        report = checks.validation_audit(stored_zones(spark, args.database))
        for name, frame in report.previews.items():
            print(name)
            frame.show(truncate=False)
        report.metrics.show(truncate=False)


if __name__ == "__main__":
    main()

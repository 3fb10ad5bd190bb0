"""Run a batch job from the command line.

    python -m tickvault list
    python -m tickvault run vwap_trend --data /data/market --out /data/reports/vwap_trend
    python -m tickvault run top_of_book --data /data/market --show 20
    python -m tickvault run dashboard_refresh --data /data/market --as-of now

``--data`` is the folder holding the landed tables; ``--out`` writes the result
as Parquet (replacing what was there); ``--show`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickvault.plans import books, ingest, maintenance, orderbook, profiles, repair, retraction, signals, snapshots, tickers

PLAN_MODULES = (orderbook, books, snapshots, tickers, profiles, ingest, repair, retraction, signals, maintenance)


def jobs() -> dict[str, object]:
    """Every public plan function whose first two parameters are ``spark`` and ``data_dir``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickvault")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the landed tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--as-of", help="reporting instant (UTC) for jobs that take one; 'now' for the current time")
    run.add_argument("--gold", help="stored 30-second table, for dashboards to read instead of the landed book")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see `python -m tickvault list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickvault-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    job = catalog[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            print(f"job {args.job!r} takes no reporting instant", file=sys.stderr)
            return 2
        kwargs["as_of"] = None if args.as_of == "now" else args.as_of
    if args.gold is not None:
        if "gold_path" not in inspect.signature(job).parameters:
            print(f"job {args.job!r} reads no stored 30-second table", file=sys.stderr)
            return 2
        kwargs["gold_path"] = args.gold
    result = job(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

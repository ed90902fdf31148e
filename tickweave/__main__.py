"""Command line: run one named job and write its result as parquet.

    python -m tickweave JOB DATA_DIR OUT [--master local[8]]
    python -m tickweave --list
"""

from __future__ import annotations

import argparse
import inspect

from .plans import analytics, feed, models, quotes, spots, streams, trades
from .session import build_session

PLAN_MODULES = (quotes, spots, trades, feed, analytics, models, streams)


def jobs() -> dict:
    """Every job in the plan modules: public functions taking (spark, data_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.data_dir or not args.out:
        parser.error("give a known JOB, a DATA_DIR and an OUT folder (see --list)")
    spark = build_session(args.master)
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

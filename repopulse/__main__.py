"""Run one query from the command line.

    python -m repopulse QUERY DATA_DIR [--out FOLDER] [--rows N] [--master URL]

Without ``--out`` the first ``--rows`` rows are printed; with it the whole result is written
as Parquet. ``python -m repopulse --list`` names the queries.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import repopulse.plans
from repopulse.session import build_session


def available_queries() -> dict[str, object]:
    """Every function of ``repopulse.plans`` taking (spark, data_dir); more only by default."""
    found = {}
    for info in pkgutil.iter_modules(repopulse.plans.__path__):
        module = importlib.import_module(f"repopulse.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [arg for arg, p in inspect.signature(fn).parameters.items()
                      if p.default is p.empty]
            if needed == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m repopulse")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    queries = available_queries()
    if args.list or not args.query:
        print("\n".join(queries))
        return
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query or missing DATA_DIR; known: {', '.join(queries)}")
    spark = build_session(master=args.master)
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

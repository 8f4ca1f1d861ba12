"""Run one query by name and write its result.

    python -m postlens <query> <tables folder> <output folder> [--format parquet|json|csv]
    python -m postlens --list

The query names are those of the ``run_<name>`` functions in
:mod:`postlens.plans`; the tables folder holds ``posts.parquet``,
``fetch_pages.parquet`` and the other tables.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from postlens.plans import accounts, jobs, network, posts, reports
from postlens.session import build_session


def available_queries() -> dict[str, Callable]:
    """Query name -> ``run_<name>`` function of the plan modules."""
    found = {}
    for module in (posts, reports, jobs, accounts, network):
        for name in dir(module):
            if name.startswith("run_"):
                found[name[len("run_"):]] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named query and write its result."""
    parser = argparse.ArgumentParser(prog="python -m postlens", description="Run one postlens query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("query, tables and output are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = build_session()
    result = queries[args.query](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

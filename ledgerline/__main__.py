"""Run one named query: ``python -m ledgerline <query> <folder> [--out DIR]``."""

from __future__ import annotations

import argparse
import inspect

from ledgerline import catalog
from ledgerline.session import builder


def query_names() -> list[str]:
    return sorted(
        n for n, f in vars(catalog).items()
        if inspect.isfunction(f) and f.__module__ == catalog.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "path"]
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder, replacing it")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args()
    if args.list or not args.query:
        for name in query_names():
            doc = (getattr(catalog, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query}")
    spark = builder(f"ledgerline {args.query}").getOrCreate()
    df = getattr(catalog, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

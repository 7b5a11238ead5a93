"""Run one job and write its result.

    python -m sparkwright log_text.top_words /data/tables --out /data/results/top_words
    python -m sparkwright --list

A job is named ``<module>.<function>`` inside ``sparkwright.plans``; it is
called with the session and the table folder. Without ``--out`` the first
rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from sparkwright import plans
from sparkwright.session import build_session


def jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"sparkwright.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sparkwright", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="module.function inside sparkwright.plans")
    parser.add_argument("root", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:48s} {doc}")
        return
    if not args.root:
        parser.error("root is required")
    spark = build_session(args.master)
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

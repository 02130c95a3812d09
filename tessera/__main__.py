"""Run one job over a folder of tables and store its result as Parquet.

    python -m tessera JOB DATA_DIR OUT [--master local[8]] [--conf KEY=VALUE ...]
    python -m tessera --list
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import classify, pages, ranking, weather
from tessera.session import build_session
from tessera.streaming import jobs as streaming

MODULES = [weather, pages, ranking, classify, streaming]
NAMES = {
    "read_page_dump": pages.read_page_dump_query,
    "read_labelled_points": classify.read_labelled_points_query,
    "read_unlabelled_points": classify.read_unlabelled_points_query,
}


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "data_dir") and code.co_argcount == 2 \
                        and returns == "DataFrame":
                    found[name] = fn
    found.update(NAMES)
    return found


def main(argv=None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting for the session, e.g. spark.checkpoint.dir=hdfs:///shared/ck")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not (args.data_dir and args.out):
        parser.error("DATA_DIR and OUT are required")
    settings = {}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--conf needs KEY=VALUE, got {item!r}")
        settings[key] = value
    spark = build_session(args.master, conf=settings)
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a folder of catalogue tables.

    python -m reelmart --list
    python -m reelmart top_rated_titles /data/catalogue --show 20
    python -m reelmart top_rated_titles /data/catalogue --set start_year=2021 --set title_type=tvSeries
    python -m reelmart season_ratings /data/catalogue --set "series_name=Velmora Nights Live"
    python -m reelmart build_warehouse /data/catalogue --output /shared/runs/build-counts
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys


def _job_names() -> list[str]:
    from reelmart import jobs

    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name != "warehouse"
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def _choice(text: str) -> tuple[str, object]:
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", type=_choice, default=[], metavar="NAME=VALUE",
                        help="a choice of the job, e.g. min_votes=1000; may be repeated")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and a folder")
    from reelmart import jobs
    from reelmart.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder, **dict(args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

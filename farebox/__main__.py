"""Run one job from the command line.

    python -m farebox JOB ROOT [--out PATH] [--show N] [--param NAME=VALUE ...]

``ROOT`` is the folder with the input tables. The result is written as Parquet to
``--out`` (replacing it) or its first ``--show`` rows are printed. Parameters are
passed to the job as text, numbers or booleans. ``python -m farebox --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farebox.plans import jobs
from farebox.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m farebox", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", help="overrides the master that the cluster or spark-submit sets")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, f"farebox-{args.job}")
    result = available[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

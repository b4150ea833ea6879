"""Run one job from the command line.

    python -m loanlens <job> <data_folder> <output_folder> [--format parquet|csv]
    python -m loanlens --list

A job is any query function of loanlens.plans or loanlens.streaming.jobs; its
result is written to the output folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from loanlens.plans import (
    applications, balancing, evaluation, feed, history, membership, model_choice, monthly, preparation, profiling,
    risk_factors, vectors,
)
from loanlens.session import build_session
from loanlens.streaming import jobs as streaming

_MODULES = [applications, profiling, feed, membership, vectors, evaluation, preparation, history, monthly,
            balancing, model_choice, risk_factors, streaming]


def available_jobs() -> dict[str, object]:
    """Public functions taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns == "DataFrame" \
                    and not name.startswith("check_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_folder or not args.output_folder:
        parser.error("give a listed job, a data folder and an output folder")
    spark = build_session()
    result = jobs[args.job](spark, args.data_folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_folder)
    else:
        writer.parquet(args.output_folder)


if __name__ == "__main__":
    main()

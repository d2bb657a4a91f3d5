"""Command-line runner for the jobs.

    python -m itinera list
    python -m itinera run compute_narratives --data /data/views --out /data/out/narratives
    python -m itinera run build_vocabulary --data /data/views --show 20 --set min_visitors_per_tour=50

``--set`` changes dataset parameters (see :class:`itinera.config.DatasetParams`).
Without ``--master`` the session comes from the environment (``spark-submit``);
``--master local[8]`` builds a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from itinera.config import DatasetParams, JobParams
from itinera.plans import jobs, vae_jobs
from itinera.session import local_session, tune_for_input
from itinera.sources.layout import TableLayout


def job_table() -> dict:
    """Every public job function: name -> callable taking (spark, data_dir, params)."""
    out = {}
    for module in (jobs, vae_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                out[name] = fn
    return out


def _dataset_params(pairs: list[str]) -> JobParams:
    types = {f.name: f.type for f in fields(DatasetParams)}
    changes = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in types:
            raise SystemExit(f"unknown dataset parameter {key!r}; choose from {sorted(types)}")
        kind = types[key] if isinstance(types[key], str) else types[key].__name__
        changes[key] = {"int": int, "float": float, "bool": lambda v: v.lower() in ("1", "true", "yes")}.get(kind, str)(value)
    return jobs.with_dataset(JobParams(), **changes)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="itinera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here (replaced whole)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    run.add_argument("--master", help="build a session with this master, e.g. local[8]")
    run.add_argument("--tune", action="store_true", help="size shuffles and scan splits from the input size")
    args = parser.parse_args(argv)

    table = job_table()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m itinera list'", file=sys.stderr)
        return 2
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]") or "*")
    else:
        spark = SparkSession.builder.appName(f"itinera-{args.job}").getOrCreate()
    if args.tune:
        layout = TableLayout(args.data)
        paths = [*layout.tour_views, *layout.destination_views, layout.content_embeddings]
        for key, value in tune_for_input(spark, paths).items():
            print(f"{key}={value}", file=sys.stderr)
    fn = table[args.job]
    if "params" in inspect.signature(fn).parameters:
        result = fn(spark, args.data, _dataset_params(args.set))
    else:
        result = fn(spark, args.data)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

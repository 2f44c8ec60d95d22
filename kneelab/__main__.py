"""Run one job from the command line and write its result.

    python -m kneelab JOB DATA_DIR OUTPUT [--format parquet|json|csv] [--master URL] [--conf KEY=VALUE ...]

JOB is the name of a job function in ``kneelab.plans`` (for example
``saturation_zone`` or ``batch_recommendation``); DATA_DIR holds the tables;
OUTPUT receives the result, replacing what is there. Jobs that write
intermediate tables, reports or stream checkpoints need
``--conf spark.checkpoint.dir=<shared folder>`` unless the cluster sets it.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kneelab import plans
from kneelab.session import build_session


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in one of the ``kneelab.plans`` modules."""
    for mod in pkgutil.iter_modules(plans.__path__):
        if not mod.name.endswith("_jobs"):
            continue
        module = importlib.import_module(f"kneelab.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kneelab", description="Run one kneelab job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app=f"kneelab-{args.job}", conf=conf)
    result = find_job(args.job)(spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

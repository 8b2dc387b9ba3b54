"""Run one job from the command line and write its result.

    python -m patronage <job> <folder of raw dumps> <output folder> [--as-of DATE] [--run-ts TS]
        [--environment NAME --root FOLDER] [--conf KEY=VALUE ...] [--format parquet] [--master local[8]]

<job> is a function name from patronage.jobs (for example customer_profile,
segment_counts, publish_gold or stream_valid_orders). Without --as-of it runs as of now. Jobs that publish
tables put them into the environment's databases, under <root>/<environment>/<zone>; --conf sets Spark's
settings, such as a durable catalog.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from patronage.config import Environment, RunClock
from patronage.jobs import customers, enrichment, gold, ingest, products, quality, reports, silver, streams, zones
from patronage.session import build_session

MODULES = [silver, gold, reports, quality, customers, products, enrichment, ingest, zones, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("output")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--run-ts", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--environment", default=None)
    parser.add_argument("--root", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")

    job = find_job(args.job)
    if (args.environment is None) != (args.root is None):
        parser.error("--environment and --root go together")
    takes = inspect.signature(job).parameters
    kwargs = {}
    if args.environment is not None:
        if "env" not in takes:
            parser.error(f"{args.job} publishes no environment")
        kwargs["env"] = Environment(args.environment, args.root)
    spark = build_session(f"patronage-{args.job}", args.master, dict(c.split("=", 1) for c in args.conf))
    if "clock" in takes:
        kwargs["clock"] = RunClock.at(args.as_of, args.run_ts) if args.as_of else RunClock.now(spark)
    job(spark, args.source_dir, **kwargs).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()

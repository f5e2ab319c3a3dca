"""Command-line entry point: run one named job and write its result.

    python -m tidemark JOB --input TABLE_FOLDER --output RESULT_FOLDER \
        [--param name=value ...] [--format parquet|json|csv] [--master URL]

Batch jobs read the tables of ``--input`` and write their result to
``--output`` (overwriting it).  Jobs that route records (``split_views_by_user``,
``route_sensor_lines``) write one sub-folder per route.  Streaming jobs are
listed by ``--list`` and take ``--output`` as their table folder; their
checkpoints go below ``spark.checkpoint.dir`` unless ``--checkpoint`` is given.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import catalog
from tidemark.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    from tidemark.streaming import jobs as streaming_jobs

    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input")
    parser.add_argument("--output")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(catalog.JOBS):
            print(f"batch      {name}")
        for name in sorted(streaming_jobs.STREAM_JOBS):
            print(f"streaming  {name}")
        return 0
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    spark = build_session(master=args.master, app_name=f"tidemark-{args.job}",
                          checkpoint_dir=args.checkpoint)
    if args.job in streaming_jobs.STREAM_JOBS:
        streaming_jobs.STREAM_JOBS[args.job](spark, args.input, args.output, **params)
        return 0
    if args.job not in catalog.JOBS:
        parser.error(f"unknown job {args.job!r}")
    df = catalog.run(spark, args.job, args.input, **params)
    writer = df.write.mode("overwrite").format(args.format)
    part = catalog.PARTITION_OUTPUT.get(args.job)
    if part:
        writer = writer.partitionBy(part)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

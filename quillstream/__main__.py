"""Run one job from the command line.

    python -m quillstream JOB TABLES_DIR [--out PATH] [--format parquet|csv|json] [--show N]

``TABLES_DIR`` holds the message tables as ``<name>.parquet``.  The result is
written to ``--out`` (Parquet by default) or, without it, shown.  Under
``spark-submit`` the cluster's session settings apply; ``spark.checkpoint.dir``
should name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import accounts, archives, checking, checks, formats, labelling, publishing, replay, reporting, service, stores, streams
from .session import build_session

_MODULES = (checks, labelling, checking, formats, reporting, service, accounts, stores, archives, publishing, streams, replay)


def available_jobs() -> dict:
    """Every job function of the plans, by name: ``(spark, tables_dir) -> DataFrame``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="quillstream", description="Run one message-triage job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

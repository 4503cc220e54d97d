"""Run one job by name from the command line.

    python -m chirpstream JOB TABLES_DIR [--output PATH] [--show N]
    spark-submit chirpstream/__main__.py JOB TABLES_DIR --output PATH

``JOB`` is the name of a job in ``chirpstream.plans`` (``top_langs``,
``top_hashtag_trend``, ``stream_post_analytics``, ...); ``TABLES_DIR`` holds
the input tables.  With ``--output`` the result is written there as Parquet
(the folder must not exist yet); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from chirpstream.plans import archive, history, keywords, streams, topic, windows

PLAN_MODULES = [topic, windows, keywords, history, archive, streams]


def available_jobs() -> dict:
    """Every job function of the plan modules, by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__wrapped__", None) is not None and not name.startswith("_"):
                jobs[name] = value
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or print its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="chirpstream", description="Run a chirpstream job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    from chirpstream.session import build_session

    spark = build_session(app_name=f"chirpstream-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

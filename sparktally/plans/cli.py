"""Command-line entry point for the jobs over text lines.

    python -m sparktally.plans.cli INPUT OUTPUT [--job NAME] [-n N] [-r PARTS] [-D key=value ...]

``--job`` is ``word-count`` (the default), ``key-count``, ``salted-stage1``,
``salted-stage2``, ``salted-count``, ``top-n`` or ``top-n-groups``.  ``-n``
sets how many numbers the top-N jobs keep, ``-r`` the number of output parts
of the counts.

``-D`` options are engine settings, such as ``spark.yarn.queue`` or
``spark.sql.shuffle.partitions``.  They decide where and how the job runs,
never its rows.  Settings that can only be fixed when the session starts are
applied when this entry point creates the session; in a running session they
are reported on standard error and skipped.  The process exits with status 2
on bad arguments and 1 when the job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from sparktally.plans import jobs
from sparktally.sources.lines import read_lines

COUNTS = {
    "word-count": jobs.word_count_job,
    "key-count": jobs.key_count_job,
    "salted-stage1": jobs.salted_count_stage1_job,
    "salted-stage2": jobs.salted_count_stage2_job,
    "salted-count": jobs.salted_key_count_job,
}
TOPS = {"top-n": jobs.top_n_job, "top-n-groups": jobs.top_n_groups_job}


def _at_least_one(text: str) -> int:
    value = int(text)
    if value < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return value


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sparktally", description="Count tokens or keys, or find the largest numbers.")
    p.add_argument("input", help="input file, folder or glob")
    p.add_argument("output", help="output folder; must not exist")
    p.add_argument("--job", choices=[*COUNTS, *TOPS], default="word-count")
    p.add_argument("-n", type=_at_least_one, help="numbers to keep (top-N jobs; 5 by default)")
    p.add_argument("-r", "--parts", type=_at_least_one, help="number of output parts (counting jobs)")
    p.add_argument("-D", dest="options", action="append", default=[], metavar="KEY=VALUE",
                   help="engine setting, may be repeated")
    p.add_argument("--input-format", default="text",
                   help="'text' for text files, or a table format holding a 'line' column")
    return p


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.n and args.job not in TOPS:
        parser.error(f"-n has no meaning for {args.job}")
    if args.parts and args.job not in COUNTS:
        parser.error(f"-r has no meaning for {args.job}")
    args.conf = {}
    for item in args.options:
        key, sep, value = item.partition("=")
        if not sep or not key:
            parser.error(f"option must be KEY=VALUE: {item!r}")
        args.conf[key] = value
    return args


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run a job in a child session of ``spark`` with the given options applied and return its rows.

    The child session shares the cluster but has its own SQL settings, so the
    options do not leak into the caller's session.
    """
    args = parse_args(argv)
    session = spark.newSession()
    for key, value in args.conf.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)  # a value that Spark refuses ends the run
        else:
            print(f"{key} only takes effect when the session starts", file=sys.stderr)
    lines = read_lines(session, args.input, args.input_format)
    if args.job in TOPS:
        return TOPS[args.job](session, lines, args.output, n=args.n or 5)
    layout = {"num_partitions": args.parts} if args.parts else {}
    return COUNTS[args.job](session, lines, args.output, **layout)


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    args = parse_args(argv)
    from sparktally.session import build_session

    try:
        run(build_session(f"sparktally-{args.job}", conf=args.conf), argv)
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

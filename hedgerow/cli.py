"""Command-line interface: ``hedgerow list`` and ``hedgerow run JOB --data DIR --out DIR``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime

from hedgerow.catalog import JOBS, STREAMING_JOBS
from hedgerow.session import build_session
from hedgerow.settings import Settings
from hedgerow.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show its first rows. Batch results are written under ``<out>/results``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    options = {
        name: value
        for name in ("settings", "cutoff", "poll_every")
        if (value := getattr(args, name))
    }
    common_options = {"poll_every" if args.job in STREAMING_JOBS else "settings"}
    for name in (
        options.keys()
        - common_options
        - inspect.signature(JOBS[args.job]).parameters.keys()
    ):
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data, out_dir=args.out, **options)
    if args.job not in STREAMING_JOBS:
        result = StoredTable(spark, f"{args.out}/results/{args.job}").write(result)
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hedgerow", description="Hedging and trend research on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out",
        required=True,
        help="folder for stored tables; finished ones are reused",
    )
    run.add_argument(
        "--settings",
        type=_parse_settings,
        help="JSON, such as '{\"smoothing_spans\": [10, 40]}'",
    )
    run.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="when the delivery to be merged starts",
    )
    run.add_argument(
        "--poll-every",
        help="keep a streaming job running, looking for files every, say, '5 minutes'",
    )
    run.add_argument("--master", help="Spark master; leave unset under spark-submit")
    return parser


def _parse_settings(text: str) -> Settings:
    def lists_to_tuples(value):
        return tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value

    try:
        return Settings(
            **{name: lists_to_tuples(value) for name, value in json.loads(text).items()}
        )
    except (TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc

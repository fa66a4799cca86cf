"""Command-line argument parsing and command dispatch."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from latchwork.catalog import get_all_queries
from latchwork.cli import batch, streams
from latchwork.cli.options import OPTIONS
from latchwork.errors import NotReadyError, OrderError, SchemaError, StatementError
from latchwork.session import start_session
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob

_MAX_DISPLAY_ROWS = 100

# Command parameters that map to several CLI options, or to none.
_COMPOSITE_OPTIONS = {
    "spark": (),
    "tables": ("tables", "format", "table", "files_per_batch"),
    "job": ("output", "progress", "every"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:27} {_get_doc_summary(query)}")
        return 0
    try:
        _run_command(start_session(f"latchwork {args.command}"), args)
    except (
        NotReadyError,
        OrderError,
        SchemaError,
        StatementError,
        FileExistsError,
    ) as error:
        print(f"latchwork: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="latchwork", description="Account, login and fraud analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for function in (*batch.COMMANDS, *streams.COMMANDS):
        name = function.__name__.replace("_", "-")
        summary = _get_doc_summary(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for option in _get_option_names(function):
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def _get_option_names(function: Callable) -> list[str]:
    signature = inspect.signature(function)
    options = [
        option
        for name in signature.parameters
        for option in _COMPOSITE_OPTIONS.get(name, [name])
    ]
    return [*options, "save"] if signature.return_annotation is DataFrame else options


def _run_command(spark: SparkSession, args: Namespace) -> None:
    parameters = inspect.signature(args.function).parameters
    values = {**vars(args), "spark": spark}
    if "tables" in parameters:
        stream_options = (
            {"maxFilesPerTrigger": str(args.files_per_batch)}
            if args.files_per_batch
            else {}
        )
        values["tables"] = Tables(
            spark, args.tables, args.format, dict(args.table), stream_options
        )
    with ExitStack() as stack:
        if "job" in parameters:
            job = StreamJob(spark, args.output, args.progress, args.every)
            values["job"] = stack.enter_context(job)
        result = args.function(**{name: values[name] for name in parameters})
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]

"""Command-line interface: `python -m hubweave <command>`.

Every command is a function whose first parameter is the Spark session. Options are generated from
its remaining parameters and help text from its docstring, so the CLI stays in sync with the code.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from hubweave import commands
from hubweave.estimates import screening, sizing
from hubweave.identity import clusters, matching
from hubweave.learning import linkage, scores
from hubweave.plans import catch_up, drills, feed_loads, single_steps
from hubweave.quality import feed_checks, hub_audit, reconciliation, upkeep
from hubweave.reports import accounts, channels, estate, prices
from hubweave.session import build_session
from hubweave.settings import FeedBCodes
from hubweave.sources.remote import RemoteDatabase
from hubweave.streaming import customers, domains, holdings, monitors
from hubweave.transfer import database

OPERATIONS = (
    commands.load,
    commands.audit,
    commands.export,
    commands.import_,
    commands.stream,
    commands.rewrite,
    commands.space_usage,
    commands.expired_files,
    commands.unused_folders,
)
JOB_MODULES = (
    *(feed_loads, single_steps, catch_up, drills, database),
    *(
        prices,
        channels,
        accounts,
        estate,
        feed_checks,
        hub_audit,
        reconciliation,
        upkeep,
    ),
    *(matching, clusters, sizing, screening, scores, linkage),
    *(customers, domains, holdings, monitors),
)

# Parsers for option types that are not built-ins. Settings objects are loaded from JSON files.
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    FeedBCodes: lambda path: FeedBCodes(**json.loads(Path(path).read_text())),
    RemoteDatabase: lambda path: RemoteDatabase(**json.loads(Path(path).read_text())),
}


def jobs() -> list[Callable[..., DataFrame]]:
    """Discover job functions, which require only `spark` and `data_dir` and return a DataFrame."""
    return [
        function
        for module in JOB_MODULES
        for function in vars(module).values()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if _has_job_signature(inspect.signature(function))
    ]


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to hub operations and jobs."""
    parser = argparse.ArgumentParser(prog="hubweave", description="Data jobs on Spark.")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions or (*OPERATIONS, *jobs()):
        doc = inspect.getdoc(function)
        name = function.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        _, *parameters = inspect.signature(function, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> None:
    args = vars(build_parser(functions).parse_args(argv))
    function, master, output_dir, num_rows = map(
        args.pop, ("function", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hubweave").setLevel(logging.INFO)

    result = function(build_session(master), **args)
    if not isinstance(result, DataFrame):
        for line in result or ():
            print(line)
    elif output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)


def _has_job_signature(signature: inspect.Signature) -> bool:
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, kwargs = parameter.annotation, {}
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"

    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _PARSERS.get(param_type, param_type)
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)

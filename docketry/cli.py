"""Run any built-in job from the command line: ``python -m docketry JOB FOLDER... [OPTIONS]``."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any

from docketry.plans import catalog
from docketry.session import get_session

_READERS: dict[Any, Callable[[str], Any]] = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Mapping: json.loads,
    Sequence: json.loads,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per job parameter."""
    parser = argparse.ArgumentParser(
        prog="docketry", description="Casework analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(catalog.discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=description.splitlines()[0])
        subparser.description = description
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=30, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (args.pop(name) for name in ("job", "save", "show"))
    result_df = job(get_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(
            parameter.name, nargs="+" if parameter.name == "data_dir" else None
        )
        return

    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    param_type = typing.get_origin(param_type) or param_type
    flag = f"--{parameter.name.replace('_', '-')}"
    common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    else:
        parser.add_argument(
            flag, type=_READERS.get(param_type, param_type), **common_kwargs
        )

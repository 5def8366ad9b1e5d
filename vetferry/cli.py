"""Command-line interface: `python -m vetferry`, or `spark-submit vetferry/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from vetferry.catalog import jobs


def _add_job(subparsers, name: str, job: Callable) -> None:
    """Add a job subcommand. Required parameters are positional; those with simple defaults become options."""
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag, default = f"--{parameter.name.replace('_', '-')}", parameter.default
        if parameter.kind is parameter.VAR_KEYWORD:
            continue
        if default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif isinstance(default, tuple):
            if all(isinstance(value, str) for value in default):
                subparser.add_argument(
                    flag, default=default, nargs="+", help="default: %(default)s"
                )
        elif isinstance(default, bool):
            subparser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        else:
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, default=default, type=arg_type, help="default: %(default)s"
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    subparser.set_defaults(job=job)


def build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vetferry", description="Migrate, check and publish billing exports."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in offered.items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(offered or jobs()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vetferry").setLevel(logging.INFO)

    result = job(
        SparkSession.builder.appName(f"vetferry {job.__name__}").getOrCreate(),
        **options,
    )
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)

"""Command-line interface that runs a job by name, passing options as keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from assayer import plans, streaming
from assayer.session import build_session

_JOB_PARAMETERS = ["spark", "data_dir", "store_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark``, ``data_dir`` and ``store_dir``, by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assayer", description="Run a validation, drift, training or tracking job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        option_names = (
            ", ".join(list(inspect.signature(function).parameters)[3:]) or "none"
        )
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            help="folder of the exported tables; without it they start out empty",
        )
        subparser.add_argument(
            "--store",
            help="folder that keeps what jobs write; without it nothing is kept",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
        subparser.add_argument(
            "options",
            nargs="*",
            type=_option,
            metavar="NAME=VALUE",
            help=f"as JSON or plain text; names: {option_names}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    result_df = discover_jobs()[args.job](
        spark, args.data, args.store, **dict(args.options)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)

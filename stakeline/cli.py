"""Command-line interface: ``python -m stakeline COMMAND --option VALUE``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakeline.commands import COMMANDS
from stakeline.session import build_session

_ARG_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming query or show or write its DataFrame, if any."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("stakeline").setLevel(logging.INFO)

    spark = build_session()
    spark.streams.resetTerminated()
    result = command(spark, **options)
    if isinstance(result, StreamingQuery):
        while not result.awaitTermination(10):
            # Raises if an upstream helper query has failed.
            spark.streams.awaitAnyTermination(1)
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per ``COMMANDS`` entry, deriving options from signatures."""
    parser = argparse.ArgumentParser(
        prog="stakeline", description="Jobs over live betting data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        return_type = signature.return_annotation
        if DataFrame in (return_type, *typing.get_args(return_type)):
            subparser.add_argument(
                "--output", help="write the whole result to this new folder"
            )
    return parser


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    if typing.get_origin(arg_type) is tuple:
        arg_type, kwargs["nargs"] = typing.get_args(arg_type)[0], "+"
    if kwargs.get("default"):
        kwargs["help"] = "default: %(default)s"
    return kwargs | {"type": _ARG_CONVERTERS[arg_type]}

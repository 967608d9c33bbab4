"""Command-line interface for corpora. Each subcommand applies one operator to Parquet tables and writes the full result."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.llm.decontamination import decontaminate
from starcellar.llm.embeddings import embedding_groups
from starcellar.llm.language_model import score_texts
from starcellar.llm.mixing import WeightFunction, mix_sources, named_weights
from starcellar.llm.personal_data import sanitise
from starcellar.llm.secret_scan import scan_secrets
from starcellar.llm.simhash import drop_near_duplicates
from starcellar.llm.substrings import remove_repeats
from starcellar.llm.tool_calls import format_chats
from starcellar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starcellar.session import build_session

OPERATORS = (
    format_chats,
    scan_secrets,
    sanitise,
    decontaminate,
    score_toxicity,
    remove_repeats,
    drop_near_duplicates,
    embedding_groups,
    mix_sources,
    score_texts,
)


class _ArgumentConverter(NamedTuple):
    """A converter from a command-line string to a parameter value, with help text describing the expected input."""

    read: Callable[[str], object]
    expects: str


def _table(path: str) -> DataFrame:
    return SparkSession.active().read.parquet(path)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Keyed by type annotation. Parameters of other types keep their defaults.
_ARGUMENT_CONVERTERS = {
    DataFrame: _ArgumentConverter(_table, "a Parquet table"),
    Column: _ArgumentConverter(F.expr, "a condition in SQL"),
    ToxicityModel: _ArgumentConverter(
        lambda path: fit_toxicity(_table(path)),
        "a Parquet table of text and toxic to train on",
    ),
    WeightFunction: _ArgumentConverter(
        lambda path: named_weights(_json_file(path)),
        "a JSON file with each source's weight",
    ),
    Mapping[str, Mapping]: _ArgumentConverter(
        _json_file, "a JSON file with each tool's schema"
    ),
    Mapping[str, str]
    | None: _ArgumentConverter(_json_file, "a JSON file with each term's broader term"),
    Fraction: _ArgumentConverter(Fraction, "a fraction"),
    float: _ArgumentConverter(float, "a number"),
    int: _ArgumentConverter(int, "a whole number"),
    int | None: _ArgumentConverter(int, "a whole number"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand. If the output directory already exists, fail without modifying it."""
    args = vars(_build_parser().parse_args(argv))
    operator = args.pop("operator")
    output_path = args.pop("output")
    build_session()
    parameters = inspect.signature(operator).parameters
    kwargs = {
        name: _ARGUMENT_CONVERTERS[parameters[name].annotation].read(text)
        for name, text in args.items()
    }
    operator(**kwargs).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcellar.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for operator in OPERATORS:
        description = inspect.getdoc(operator).replace("``", "")
        subparser = subparsers.add_parser(
            operator.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        for parameter in inspect.signature(operator).parameters.values():
            if converter := _ARGUMENT_CONVERTERS.get(parameter.annotation):
                _add_argument(subparser, parameter, converter.expects)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, description: str
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=description)
    else:
        help_text = (
            description
            if parameter.default is None
            else f"{description}; by default {parameter.default}"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            help=help_text,
        )

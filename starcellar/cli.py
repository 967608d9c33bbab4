"""Command-line interface: ``load``, ``extract``, ``watch``, ``follow``, and one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from starcellar.jobs import JOBS
from starcellar.plans.extract import extract
from starcellar.plans.load import run_load
from starcellar.plans.progress import METRICS
from starcellar.plans.rules import DEFAULT_RULES, LoadRules, utc_now
from starcellar.schemas import MISSING
from starcellar.session import build_session
from starcellar.sources.warehouse import Warehouse
from starcellar.streaming.landing import watch_landing
from starcellar.streaming.triggered import load_notified_files

_HELP = {
    "location": "the warehouse's folder",
    "landing": "the folder that the CSV files arrive in",
    "events": "the folder that holds the table upload_events",
    "cut_off": "the time from which on loads are undone, in ISO format without a zone",
    "target": "where to write; by default a new folder below spark.checkpoint.dir",
    "every": "keep running at this interval, such as '5 seconds', instead of stopping once caught up",
    "run_time": "the time to stamp on new rows, in ISO format without a zone; a real run defaults to now, in UTC",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starcellar").setLevel(logging.INFO)
    options.run(build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcellar", description="Load, check and analyse a sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")

    def add_command(
        name: str, doc_source: Callable, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_HELP[path_arg])
        return subparser

    load_parser = add_command("load", run_load, _run_load, "landing", "location")
    _add_rule_options(load_parser)
    for subparser in (
        load_parser,
        add_command("extract", extract, _run_extract, "landing", "location"),
    ):
        subparser.add_argument(
            "--run-time",
            type=_parse_run_time,
            default=utc_now(),
            help=_HELP["run_time"],
        )

    watch_parser = add_command(
        "watch", watch_landing, _run_watch, "landing", "location"
    )
    watch_parser.add_argument("--archive", help="the folder to move loaded files to")
    for subparser in (
        watch_parser,
        add_command(
            "follow", load_notified_files, _run_follow, "events", "landing", "location"
        ),
    ):
        subparser.add_argument("--every", help=_HELP["every"])
        _add_rule_options(subparser)

    for name, job in JOBS.items():
        _add_job_options(add_command(name, job, _run_job, "location"), job)
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dedup", choices=("drop_first", "keep_last"), default=DEFAULT_RULES.dedup
    )
    parser.add_argument("--match", choices=("any", "all"), default=DEFAULT_RULES.match)
    parser.add_argument(
        "--ignore-respellings",
        action="store_true",
        help="open no version for a respelled address",
    )
    parser.add_argument(
        "--keep-nulls",
        action="store_true",
        help="store unreadable measures as null instead of -1",
    )
    parser.add_argument(
        "--allow-oversized-prices",
        action="store_true",
        help="count such prices as unreadable",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each of the job's optional parameters as a command-line option."""
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, a few rows print",
    )
    converters = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        datetime | None: _parse_run_time,
    }
    for parameter in _get_optional_parameters(job):
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        if annotation is LoadRules:
            _add_rule_options(parser)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = _HELP.get(parameter.name, "by default %(default)s")
            parser.add_argument(
                flag,
                type=converters[annotation],
                default=parameter.default,
                help=help_text,
            )


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    if run_time.tzinfo:
        raise argparse.ArgumentTypeError("the warehouse's times have no zone")
    return run_time


def _build_load_rules(options: argparse.Namespace) -> LoadRules:
    return LoadRules(
        dedup=options.dedup,
        match=options.match,
        ignore_respellings=options.ignore_respellings,
        placeholder=None if options.keep_nulls else MISSING,
        fail_on_oversized_price=not options.allow_oversized_prices,
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    counts = run_load(
        spark,
        options.landing,
        options.location,
        options.run_time,
        _build_load_rules(options),
    ).counts
    for metric in METRICS:
        print(f"{metric}: {counts[metric]}")


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in extract(
        Warehouse(spark, options.location), options.landing, options.run_time
    ):
        print(name)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    watch_landing(
        spark,
        options.landing,
        options.location,
        options.archive,
        _build_load_rules(options),
        options.every,
    )


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    load_notified_files(
        spark,
        options.events,
        options.landing,
        options.location,
        _build_load_rules(options),
        options.every,
    ).show()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    kwargs = {
        parameter.name: (
            _build_load_rules(options)
            if parameter.annotation is LoadRules
            else getattr(options, parameter.name)
        )
        for parameter in _get_optional_parameters(job)
    }
    result_df = job(spark, options.location, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()

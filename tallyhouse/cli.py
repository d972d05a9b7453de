"""The command line. Exit status 0 means success, and 3 that the job ran but the data failed its checks."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from tallyhouse import commands
from tallyhouse.models.catalog import MARTS, MODELS
from tallyhouse.quality.monitors import RestampedSource
from tallyhouse.quality.suites import SUITES, select_checks
from tallyhouse.session import start_session
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.formats import SOURCE_FORMATS
from tallyhouse.sources.landing import RejectedBatch
from tallyhouse.sources.schemas import INPUTS, MARKETING_SPEND, RAW_TABLES
from tallyhouse.storage.warehouse import (
    FORMATS,
    PARTITION_GRAINS,
    MissingTable,
    Warehouse,
)

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is commands.report:
        try:
            options.parameters = _parse_report_params(
                commands.REPORTS[options.name], options.set
            )
        except ValueError as problem:
            parser.error(str(problem))
    if options.command is commands.build and options.checked and options.only:
        parser.error(
            "--checked builds everything, or what --from names; it does not go with --only"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run_time = options.run_time or datetime.now()
    settings = replace(
        options.settings, as_of=options.as_of or run_time.date(), run_time=run_time
    )
    warehouse = Warehouse(
        start_session(),
        options.warehouse,
        options.storage_format,
        options.grain,
        keep_versions=options.keep_versions,
    )
    try:
        return options.command(commands.Run(options, warehouse, settings)) or 0
    except RejectedBatch as problem:
        log.error("The batch was refused: %s", problem)
        return commands.EXIT_CHECKS_FAILED
    except (MissingTable, RestampedSource) as problem:
        log.error("%s", problem)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--warehouse", required=True, help="folder or URL of the warehouse"
    )
    shared.add_argument("--source-format", choices=SOURCE_FORMATS, default="parquet")
    shared.add_argument("--storage-format", choices=FORMATS, default="parquet")
    shared.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default="month",
        help="period that a partition covers",
    )
    shared.add_argument(
        "--run-time", type=datetime.fromisoformat, help="time of the run (default: now)"
    )
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="business date (default: that of the run)",
    )
    shared.add_argument(
        "--settings",
        type=_settings,
        default=DEFAULTS,
        help="TOML file of business thresholds",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.set_defaults(keep_versions=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable[[commands.Run], int | None], needs_source: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(function)
        added = subparsers.add_parser(
            function.__name__, parents=[shared], help=summary, description=summary
        )
        added.add_argument(
            "--source",
            required=needs_source,
            help="folder with a <table>.<format> for each source",
        )
        added.set_defaults(command=function)
        return added

    running = command(commands.daily, needs_source=True)
    running.add_argument(
        "--quarantine",
        action="store_true",
        help="set failing rows aside, and load only the rest",
    )
    command(commands.quarantine)
    for function in (commands.land, commands.merge):
        command(function, needs_source=True)
    for function in (
        commands.gate,
        commands.freshness,
        commands.verify,
        commands.views,
        commands.superseded,
    ):
        command(function)
    command(commands.seed).add_argument("file")
    command(commands.snapshot).add_argument(
        "--backfill", action="store_true", help="apply the archived extracts"
    )
    command(commands.update).add_argument(
        "--landed-before", type=datetime.fromisoformat, help="leave out later rows"
    )

    appending = command(commands.append)
    appending.add_argument(
        "table",
        choices=[table.name for table in (*RAW_TABLES, MARKETING_SPEND)],
        metavar="TABLE",
    )
    appending.add_argument("path", help="file or folder of the delivery")

    building = command(commands.build)
    scope = building.add_mutually_exclusive_group()
    scope.add_argument(
        "--only",
        nargs="+",
        choices=MARTS,
        metavar="MART",
        help="build just these marts",
    )
    scope.add_argument(
        "--from",
        dest="start",
        choices=[*INPUTS, *MODELS],
        metavar="MODEL",
        help="build its dependents",
    )
    building.add_argument(
        "--checked", action="store_true", help="skip whatever depends on a failed check"
    )

    checking = command(commands.check)
    checking.add_argument(
        "--store-failures",
        action="store_true",
        help="write failing rows to the audit schema",
    )
    selection = checking.add_mutually_exclusive_group()
    selection.add_argument("--suite", choices=SUITES)
    selection.add_argument(
        "--only",
        type=_selector,
        metavar="NAME",
        help="a check, a table or a kind of check",
    )

    streaming = command(commands.stream, needs_source=True)
    streaming.add_argument("name", choices=commands.STREAMS, metavar="NAME")
    _add_jobs_epilog(
        streaming, {name: job for name, (job, _) in commands.STREAMS.items()}
    )
    streaming.add_argument(
        "--every",
        help="keep running, with a batch this often (default: stop when drained)",
    )
    streaming.add_argument(
        "--keep-versions",
        type=int,
        help="free this run's files once so many batches have followed",
    )

    reporting = command(commands.report)
    querying = command(commands.sql)
    comparing = command(commands.compare)
    reporting.add_argument("name", choices=commands.REPORTS, metavar="NAME")
    _add_jobs_epilog(reporting, commands.REPORTS)
    reporting.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as days=7",
    )
    querying.add_argument("statement")
    comparing.add_argument("mart", choices=MARTS, metavar="MART")
    questions = (reporting, querying, command(commands.docs))
    for question in questions:
        question.add_argument(
            "--unpublished",
            action="store_true",
            help="read what was last built, checked or not",
        )
    for answering in (*questions, comparing):
        answering.add_argument(
            "--output",
            help="new folder for the whole result (default: show its first rows)",
        )
    return parser


def _add_jobs_epilog(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    """End the parser's help with what each of ``jobs`` does."""
    entries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(["NAME is one of:", *entries])


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as problem:
        raise argparse.ArgumentTypeError(problem) from problem


def _selector(name: str) -> str:
    if not select_checks(name):
        raise argparse.ArgumentTypeError(
            f"no check, checked table or kind of check is called {name}"
        )
    return name


def _parse_report_params(
    report: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """A report's optional parameters from ``name=value`` texts, each in the type of its default."""
    parameters = inspect.signature(report).parameters.values()
    types = {
        option.name: type(option.default)
        for option in parameters
        if option.default is not option.empty
    }
    texts = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := [name for name in texts if name not in types]:
        raise ValueError(
            f"{report.__name__} takes {', '.join(types) or 'no parameters'}, not {', '.join(unknown)}"
        )
    return {name: types[name](value) for name, value in texts.items()}

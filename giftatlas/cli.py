"""Command-line interface: ``giftatlas <job> --data <folder> [--output <folder>] [job options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from giftatlas.catalog import jobs
from giftatlas.operators.report import ReportOptions
from giftatlas.session import build_session
from giftatlas.sources.readers import TableLocations
from giftatlas.sources.tables import OutputTable

OPTION_TYPES = (str, int, float)
REPORT_OPTIONS = inspect.signature(ReportOptions.for_cycles).parameters
PREVIEW_ROWS = 20


def _parse_source(text: str) -> tuple[str, str]:
    table, separator, location = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected TABLE=LOCATION, got {text!r}")
    return table, location


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    """Add a subcommand with a flag for each keyword-only job parameter or report option of a supported type."""
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument(
        "--data", help="folder that holds <table>.parquet for each input table"
    )
    parser.add_argument(
        "--source",
        type=_parse_source,
        action="append",
        default=[],
        metavar="TABLE=LOCATION",
        help="read one table from another path, or from the catalog as table:<name>",
    )
    parser.add_argument(
        "--output", help="folder for the result; without it, the first rows are printed"
    )
    parameters = inspect.signature(job).parameters
    for option in (
        *parameters.values(),
        *(REPORT_OPTIONS.values() if "options" in parameters else ()),
    ):
        arg_type = (typing.get_args(option.annotation) or [option.annotation])[0]
        if (
            option.kind is option.KEYWORD_ONLY
            and option.name != "output"
            and arg_type in OPTION_TYPES
        ):
            flag = "--" + option.name.replace("_", "-")
            nargs = "+" if isinstance(option.default, tuple) else None
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=option.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and save or preview its result. Jobs with an ``output`` parameter write their own tables."""
    parser = argparse.ArgumentParser(
        prog="giftatlas", description="Donor research on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        _add_job_subcommand(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    job = jobs()[options.pop("job")]
    output = options.pop("output")
    data = TableLocations(options.pop("data"), dict(options.pop("source")))
    parameters = inspect.signature(job).parameters
    job_writes_output = "output" in parameters
    if "options" in parameters:
        options["options"] = ReportOptions.for_cycles(
            **{name: options.pop(name) for name in REPORT_OPTIONS}
        )

    spark = build_session()
    result_df = job(
        spark, data, **options, **({"output": output} if job_writes_output else {})
    )
    if not output:
        result_df.show(PREVIEW_ROWS)
    elif not job_writes_output:
        OutputTable(spark, output).replace(result_df)

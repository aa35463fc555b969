"""Load, check, profile and analyse a music catalogue with Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from linernotes.jobs import JOBS
from linernotes.plans.publishing import publish, publish_table, report_on_csv
from linernotes.session import build_session
from linernotes.sources.catalogue import get_table_path
from linernotes.sources.outputs import Table
from linernotes.sources.records import read_records
from linernotes.streaming.catalogue import land_csv_files


class UsageError(Exception):
    """Raised when arguments parse correctly but are invalid for the selected job."""


def _print_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters.values()
    arguments = ", ".join(
        str(param.replace(annotation=param.empty)) for param in parameters
    )
    print(f"{job.__module__}.{args.job}({arguments})\n\n{inspect.getdoc(job)}")


def _run_job(args: argparse.Namespace) -> None:
    job, options = JOBS[args.job], dict(args.set)
    signature = inspect.signature(job)
    if args.output:
        if "output" not in signature.parameters:
            raise UsageError(
                f"{args.job} keeps nothing of its own; use --save to store its rows"
            )
        options["output"] = args.output
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as error:
        raise UsageError(f"{args.job} {error}") from error

    spark = build_session()
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df = Table(spark, args.save).replace(result_df).read()
    result_df.show(args.show, truncate=40)


def _run_report(args: argparse.Namespace) -> None:
    spark = build_session()
    options = _get_publishing_options(args)
    summary = report_on_csv(
        spark, args.csv_path, args.output, args.expected_rows, **options
    )
    summary.show(truncate=False)


def _publish(args: argparse.Namespace) -> None:
    options = _get_publishing_options(args)
    results = publish_table(build_session(), args.tracks_path, args.output, **options)
    results.show(results.count(), truncate=False)


def _get_publishing_options(args: argparse.Namespace) -> dict:
    try:
        inspect.signature(publish).bind(None, None, args.output, **dict(args.set))
    except TypeError as error:
        raise UsageError(str(error)) from error
    return dict(args.set)


def _import_records(args: argparse.Namespace) -> None:
    records = read_records(build_session(), args.csv_path)
    records.write.parquet(get_table_path(args.data_dir, "export_records"))


def _run_landing(args: argparse.Namespace) -> None:
    land_csv_files(build_session(), args.csv_path, args.output)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=VALUE with a JSON value"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linernotes", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    def add_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_option,
            metavar="NAME=VALUE",
            help="a keyword argument of the job, such as k=20; may be repeated",
        )

    add_command("list", _print_jobs, "show every job and what it is for")

    describe_cmd = add_command(
        "describe", _describe_job, "explain the rows and options of one job"
    )
    describe_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )

    run_cmd = add_command("run", _run_job, "run one job on a folder of Parquet tables")
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run_cmd.add_argument(
        "data_dir", help="the folder that holds tracks.parquet and the other tables"
    )
    run_cmd.add_argument(
        "--output", help="where the job keeps its own tables, JSON, model or state"
    )
    run_cmd.add_argument(
        "--save", help="also store the rows that the job returns as a table here"
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, help="how many rows to print (default: 20)"
    )
    add_options(run_cmd)

    report_cmd = add_command(
        "report", _run_report, "write all profiles and reports for CSV files"
    )
    report_cmd.add_argument(
        "csv_path", help="a CSV file of listings, or a folder of them"
    )
    report_cmd.add_argument(
        "output", help="the folder for listings, profiles and results"
    )
    report_cmd.add_argument(
        "--expected-rows", type=int, help="stop unless this many rows are loaded"
    )
    add_options(report_cmd)

    publish_cmd = add_command(
        "publish", _publish, "write all profiles and reports for a Parquet table"
    )
    publish_cmd.add_argument("tracks_path", help="a Parquet file or folder of listings")
    publish_cmd.add_argument("output", help="the folder for profiles and results")
    add_options(publish_cmd)

    import_cmd = add_command(
        "import", _import_records, "cut CSV files of any size into raw records"
    )
    import_cmd.add_argument(
        "csv_path", help="a CSV file of listings, or a flat folder of them"
    )
    import_cmd.add_argument(
        "data_dir", help="a folder that does not yet hold export_records.parquet"
    )

    land_cmd = add_command(
        "land", _run_landing, "append the CSV files that are new in a folder to a table"
    )
    land_cmd.add_argument("csv_path", help="the folder in which CSV files arrive")
    land_cmd.add_argument(
        "output", help="the folder for the table and the record of landed files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    try:
        args.action(args)
    except UsageError as error:
        parser.error(str(error))

"""Clean, report on and audit the records of a public housing programme."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casario.catalog import get_all_queries, get_query_description
from casario.errors import InputError
from casario.jobs.cleaning import QUALITY_LOG, clean_folder
from casario.jobs.full_run import clean_and_publish
from casario.jobs.indicators import publish_indicators, publish_indicators_from_files
from casario.jobs.publishing import publish_extract
from casario.jobs.reports import run_sql_reports_job
from casario.jobs.scripts import execute_script
from casario.plans.reports import publish_payments_view
from casario.session import build_session
from casario.sources.csv import UTF_8
from casario.sources.outputs import OutputFormat, read_output, write_output
from casario.sources.storage import read_text_file
from casario.sources.tables import read_extract, register_temp_views

MAX_DISPLAY_ROWS = 30

# CLI flags and their argparse settings, keyed by destination parameter name.
_OPTIONS = {
    "today": (
        "--today",
        dict(type=date.fromisoformat, help="yyyy-mm-dd (default: today)"),
    ),
    "charset": (
        "--charset",
        dict(help="charset of CSV inputs, such as latin1 (default: UTF-8)"),
    ),
    "file_format": (
        "--format",
        dict(choices=["csv", "parquet"], help="of outputs (default: csv)"),
    ),
    "stop_after_cleaning": (
        "--stop-after-cleaning",
        dict(action="store_true", help="leave the indicators to the next run"),
    ),
    "output_dir": (
        "--output-dir",
        dict(help="where the job keeps its tables and its progress"),
    ),
    "every": (
        "--every",
        dict(help="keep a stream running at this interval, such as '5 minutes'"),
    ),
    "save_in": (
        "--save-in",
        dict(help="also write the whole result below this folder"),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    action = arguments.pop("action")
    if action is None:
        for name, query in sorted(get_all_queries().items()):
            print(f"{name}: {get_query_description(query)}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("casario").setLevel(logging.INFO)
    try:
        results = action(build_session(), **arguments)
        for df in results if isinstance(results, list) else [results]:
            df.show(MAX_DISPLAY_ROWS, truncate=40)
    except InputError as error:
        print(f"casario: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casario", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, action, summary: str, positionals: Sequence[str], options: Sequence[str]
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for positional in positionals:
            subparser.add_argument(positional)
        for option in options:
            flag, kwargs = _OPTIONS[option]
            subparser.add_argument(flag, dest=option, **kwargs)
        subparser.set_defaults(action=action)
        if "today" in options:
            subparser.set_defaults(today=date.today())

    dir_args = ["input_dir", "output_dir"]
    csv_options = ["charset", "file_format"]
    add_command(
        "clean",
        clean_folder,
        "clean the four raw tables and show the log",
        dir_args,
        csv_options,
    )
    add_command(
        "indicators",
        publish_indicators,
        "write the indicators beside a folder's cleaned tables",
        ["folder"],
        ["today", "file_format"],
    )
    add_command(
        "indicators-from-files",
        publish_indicators_from_files,
        "write the indicators of CSV files that were cleaned elsewhere",
        ["projects_path", "municipalities_path", "output_dir"],
        ["today", "file_format"],
    )
    add_command(
        "full-run",
        _handle_full_run,
        "clean and then write the indicators, resuming a stopped run",
        dir_args,
        ["today", *csv_options, "stop_after_cleaning"],
    )
    add_command(
        "reports",
        run_sql_reports_job,
        "write the five management reports",
        ["data_dir", "output_dir"],
        ["today", "charset", "file_format"],
    )
    add_command(
        "query",
        _handle_query,
        "run any query on a data folder",
        ["name", "data_dir"],
        ["today", "output_dir", "every", "save_in", "file_format"],
    )
    add_command(
        "sql",
        _handle_sql,
        "run a Spark SQL statement on the four raw tables and the payments view",
        ["statement", "data_dir"],
        ["charset", "save_in", "file_format"],
    )
    add_command(
        "script",
        _handle_script,
        "run a file of Spark SQL statements on the four raw tables and write every result",
        ["script_path", "data_dir", "output_dir"],
        ["today", *csv_options],
    )
    add_command(
        "publish",
        publish_extract,
        "store the four raw tables and the payments view in a namespace of the catalog",
        ["data_dir", "namespace"],
        ["output_dir"],
    )
    add_command("list", None, "list the queries and what they are for", [], [])
    return parser


def _handle_full_run(
    spark: SparkSession, output_dir: str, file_format: OutputFormat = "csv", **options
) -> DataFrame:
    clean_and_publish(spark, output_dir=output_dir, file_format=file_format, **options)
    return read_output(spark, output_dir, QUALITY_LOG, file_format, types={})


def _handle_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    today: date,
    save_in: str | None = None,
    file_format: OutputFormat = "csv",
    **options,
) -> DataFrame:
    query = get_all_queries().get(name)
    if query is None:
        raise InputError(f"There is no query {name}; 'casario list' names them all")
    query_params = inspect.signature(query).parameters
    if unsupported_flags := [
        _OPTIONS[option][0] for option in options if option not in query_params
    ]:
        raise InputError(f"{name} does not take {', '.join(unsupported_flags)}")
    if "today" in query_params:
        options["today"] = today
    result_df = query(spark, data_dir, **options)
    return write_output(result_df, save_in, name, file_format) if save_in else result_df


def _handle_sql(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    charset: str = UTF_8,
    save_in: str | None = None,
    file_format: OutputFormat = "csv",
) -> DataFrame:
    register_temp_views(read_extract(spark, data_dir, charset))
    publish_payments_view(spark.table("pagamentos"))
    result_df = spark.sql(statement)
    return (
        write_output(result_df, save_in, "consulta", file_format)
        if save_in
        else result_df
    )


def _handle_script(spark: SparkSession, script_path: str, **options) -> list[DataFrame]:
    script = read_text_file(spark, script_path)
    if script is None:
        raise InputError(f"{script_path} is absent")
    return list(execute_script(spark, script, **options).values())

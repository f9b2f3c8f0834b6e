"""Cleaning stage: reads the four raw tables and writes four cleaned tables and a quality log."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.errors import InputError
from casario.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean_beneficiaries,
    clean_extract,
    clean_payments,
    clean_projects,
)
from casario.operators.quality import (
    QualityCheck,
    get_all_checks,
    build_check_aggregates,
    explode_check_counts,
)
from casario.schema import CLEANED_TYPES, EXTRACT_TABLES, get_column_types
from casario.sources.csv import UTF_8
from casario.sources.outputs import OutputFormat, is_complete, read_output, write_output
from casario.sources.storage import (
    resolve_output_folder,
    output_path,
    join_path,
    read_text_file,
    create_scratch_folder,
    store,
    write_text_file,
)
from casario.sources.tables import read_with_source_columns, require_columns

QUALITY_LOG = "log_qualidade"

# A marker file next to the cleaned tables records whether they are consistent with each other.
# During an overwrite, some may be new and others stale even though each one is complete.
_CLEANING_MARKER_NAME = "_cleaning"
_STATUS_IN_PROGRESS = "in progress"
STATUS_FINISHED = "finished"


def get_cleaned_table_name(table: str) -> str:
    """Return the output name of the cleaned version of a table."""
    return f"{table}_tratados"


def clean_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    charset: str = UTF_8,
    file_format: OutputFormat = "csv",
    stamp: str = STATUS_FINISHED,
) -> DataFrame:
    """Clean the raw tables in `input_dir` into `output_dir`, then write and return the quality log.

    All inputs are validated before anything is overwritten. `charset` applies to CSV inputs.
    `stamp` is the marker value that `read_cleaning_marker` returns once all writes have succeeded.
    """
    readers = (
        partial(_read_validated_input, spark, input_dir, table, charset)
        for table in EXTRACT_TABLES
    )
    cleaned_tables = clean_extract(
        dict(zip(EXTRACT_TABLES, execute_concurrently(spark, readers)))
    )

    write_cleaning_marker(spark, output_dir, _STATUS_IN_PROGRESS)
    writers = (
        partial(_write_with_metrics, df, table, output_dir, file_format)
        for table, df in cleaned_tables.items()
    )
    counts = {
        check: n
        for metrics in execute_concurrently(spark, writers)
        for check, n in metrics.items()
    }
    log_entries = explode_check_counts(list(counts), lambda check: F.lit(counts[check]))
    log_df = spark.range(1, numPartitions=1).select(log_entries)
    written_log_df = write_output(log_df, output_dir, QUALITY_LOG, file_format)
    write_cleaning_marker(spark, output_dir, stamp)
    return written_log_df


def read_cleaned_table(
    spark: SparkSession, folder: str, table: str, file_format: OutputFormat = "csv"
) -> DataFrame:
    """Read a cleaned table with its column types. Raises `InputError` if cleaning is unfinished."""
    if (
        read_text_file(spark, join_path(folder, _CLEANING_MARKER_NAME))
        == _STATUS_IN_PROGRESS
    ):
        raise InputError(f"The cleaning of {folder} has not finished")
    column_types = get_column_types(table) | CLEANED_TYPES
    return read_output(
        spark, folder, get_cleaned_table_name(table), file_format, column_types
    )


def read_cleaning_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's cleaning marker, or None unless all four cleaned tables are complete."""
    if all(
        is_complete(spark, folder, get_cleaned_table_name(table))
        for table in EXTRACT_TABLES
    ):
        return read_text_file(spark, join_path(folder, _CLEANING_MARKER_NAME))
    return None


def write_cleaning_marker(spark: SparkSession, folder: str, stamp: str) -> None:
    """Overwrite the folder's cleaning marker with `stamp`."""
    write_text_file(spark, join_path(folder, _CLEANING_MARKER_NAME), stamp)


def export_csv(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Export the four tables in `data_dir` as CSV inputs, preserving their source columns."""

    def export_table(table: str) -> None:
        write_output(
            read_with_source_columns(spark, data_dir, table),
            csv_dir,
            f"{table}.csv",
            "csv",
        )

    execute_concurrently(
        spark, (partial(export_table, table) for table in EXTRACT_TABLES)
    )


def run_cleaning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the extract as CSV, clean those files into CSV tables and return the quality log."""
    csv_dir = create_scratch_folder(spark)
    export_csv(spark, data_dir, csv_dir)
    return clean_folder(spark, csv_dir, resolve_output_folder(spark, output_dir))


def run_clean_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the projects with dates parsed, conflicts flagged and transfers capped."""
    cleaned_df = clean_projects(_read_validated_input(spark, data_dir, "projetos"))
    return store(
        cleaned_df, output_path(spark, output_dir, get_cleaned_table_name("projetos"))
    )


def run_clean_beneficiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the beneficiaries with invalid CPFs flagged and income bands recomputed."""
    cleaned_df = clean_beneficiaries(
        _read_validated_input(spark, data_dir, "beneficiarios")
    )
    return store(
        cleaned_df,
        output_path(spark, output_dir, get_cleaned_table_name("beneficiarios")),
    )


def run_clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payments with their project's start date, flagging those dated before it."""
    payments_df = _read_validated_input(spark, data_dir, "pagamentos")
    cleaned_df = clean_payments(
        payments_df, _read_validated_input(spark, data_dir, "projetos")
    )
    return store(
        cleaned_df, output_path(spark, output_dir, get_cleaned_table_name("pagamentos"))
    )


def _read_validated_input(
    spark: SparkSession, input_dir: str, table: str, charset: str = UTF_8
) -> DataFrame:
    df = read_with_source_columns(spark, input_dir, table, charset)
    require_columns(df, REQUIRED_COLUMNS.get(table, ()), f"{table} in {input_dir}")
    return df


def _write_with_metrics(
    rows: DataFrame, table: str, output_dir: str, file_format: OutputFormat
) -> dict[QualityCheck, int | None]:
    """Write a cleaned table, observing quality metrics during the write to avoid a second pass."""
    aggregates = build_check_aggregates(get_all_checks(table), rows.columns)
    observation = Observation()
    observed_df = rows.observe(observation, *aggregates.values())
    write_output(observed_df, output_dir, get_cleaned_table_name(table), file_format)
    metrics = observation.get
    return {check: metrics[check.field] for check in aggregates}

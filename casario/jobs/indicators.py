"""Indicator stage: reads the cleaned tables and writes six indicator tables and one report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casario.concurrency import execute_concurrently
from casario.errors import InputError
from casario.jobs.cleaning import get_cleaned_table_name, read_cleaned_table
from casario.operators.cleaning import clean_projects
from casario.plans.indicators import (
    consolidated_report,
    build_indicator_tables,
    compute_shared_totals,
)
from casario.schema import get_cleaned_column_types
from casario.sources.csv import read_raw_csv, write_csv
from casario.sources.outputs import OutputFormat, write_output, write_outputs
from casario.sources.storage import (
    exists,
    materialize,
    resolve_output_folder,
    join_path,
    create_scratch_folder,
)
from casario.sources.tables import read_table, read_tables, require_columns
from casario.vocabulary import EXTRACT_DATE

FINAL_REPORT = "relatorio_final"

# Columns that the indicators require from each cleaned table.
INPUT_COLUMNS = {
    "projetos": (
        "id_projeto",
        "id_municipio",
        "nome_projeto",
        "programa",
        "modalidade",
        "situacao",
        "unidades_entregues",
        "valor_total",
        "valor_repassado",
        "dt_inicio",
        "dt_conclusao_prevista",
        "dt_conclusao_real",
    ),
    "municipios": ("id_municipio", "nome_municipio", "uf", "deficit_habitacional"),
}

# Tables with one row per group are sorted by their grouping key before being written.
_SORT_KEYS = {
    "indicador_a_eficiencia_uf": "uf",
    "indicador_b_modalidade": "modalidade",
    "indicador_c_deficit_vs_entregas": "uf",
}


def publish_indicators(
    spark: SparkSession, folder: str, today: date, file_format: OutputFormat = "csv"
) -> DataFrame:
    """Write the indicator tables next to the cleaned tables and return the written report."""

    def read_input(table: str) -> DataFrame:
        df = read_cleaned_table(spark, folder, table, file_format)
        require_columns(
            df, INPUT_COLUMNS[table], f"{get_cleaned_table_name(table)} in {folder}"
        )
        selected_df = df.select(*INPUT_COLUMNS[table])
        # Each input feeds six tables, so materialize CSV as Parquet to avoid re-parsing it.
        return materialize(selected_df) if file_format == "csv" else selected_df

    inputs = execute_concurrently(
        spark, (partial(read_input, table) for table in INPUT_COLUMNS)
    )
    return _write_indicators(*inputs, folder, today, file_format)


def publish_indicators_from_files(
    spark: SparkSession,
    projects_path: str,
    municipalities_path: str,
    output_dir: str,
    today: date,
    file_format: OutputFormat = "csv",
) -> DataFrame:
    """Like `publish_indicators`, but read externally cleaned CSV files or folders.

    Values are used as is, so transfers that exceed the contract value are not capped.
    """

    def read_input(table: str, path: str) -> DataFrame:
        if not exists(spark, path):
            raise InputError(f"{path} is absent")
        df = read_raw_csv(spark, path, get_cleaned_column_types(table))
        require_columns(df, INPUT_COLUMNS[table], path)
        return df.select(*INPUT_COLUMNS[table])

    paths = {"projetos": projects_path, "municipios": municipalities_path}
    inputs = execute_concurrently(
        spark, (partial(read_input, *entry) for entry in paths.items())
    )
    return _write_indicators(*inputs, output_dir, today, file_format)


def run_indicators_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Write cleaned projects and municipalities, publish all indicators and return the report."""
    folder = resolve_output_folder(spark, output_dir)
    projects, municipalities = read_tables(spark, data_dir, "projetos", "municipios")
    cleaned_tables = {
        "projetos": clean_projects(projects),
        "municipios": municipalities,
    }
    write_outputs(
        {get_cleaned_table_name(table): df for table, df in cleaned_tables.items()},
        folder,
        "csv",
    )
    return publish_indicators(spark, folder, today)


def run_indicators_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Export projects and municipalities as plain CSV and publish all indicators from the files."""
    csv_dir = create_scratch_folder(spark)

    def export_table(table: str) -> str:
        path = join_path(csv_dir, f"{get_cleaned_table_name(table)}.csv")
        write_csv(read_table(spark, data_dir, table), path, marked=False)
        return path

    paths = execute_concurrently(
        spark, (partial(export_table, table) for table in INPUT_COLUMNS)
    )
    return publish_indicators_from_files(
        spark, *paths, resolve_output_folder(spark, output_dir), today
    )


def _write_indicators(
    projects: DataFrame,
    municipalities: DataFrame,
    folder: str,
    today: date,
    file_format: OutputFormat,
) -> DataFrame:
    """Write the indicator tables, then build the report from the written data so they match."""
    # Each write is a separate action; materialize so five tables share one aggregation and join.
    totals_df = materialize(compute_shared_totals(projects, municipalities))
    tables = build_indicator_tables(projects, municipalities, today, totals_df)
    tables |= {
        name: tables[name].orderBy(column) for name, column in _SORT_KEYS.items()
    }
    written_tables = write_outputs(tables, folder, file_format)
    return write_output(
        consolidated_report(written_tables), folder, FINAL_REPORT, file_format
    )

"""End-to-end cleaning and indicators job that can resume from the cleaned tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.jobs.cleaning import (
    STATUS_FINISHED,
    clean_folder,
    read_cleaning_marker,
    export_csv,
    write_cleaning_marker,
)
from casario.jobs.indicators import FINAL_REPORT, publish_indicators
from casario.operators.controls import control_totals
from casario.schema import EXTRACT_TABLES, MONEY_TOTAL
from casario.sources.csv import UTF_8
from casario.sources.outputs import OutputFormat, read_output
from casario.sources.storage import resolve_output_folder, create_scratch_folder
from casario.sources.tables import locate_table
from casario.vocabulary import EXTRACT_DATE

logger = logging.getLogger(__name__)

# Maps each output of a full run to the column that is summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "municipios_tratados": "deficit_habitacional",
    "projetos_tratados": "valor_repassado",
    "beneficiarios_tratados": "renda_mensal",
    "pagamentos_tratados": "valor_pago",
    "indicador_a_eficiencia_uf": "total_projetos_concluidos",
    "indicador_b_top10_municipios": "valor_total",
    "indicador_b_modalidade": "valor_total",
    "indicador_b_resumo": None,
    "indicador_c_deficit_vs_entregas": "unidades_entregues",
    "indicador_d_risco_projetos": "valor_repassado",
    FINAL_REPORT: "valor_total",
}


def clean_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    today: date,
    charset: str = UTF_8,
    file_format: OutputFormat = "csv",
    stop_after_cleaning: bool = False,
) -> None:
    """Rebuild all outputs in `output_dir` from the raw tables in `input_dir`.

    Cleaning is skipped if a previous run cleaned the same files and then stopped, either because
    it failed or because `stop_after_cleaning` was set to allow a review of the quality log.
    """
    marker = f"cleaned {_fingerprint(spark, input_dir)} {charset} {file_format}"
    if read_cleaning_marker(spark, output_dir) == marker:
        logger.info("Going on from the cleaned tables in %s", output_dir)
    else:
        clean_folder(spark, input_dir, output_dir, charset, file_format, marker)
    if not stop_after_cleaning:
        publish_indicators(spark, output_dir, today, file_format)
        write_cleaning_marker(spark, output_dir, STATUS_FINISHED)


def compute_control_totals(
    spark: SparkSession, output_dir: str, file_format: OutputFormat = "csv"
) -> DataFrame:
    """Read all eleven outputs back from `output_dir` and compute their control totals."""
    column_types = {
        column: MONEY_TOTAL for column in CONTROL_TOTAL_COLUMNS.values() if column
    }
    readers = (
        partial(read_output, spark, output_dir, name, file_format, column_types)
        for name in CONTROL_TOTAL_COLUMNS
    )
    outputs = dict(zip(CONTROL_TOTAL_COLUMNS, execute_concurrently(spark, readers)))
    return control_totals(outputs, CONTROL_TOTAL_COLUMNS, "saida")


def run_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Export the extract as CSV, clean it, resume to write indicators and return control totals."""
    csv_dir = create_scratch_folder(spark)
    output_dir = resolve_output_folder(spark, output_dir)
    export_csv(spark, data_dir, csv_dir)
    clean_and_publish(spark, csv_dir, output_dir, today, stop_after_cleaning=True)
    clean_and_publish(spark, csv_dir, output_dir, today)
    return compute_control_totals(spark, output_dir)


def _fingerprint(spark: SparkSession, input_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    paths = [locate_table(spark, input_dir, table) for table in EXTRACT_TABLES]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

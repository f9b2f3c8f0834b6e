"""Per-file layout and data quality reports for the offices that submit files."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.charsets import DECLARED_LATIN_1, is_multibyte_utf8
from casario.functions.fields import split_fields
from casario.functions.numbers import zero_if_null
from casario.operators.cleaning import (
    AMOUNT_COLUMNS,
    DUPLICATE_COUNT_COLUMN,
    clean_beneficiaries,
    clean_projects,
    clean_payments_weighted,
)
from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.quality import (
    NULL_RULE,
    QualityCheck,
    get_all_checks,
    explode_check_counts,
)
from casario.schema import DELIVERED_TABLES, SCHEMAS
from casario.sources.deliveries import split_files, read_deliveries, get_typed_records
from casario.sources.storage import materialize
from casario.sources.tables import read_table


def audit_file_layouts(deliveries: DataFrame) -> DataFrame:
    """Check each file's header against its schema, its records' field counts and its charset.

    id_original is the first file with identical content, based on the SHA-256 digest.
    """
    columns_by_table = F.map_from_arrays(
        F.lit(list(DELIVERED_TABLES)),
        F.lit([SCHEMAS[table].names for table in DELIVERED_TABLES]),
    )
    expected_columns = F.coalesce(
        F.try_element_at(columns_by_table, "tabela"), F.array()
    )
    field_counts = F.transform("linhas", lambda record: F.size(split_fields(record)))

    def count_records(predicate: Callable[..., Column]) -> Column:
        return F.size(F.filter("larguras", predicate)).cast("bigint")

    header_field_count = F.size("colunas")
    is_declared_latin_1 = F.col("codificacao").eqNullSafe(DECLARED_LATIN_1)
    audits_df = materialize(
        split_files(deliveries)
        .withColumn("larguras", field_counts)
        .select(
            "id_remessa",
            "colunas",
            F.sort_array(F.array_except(expected_columns, "colunas")).alias(
                "colunas_ausentes"
            ),
            F.sort_array(F.array_except("colunas", expected_columns)).alias(
                "colunas_extras"
            ),
            count_records(lambda _, index: index > 0).alias("registros"),
            count_records(lambda field_count: field_count < header_field_count).alias(
                "registros_curtos"
            ),
            count_records(lambda field_count: field_count > header_field_count).alias(
                "registros_longos"
            ),
            (is_declared_latin_1 & is_multibyte_utf8(F.col("conteudo"))).alias(
                "charset_suspeito"
            ),
            F.sha2("conteudo", 256).alias("resumo"),
        )
    )
    originals_df = audits_df.groupBy("resumo").agg(
        F.min("id_remessa").alias("id_original")
    )
    return skew_safe_join(audits_df, originals_df, "resumo").drop("resumo")


def run_file_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered files for schema drift, ragged records, wrong charsets and duplicates."""
    return audit_file_layouts(read_deliveries(spark, data_dir))


def build_file_quality_log(deliveries: DataFrame, projects: DataFrame) -> DataFrame:
    """Build the quality log of each delivered file, as if it were cleaned in isolation."""
    records_by_table = {
        table: get_typed_records(deliveries, table) for table in DELIVERED_TABLES
    }
    payments_df = clean_payments_weighted(records_by_table["pagamentos"], projects)
    counts_df = union_by_name(
        [
            _counts_per_file("projetos", clean_projects(records_by_table["projetos"])),
            _counts_per_file(
                "beneficiarios", clean_beneficiaries(records_by_table["beneficiarios"])
            ),
            _counts_per_file("pagamentos", payments_df, F.col(DUPLICATE_COUNT_COLUMN)),
        ]
    )

    def has_column(col_name: str) -> Column:
        return F.array_contains("colunas", col_name)

    def get_reported_count(check: QualityCheck) -> Column:
        if check.rule == NULL_RULE:
            return zero_if_null(F.when(has_column(check.field), F.col(check.field)))
        if check.field == "flag_data_invalida":
            return F.when(has_column("dt_pagamento"), zero_if_null(check.field))
        return zero_if_null(check.field)

    checks = [check for table in DELIVERED_TABLES for check in get_all_checks(table)]
    has_amount_columns = reduce(and_, map(has_column, AMOUNT_COLUMNS))
    return (
        split_files(deliveries)
        .select("id_remessa", "tabela", "colunas")
        .join(counts_df, "id_remessa", "left")
        .select(
            "id_remessa",
            "colunas",
            F.col("tabela").alias("tipo"),
            explode_check_counts(checks, get_reported_count),
        )
        .where(F.col("tabela") == F.col("tipo"))
        .where(has_amount_columns | (F.col("campo") != "flag_inconsistencia_valor"))
        .drop("colunas", "tipo")
    )


def run_file_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged records and null keys in each delivered file."""
    projects = read_table(spark, data_dir, "projetos")
    return build_file_quality_log(read_deliveries(spark, data_dir), projects)


def _counts_per_file(
    table_name: str, cleaned_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    failure_counts = (
        F.sum(F.when(check.failed, weight)).alias(check.field)
        for check in get_all_checks(table_name)
    )
    return cleaned_df.groupBy("id_remessa").agg(*failure_counts)

"""Data quality audits of the extract: foreign keys, primary keys, column profiles and flags."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from casario.concurrency import execute_concurrently
from casario.functions.numbers import zero_if_null, percent, total
from casario.operators.cleaning import (
    DUPLICATE_COUNT_COLUMN,
    clean_extract,
    parse_dates,
    clean_payments_weighted,
)
from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.keys import known_projects, join_municipalities
from casario.operators.quality import get_flag_checks, get_null_key_checks, quality_log
from casario.schema import PARENT_TABLES, TEXT, get_id_column
from casario.sources.storage import materialize
from casario.sources.tables import read_extract


def run_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and the rows that cleaning would flag, without writing any table."""
    raw_tables = read_extract(spark, data_dir)
    payments_df = clean_payments_weighted(
        raw_tables["pagamentos"], raw_tables["projetos"]
    )
    return quality_log(clean_extract(raw_tables) | {"pagamentos": payments_df})


def run_null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null key fields of the cleaned tables, reading no other columns."""
    raw_tables = read_extract(spark, data_dir)
    # Cleaning affects keys only by parsing a payment's date and repeating the payment for each
    # duplicate of its project.
    project_counts_df = (
        raw_tables["projetos"]
        .groupBy("id_projeto")
        .agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))
    )
    payments_df = skew_safe_join(
        parse_dates(raw_tables["pagamentos"]),
        project_counts_df.where(F.col(DUPLICATE_COUNT_COLUMN) > 1),
        "id_projeto",
    )
    weighted_df = payments_df.withColumn(
        DUPLICATE_COUNT_COLUMN, F.coalesce(DUPLICATE_COUNT_COLUMN, F.lit(1))
    )
    return quality_log(raw_tables | {"pagamentos": weighted_df}, get_null_key_checks)


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, per foreign key, child rows a join would drop or duplicate, and childless parents."""
    return union_by_name(
        _audit_foreign_key(child, tables[child], tables[parent], get_id_column(parent))
        for child, parent in PARENT_TABLES.items()
    )


def run_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the referential integrity of the unenforced foreign keys between the tables."""
    return orphan_audit(read_extract(spark, data_dir))


def _audit_foreign_key(
    child_name: str, child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Audit a foreign key by counting both sides per key in one aggregation, avoiding a join."""
    keys_df = child_df.select(join_key, F.lit(True).alias("filho"))
    keys_df = keys_df.union(parent_df.select(join_key, F.lit(False)))
    key_counts_df = keys_df.groupBy(join_key).agg(
        F.count_if("filho").alias("filhos"), F.count_if(~F.col("filho")).alias("pais")
    )
    has_key = F.isnotnull(join_key)
    child_count = F.col("filhos")
    parent_count = F.col("pais")
    return key_counts_df.agg(
        F.lit(child_name).alias("tabela"),
        total(child_count).alias("linhas"),
        total(F.when(~has_key, child_count)).alias("chave_nula"),
        total(F.when(has_key & (parent_count == 0), child_count)).alias("orfas"),
        total(F.when(has_key & (parent_count > 1), child_count)).alias("ambiguas"),
        F.count_if(has_key & (parent_count == 0)).alias("ids_orfaos"),
        F.count_if(has_key & (child_count == 0)).alias("pais_sem_filhos"),
    )


def audit_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Return duplicate ids with their number of distinct versions and their conflicting columns."""
    spark = next(iter(tables.values())).sparkSession
    return union_by_name(
        execute_concurrently(
            spark, (partial(_find_duplicate_keys, *item) for item in tables.items())
        )
    )


def run_repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return audit_duplicate_keys(read_extract(spark, data_dir))


def _find_duplicate_keys(table_name: str, table: DataFrame) -> DataFrame:
    def has_conflict(col_name: str) -> Column:
        # Wrap the value in a struct so that null is compared like any other value.
        value = F.struct(col_name)
        return F.min(value) != F.max(value)

    id_col = get_id_column(table_name)
    # Find duplicate ids from the key column alone, so only their rows are shuffled in full.
    duplicate_ids_df = materialize(
        table.groupBy(id_col).count().where("count > 1").select(id_col)
    )
    conflicting_columns = [
        F.when(has_conflict(name), name)
        for name in sorted(table.columns)
        if name != id_col
    ]
    return (
        skew_safe_join(table, duplicate_ids_df, id_col, "left_semi")
        .groupBy(*table.columns)
        .count()
        .groupBy(F.lit(table_name).alias("tabela"), F.col(id_col).alias("id"))
        .agg(
            F.sum("count").alias("linhas"),
            F.count("*").alias("versoes"),
            F.array_compact(F.array(*conflicting_columns)).alias("campos_divergentes"),
        )
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, top frequency and max string length."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables to detect missing values, placeholders and skew."""
    return column_profile(read_extract(spark, data_dir))


def _profile_table(table_name: str, table: DataFrame) -> DataFrame:
    """Profile all columns in one scan by unpivoting them into one value column per data type."""
    fields = table.schema.fields
    data_types = dict.fromkeys([TEXT, *(field.dataType for field in fields)])
    value_cols = {
        data_type: f"valor_{index}" for index, data_type in enumerate(data_types)
    }

    def build_cell_struct(index: int, field: StructField) -> Column:
        values_by_type = dict.fromkeys(value_cols, F.lit(None)) | {
            field.dataType: F.col(field.name)
        }
        aliased_values = (
            value.alias(value_cols[data_type])
            for data_type, value in values_by_type.items()
        )
        return F.struct(F.lit(index).alias("coluna"), *aliased_values)

    cells = (build_cell_struct(index, field) for index, field in enumerate(fields))
    value_counts_df = (
        table.select(F.inline(F.array(*cells)))
        .groupBy("coluna", *value_cols.values())
        .count()
    )
    # Add one row with a null count per column, so that an empty table reports zeros.
    all_columns_df = table.sparkSession.range(len(fields), numPartitions=1).toDF(
        "coluna"
    )
    has_value = reduce(or_, map(F.isnotnull, value_cols.values()))
    return (
        union_by_name([value_counts_df, all_columns_df])
        .groupBy("coluna")
        .agg(
            F.lit(table_name).alias("tabela"),
            F.lit(table.columns)[F.col("coluna")].alias("campo"),
            total("count").alias("linhas"),
            total(F.when(~has_value, F.col("count"))).alias("nulos"),
            F.count_if(has_value).alias("distintos"),
            zero_if_null(F.max(F.when(has_value, F.col("count")))).alias(
                "maior_frequencia"
            ),
            F.max(F.length(value_cols[TEXT])).alias("maior_comprimento"),
        )
        .drop("coluna")
    )


def quality_by_state(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the rate of each cleaning flag per state; uf is null where the state is unknown."""
    cleaned_tables = clean_extract(tables)
    payments_df = clean_payments_weighted(tables["pagamentos"], tables["projetos"])
    by_project_df = union_by_name(
        [
            _count_flags(
                "beneficiarios", cleaned_tables["beneficiarios"], "id_projeto", F.lit(1)
            ),
            _count_flags(
                "pagamentos", payments_df, "id_projeto", F.col(DUPLICATE_COUNT_COLUMN)
            ),
        ]
    )
    project_locations_df = known_projects(tables["projetos"], "id_municipio")
    by_municipality_df = union_by_name(
        [
            _count_flags(
                "projetos", cleaned_tables["projetos"], "id_municipio", F.lit(1)
            ),
            by_project_df.join(project_locations_df, "id_projeto", "left"),
        ]
    )
    return (
        join_municipalities(by_municipality_df, tables["municipios"], "uf")
        .select("uf", F.inline("contagens"))
        .groupBy("campo", "uf")
        .agg(F.sum("linhas").alias("linhas"), total("sinalizadas").alias("sinalizadas"))
        .withColumn("percentual", percent("sinalizadas", "linhas"))
    )


def run_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which states the flagged records come from."""
    return quality_by_state(read_extract(spark, data_dir))


def _count_flags(
    table: str, cleaned_df: DataFrame, group_key: str, weight: Column
) -> DataFrame:
    """Return one row per `group_key` value, with total and flagged row counts for each flag."""
    counts = (
        F.struct(
            F.lit(check.field).alias("campo"),
            F.sum(weight).alias("linhas"),
            F.sum(F.when(check.failed, weight)).alias("sinalizadas"),
        )
        for check in get_flag_checks(table)
    )
    return cleaned_df.groupBy(group_key).agg(F.array(*counts).alias("contagens"))

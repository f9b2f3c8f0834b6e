"""Data quality issues that the cleaning rules do not flag, to be reported to data providers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.functions.charsets import fix_mojibake
from casario.functions.dates import MICROS_PER_HOUR, parse_strict_date, to_utc_date
from casario.functions.fields import strip
from casario.operators.cleaning import parse_dates
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import skew_safe_join, union_by_name
from casario.sources.tables import read_extract, read_table, read_tables
from casario.vocabulary import COMPLETED

# Columns that reports group or filter by, and therefore compare by exact match.
CATEGORICAL_COLUMNS = (
    "uf",
    "programa",
    "modalidade",
    "tipologia",
    "situacao",
    "sexo",
    "etapa",
    "status_pagamento",
)

# A longer schedule indicates a placeholder due date.
MAX_SCHEDULE_DAYS = 10 * 365


def find_label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, accents, padding or mojibake.

    Labels are compared within their column. Reports treat each variant as a separate group, and a
    filter on the canonical label misses its rows.
    """
    label_counts_df = _count_values(tables, lambda name: name in CATEGORICAL_COLUMNS)
    normalized_label = F.collate(strip(fix_mojibake(F.col("valor"))), "UNICODE_CI_AI")
    # Each window partition holds the distinct spellings of one label, not its rows.
    frequency_window = Window.partitionBy("tabela", "campo", "sentido").orderBy(
        F.desc("linhas"), "valor"
    )
    return (
        label_counts_df.withColumn("sentido", normalized_label)
        .withColumn("valor_usual", F.first("valor").over(frequency_window))
        .where(F.col("valor") != F.col("valor_usual"))
        .select("tabela", "campo", "valor", "valor_usual", "linhas")
    )


def canonicalize_labels(
    df: DataFrame, table_name: str, variants_df: DataFrame
) -> DataFrame:
    """Replace each variant found by `find_label_variants` with its canonical spelling."""
    for col_name in filter(CATEGORICAL_COLUMNS.__contains__, df.columns):
        mapping_df = variants_df.where(
            (F.col("tabela") == table_name) & (F.col("campo") == col_name)
        )
        df = skew_safe_join(
            df,
            mapping_df.select(F.col("valor").alias(col_name), "valor_usual"),
            col_name,
        )
        df = df.withColumn(col_name, F.coalesce("valor_usual", col_name)).drop(
            "valor_usual"
        )
    return df


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List label variants with their canonical spelling and the number of affected rows."""
    return find_label_variants(read_extract(spark, data_dir))


def find_unparseable_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Count unparseable dates by column and failure reason, with the most frequent example."""
    value_counts_df = _count_values(tables, lambda name: name.startswith("dt_"))
    raw_value = F.col("valor")
    failure_reason = (
        F.when(F.trim(raw_value) == "", "vazia")
        .when(raw_value.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), "dia_inexistente")
        .when(raw_value.rlike(r"\d"), "outro_formato")
        .otherwise("texto")
    )
    most_frequent_value = F.min_by(raw_value, F.struct(-F.col("linhas"), raw_value))
    return (
        with_column_no_pushdown(value_counts_df, "dia", parse_strict_date(raw_value))
        .where(F.isnull("dia"))
        .groupBy("tabela", "campo", failure_reason.alias("motivo"))
        .agg(F.sum("linhas").alias("linhas"), most_frequent_value.alias("exemplo"))
    )


def run_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates become null when parsed, and why."""
    return find_unparseable_dates(read_extract(spark, data_dir))


def find_implausible_projects(projects: DataFrame) -> DataFrame:
    """Find project rows with inconsistent values, returning one row per failed check."""
    start_date, due_date, end_date = map(
        F.col, ("dt_inicio", "dt_conclusao_prevista", "dt_conclusao_real")
    )
    planned_units = F.col("unidades_previstas")
    delivered_units = F.col("unidades_entregues")
    is_completed = F.col("situacao") == COMPLETED
    failure_conditions = {
        "fim_antes_do_inicio": end_date < start_date,
        "prazo_improvavel": ~F.datediff(due_date, start_date).between(
            0, MAX_SCHEDULE_DAYS
        ),
        "concluido_sem_data": is_completed & end_date.isNull(),
        "concluido_sem_entregas": is_completed & (delivered_units == 0),
        "entregas_acima_do_previsto": delivered_units > planned_units,
        "sem_unidades": planned_units <= 0,
        "sem_valor": F.col("valor_total") <= 0,
    }
    failed_check = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return (
        parse_dates(projects)
        .select(
            "id_projeto", "id_municipio", "nome_projeto", failed_check.alias("problema")
        )
        .dropna(subset="problema")
    )


def run_implausible_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List projects with implausible dates, unit counts or values, which distort the indicators."""
    return find_implausible_projects(read_table(spark, data_dir, "projetos"))


def summarize_feed_delays(revisions: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize distinct changes, redeliveries and arrival delays per change feed and UTC month."""

    def count_change_copies(
        feed_df: DataFrame, table_name: str, id_col: str, event_time_col: str
    ) -> DataFrame:
        delay_micros = F.unix_micros("recebido_em") - F.unix_micros(event_time_col)
        return feed_df.groupBy(
            F.lit(table_name).alias("tabela"),
            F.col(id_col).alias("numero"),
            F.trunc(to_utc_date(F.col(event_time_col)), "month").alias("mes"),
            (delay_micros / MICROS_PER_HOUR).alias("horas"),
        ).count()

    delay_hours = F.col("horas")
    return (
        count_change_copies(revisions, "projetos_revisoes", "id_revisao", "revisado_em")
        .union(
            count_change_copies(
                events, "pagamentos_eventos", "id_evento", "ocorrido_em"
            )
        )
        .groupBy("tabela", "mes")
        .agg(
            F.count("*").alias("mudancas"),
            F.sum(F.col("count") - 1).alias("reenvios"),
            F.count_if(delay_hours > 1).alias("apos_uma_hora"),
            F.count_if(delay_hours > 24).alias("apos_um_dia"),
            F.count_if(delay_hours > 7 * 24).alias("apos_uma_semana"),
            F.max(delay_hours).alias("maior_atraso_horas"),
        )
    )


def run_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change feed latency, to show how long to wait for late data before closing a month."""
    return summarize_feed_delays(
        *read_tables(spark, data_dir, "projetos_revisoes", "pagamentos_eventos")
    )


def _count_values(
    tables: dict[str, DataFrame], column_filter: Callable[[str], bool]
) -> DataFrame:
    """Count rows per non-null value of the selected string columns, so each is checked once."""
    unpivoted_df = union_by_name(
        df.unpivot(F.lit(name).alias("tabela"), columns, "campo", "valor")
        for name, df in tables.items()
        if (columns := list(filter(column_filter, df.columns)))
    )
    return (
        unpivoted_df.where(F.isnotnull("valor"))
        .groupBy("tabela", "campo", "valor")
        .agg(F.count("*").alias("linhas"))
    )

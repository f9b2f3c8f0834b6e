"""Upsert records from delivered files into the register, keeping the latest record per id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.operators.controls import control_totals_by_disposition
from casario.operators.joins import skew_safe_join, union_by_name
from casario.schema import DELIVERED_TABLES, get_column_types, get_id_column
from casario.sources.deliveries import (
    parse_delivery_records,
    read_deliveries,
    filter_overflow_records,
)
from casario.sources.outputs import write_output, write_outputs
from casario.sources.storage import materialize, resolve_separate_output_folder
from casario.sources.tables import read_table

_RETAINED_STATUSES = ("mantida", "atualizada", "inserida")


def flag_resent_files(deliveries: DataFrame) -> DataFrame:
    """Return each file's id, arrival time and whether it duplicates an earlier file (`reenviada`)."""
    fingerprint = F.struct("tabela", "codificacao", F.sha2("conteudo", 256)).alias(
        "identidade"
    )
    files = materialize(deliveries.select("id_remessa", "recebido_em", fingerprint))
    arrival_order = F.struct("recebido_em", "id_remessa")
    first_arrivals = files.groupBy("identidade").agg(
        F.min(arrival_order).alias("primeira")
    )
    return skew_safe_join(files, first_arrivals, "identidade", "inner").select(
        "id_remessa",
        "recebido_em",
        (arrival_order != F.col("primeira")).alias("reenviada"),
    )


def assign_merge_status(
    records: DataFrame, files: DataFrame, register: DataFrame, key: str
) -> DataFrame:
    """Return the delivered records and existing register rows with a merge status in `destino`."""
    records = skew_safe_join(records, files, "id_remessa", "inner")
    record_order = F.struct("recebido_em", "id_remessa", "numero")
    existing_keys = (
        register.select(key).distinct().withColumn("registrada", F.lit(True))
    )
    latest_per_key = materialize(
        records.where(~F.col("reenviada"))
        .groupBy(key)
        .agg(F.max(record_order).alias("ultima"))
        .join(existing_keys, key, "left")
    )
    incoming_status = (
        F.when(F.col("reenviada"), "reenviada")
        .when(F.isnull(key), "sem_id")
        .when(record_order != F.col("ultima"), "superada")
        .when(F.col("registrada"), "atualizada")
        .otherwise("inserida")
    )
    existing_status = F.when(F.isnull("ultima"), "mantida").otherwise("substituida")
    with_status = (
        skew_safe_join(rows, latest_per_key, key).withColumn("destino", status)
        for rows, status in ((register, existing_status), (records, incoming_status))
    )
    return union_by_name(with_status).select(
        *register.columns, "id_remessa", "numero", "destino"
    )


def run_merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all delivered records into the raw tables, tracking each record's source file.

    The output uses the data folder layout, so cleaning and every other job can read it.
    """
    folder = resolve_separate_output_folder(spark, output_dir, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    files = flag_resent_files(deliveries)

    def merge_table(table: str) -> DataFrame:
        parsed = parse_delivery_records(
            deliveries, table, get_column_types(table)
        ).drop("extras", "colunas")
        parsed = materialize(parsed)
        register = read_table(spark, data_dir, table)
        records = parsed.where(F.isnull("registro"))
        with_status = materialize(
            assign_merge_status(records, files, register, get_id_column(table))
        )
        status = F.col("destino")
        outputs = {
            f"{table}.parquet": with_status.where(
                status.isin(*_RETAINED_STATUSES)
            ).drop("numero", "destino"),
            f"{table}_sem_id": with_status.where(status == "sem_id").drop("destino"),
            f"{table}_quarentena": filter_overflow_records(parsed),
        }
        write_outputs(outputs, folder, "parquet")
        return control_totals_by_disposition(with_status, table)

    write_output(
        read_table(spark, data_dir, "municipios"),
        folder,
        "municipios.parquet",
        "parquet",
    )
    return union_by_name(
        execute_concurrently(
            spark, (partial(merge_table, table) for table in DELIVERED_TABLES)
        )
    )

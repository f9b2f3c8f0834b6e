"""Repair mojibake (UTF-8 text decoded as Latin-1) so that accented labels match again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.charsets import is_mojibake, fix_mojibake
from casario.operators.joins import union_by_name
from casario.sources.outputs import write_outputs
from casario.sources.storage import resolve_separate_output_folder
from casario.sources.tables import read_extract


def repair_table(table: DataFrame) -> DataFrame:
    """Fix mojibake in every string column, leaving all other values unchanged."""
    return table.withColumns(
        {name: fix_mojibake(F.col(name)) for name in _get_string_columns(table)}
    )


def find_mojibake_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each distinct mojibake value by table and column, with its fix and row count."""
    unpivoted = union_by_name(
        rows.unpivot(
            F.lit(name).alias("tabela"),
            _get_string_columns(rows),
            "campo",
            "valor_original",
        )
        for name, rows in tables.items()
    )
    value = F.col("valor_original")
    return (
        unpivoted.where(is_mojibake(value))
        .groupBy("tabela", "campo", value)
        .count()
        .select(
            "tabela",
            "campo",
            value,
            fix_mojibake(value).alias("valor_corrigido"),
            F.col("count").alias("linhas"),
        )
    )


def run_repair_garbled_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the extract with mojibake fixed, and return the repaired values.

    The output uses the data folder layout, so every other job can read it.
    """
    folder = resolve_separate_output_folder(spark, output_dir, data_dir)
    tables = read_extract(spark, data_dir)
    repaired = {f"{name}.parquet": repair_table(rows) for name, rows in tables.items()}
    write_outputs(repaired, folder, "parquet")
    return find_mojibake_values(tables)


def _get_string_columns(table: DataFrame) -> list[str]:
    return [name for name, dtype in table.dtypes if dtype == "string"]

"""Parse CSV files delivered by local offices, stored one per row in the remessas table.

Each file has its own charset, header and column order, while Spark's CSV reader applies a single
schema to all its input. The files are therefore parsed with column expressions instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from casario.functions.charsets import decode_file
from casario.functions.fields import (
    extract_first_record,
    parse_header_names,
    replace_null_tokens,
    parse_field,
    extract_plain_number,
    split_fields,
    split_records,
)
from casario.operators.columns import with_column_no_pushdown
from casario.schema import get_cleaned_column_types
from casario.sources.storage import estimate_size_bytes
from casario.sources.tables import read_table

# Below this input size per core, a scan leaves some cores idle.
_BYTES_PER_CORE = 128 * 2**20


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of delivered files from a data folder.

    Parsing the files costs far more than reading them, so the table is repartitioned first if it
    is too small to keep all cores busy.
    """
    deliveries = read_table(spark, data_dir, "remessas")
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(deliveries) < num_cores * _BYTES_PER_CORE:
        return deliveries.repartition(num_cores, "id_remessa")
    return deliveries


def split_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's header names (colunas) and its records, header first (linhas)."""
    text = F.col("texto")
    return (
        deliveries.withColumn(
            "texto", decode_file(F.col("conteudo"), F.col("codificacao"))
        )
        .withColumns(
            {"cabecalho": extract_first_record(text), "linhas": split_records(text)}
        )
        .withColumn("colunas", parse_header_names(F.col("cabecalho")))
        .drop("texto", "cabecalho")
    )


def get_overflow_records(deliveries: DataFrame) -> DataFrame:
    """Return records with more fields than their header. The extra field cannot be identified."""
    return (
        _explode_records(split_files(deliveries))
        .where(_has_overflow_fields())
        .select("id_remessa", "tabela", "numero", "registro")
    )


def get_typed_records(deliveries: DataFrame, table: str) -> DataFrame:
    """Return a table's delivered records, cast by header name, excluding overflow records.

    Columns missing from a file or a short record are null. After id_remessa and the table's
    columns come two that cost nothing when dropped: `extras`, the unknown fields as sorted
    ``name=value`` entries, and `colunas`, the file's header.
    """
    return filter_typed_records(
        parse_delivery_records(deliveries, table, get_cleaned_column_types(table))
    )


def filter_typed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records from the output of `parse_delivery_records`."""
    return parsed_df.where(F.isnull("registro")).drop("tabela", "numero", "registro")


def filter_overflow_records(parsed_df: DataFrame) -> DataFrame:
    """Return the overflow records from the output of `parse_delivery_records`."""
    return parsed_df.where(F.isnotnull("registro")).select(
        "id_remessa", "tabela", "numero", "registro"
    )


def parse_delivery_records(
    deliveries: DataFrame, table: str, types: dict[str, DataType]
) -> DataFrame:
    """Return typed and overflow records together, so a job that needs both parses each file once.

    Each record has its position in the file (numero). Overflow records keep their text (registro).
    """
    # Resolve positions once per file. A missing column gets index -1, which always yields null.
    positions = F.transform(
        F.lit(list(types)), lambda name: F.array_position("colunas", name) - 1
    )
    files = split_files(deliveries.where(F.col("tabela") == table))
    records = _explode_records(
        files.withColumn("lugares", positions.cast("array<int>"))
    )
    values = F.transform(
        "lugares", lambda position: replace_null_tokens(F.get("campos", position))
    )

    def parse_value(index: int, data_type: DataType) -> Column:
        text = F.get("valores", index)
        return parse_field(
            extract_plain_number(text) if isinstance(data_type, NumericType) else text,
            data_type,
        )

    return records.withColumn("valores", values).select(
        "id_remessa",
        *(
            parse_value(index, data_type).alias(name)
            for index, (name, data_type) in enumerate(types.items())
        ),
        _collect_unknown_fields(list(types)).alias("extras"),
        "colunas",
        "tabela",
        "numero",
        F.when(_has_overflow_fields(), F.col("registro")).alias("registro"),
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with its position, raw text and fields."""
    # Unlike a plain explode, an outer explode adds no inferred filter that would re-split each file.
    records = files.withColumn("largura", F.size("colunas")).select(
        "*", F.posexplode_outer("linhas").alias("numero", "registro")
    )
    return with_column_no_pushdown(
        records.where("numero > 0"), "campos", split_fields(F.col("registro"))
    )


def _has_overflow_fields() -> Column:
    return F.size("campos") > F.col("largura")


def _collect_unknown_fields(known_columns: list[str]) -> Column:
    def format_entry(name: Column, field: Column) -> Column:
        return F.when(
            ~name.isin(known_columns),
            F.concat(name, F.lit("="), replace_null_tokens(field)),
        )

    return F.sort_array(F.array_compact(F.zip_with("colunas", "campos", format_entry)))

"""Read input tables, stored in a data folder as ``<table>.parquet`` or ``<table>.csv``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from casario.errors import InputError
from casario.schema import EXTRACT_TABLES, SCHEMAS, get_column_types
from casario.sources.csv import UTF_8, read_raw_csv
from casario.sources.storage import exists, join_path


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise an `InputError` naming the source and its missing columns, if there are any."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise InputError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of the table's file or folder, preferring Parquet if both formats exist."""
    for extension in ("parquet", "csv"):
        path = join_path(data_dir, f"{table}.{extension}")
        if exists(spark, path):
            return path
    raise InputError(f"{data_dir} holds neither {table}.parquet nor {table}.csv")


def read_with_source_columns(
    spark: SparkSession, data_dir: str, table: str, charset: str = UTF_8
) -> DataFrame:
    """Read a table with its source columns, keeping unknown ones and not adding missing ones."""
    path = locate_table(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_raw_csv(spark, path, get_column_types(table), charset)
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, table: str, charset: str = UTF_8
) -> DataFrame:
    """Read a table with exactly its declared schema, filling missing columns with null."""
    path = locate_table(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_raw_csv(spark, path, get_column_types(table), charset).to(
            SCHEMAS[table]
        )
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read each named table with `read_table`, in order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_extract(
    spark: SparkSession, data_dir: str, charset: str = UTF_8
) -> dict[str, DataFrame]:
    """Read the four extract tables, keyed by name."""
    return {
        table: read_table(spark, data_dir, table, charset) for table in EXTRACT_TABLES
    }


def register_temp_views(tables: dict[str, DataFrame]) -> None:
    """Register each table under its name as a temporary view for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

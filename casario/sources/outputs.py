"""Read and write output tables: CSV for people and spreadsheets, Parquet for downstream jobs."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from casario.concurrency import execute_concurrently
from casario.errors import InputError
from casario.sources.csv import read_written_csv, write_csv
from casario.sources.storage import SUCCESS_MARKER, exists, join_path, store

OutputFormat = Literal["csv", "parquet"]

_WRITERS = {"csv": write_csv, "parquet": store}


def write_output(
    rows: DataFrame, folder: str, name: str, file_format: OutputFormat
) -> DataFrame:
    """Overwrite the named table in the folder and return it read back from storage."""
    return _WRITERS[file_format](rows, join_path(folder, name))


def write_outputs(
    tables: dict[str, DataFrame], folder: str, file_format: OutputFormat
) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_output`."""
    spark = next(iter(tables.values())).sparkSession
    writers = (
        partial(write_output, tables[name], folder, name, file_format)
        for name in tables
    )
    return dict(zip(tables, execute_concurrently(spark, writers)))


def is_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table has a ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, name, SUCCESS_MARKER))


def read_output(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: OutputFormat,
    types: dict[str, DataType],
) -> DataFrame:
    """Read a fully written table. `types` restores the column types that CSV does not preserve."""
    path = join_path(folder, name)
    if not is_complete(spark, folder, name):
        raise InputError(f"{path} is absent or was not written to its end")
    if file_format == "csv":
        return read_written_csv(spark, path, types)
    return spark.read.parquet(path)

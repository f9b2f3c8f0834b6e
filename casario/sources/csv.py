"""Read and write CSV with a header row. A path may be one file or a folder sharing one header."""

import codecs
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from casario.errors import InputError
from casario.functions.charsets import BYTE_ORDER_MARK, LATIN_1
from casario.functions.fields import (
    parse_header_names,
    replace_null_tokens,
    parse_field,
    split_fields,
)
from casario.operators.columns import with_column_no_pushdown
from casario.schema import TEXT
from casario.sources.records import merge_record_fragments, read_records
from casario.sources.storage import SUCCESS_MARKER_OPTIONS, materialize

UTF_8 = "UTF-8"

# Each output file is read back by a single task, so keep the files small.
RECORDS_PER_FILE = 250_000

# Quotes inside a field are escaped by doubling, and a backslash is an ordinary character.
_CSV_OPTIONS = {"header": True, "escape": '"'}

# Spark writes null as an empty field and an empty string as "", but reads both back as null unless
# nullValue is overridden. This marker uses Unicode non-characters, so it never matches real data.
_UNUSED_NULL_MARKER = "\uffff\ufffe\uffff"

# Supported input charsets, mapping Python codec names to Spark charset names.
_CHARSETS = {
    "utf-8": UTF_8,
    "utf-8-sig": UTF_8,
    "iso8859-1": LATIN_1,
    "ascii": "US-ASCII",
}


def read_raw_csv(
    spark: SparkSession, path: str, types: dict[str, DataType], charset: str = UTF_8
) -> DataFrame:
    """Read external CSV, normalizing headers and null tokens and casting columns by name.

    Columns missing from `types` remain strings, and missing trailing fields are null. The files
    are parsed once and materialized in the shared folder. Extra fields, unclosed quotes and
    mismatched headers raise an `InputError`, since continuing would drop or misalign
    values.
    """
    charset = _to_spark_charset(charset)
    header_df = spark.read.csv(path, encoding=charset, multiLine=True, **_CSV_OPTIONS)
    column_names = normalize_headers(header_df).columns
    header_hashes = set()

    def parse_and_validate(records: DataFrame) -> tuple[DataFrame, int]:
        parsed_df, metrics = _write_parsed_fields(
            records, {name: types.get(name, TEXT) for name in column_names}
        )
        header_hashes.update(metrics["headers"])
        if len(header_hashes) > 1:
            raise InputError(f"A header does not conform to the others in {path}")
        if metrics["surplus"]:
            raise InputError(
                f"{path} has {metrics['surplus']} record(s) with more fields than its header,"
                f" such as {metrics['example']!r}"
            )
        return parsed_df, metrics["parts"]

    parsed_df, fragment_count = parse_and_validate(read_records(spark, path, charset))
    if fragment_count:
        parsed_df = parsed_df.union(
            parse_and_validate(
                merge_record_fragments(parsed_df.where(F.isnotnull("part")))
            )[0]
        )
    data_df = parsed_df.where(F.isnull("part") & ~F.col("is_header"))
    return data_df.drop("record", "is_header", "part").toDF(*column_names)


def read_written_csv(
    spark: SparkSession, path: str, types: dict[str, DataType]
) -> DataFrame:
    """Read `write_csv` output, casting columns by name. Strings such as ``NA`` are preserved."""
    return _cast_columns(_read_csv_verbatim(spark, path), types)


def write_csv(rows: DataFrame, path: str, marked: bool = True) -> DataFrame:
    """Overwrite a folder with UTF-8 CSV files, including headers, and return the rows read back.

    Whitespace, quotes and line breaks are preserved. Sorted rows stay sorted in file name order.
    `marked` controls whether the ``_SUCCESS`` marker is written.
    """
    marker_options = dict.fromkeys(SUCCESS_MARKER_OPTIONS, marked)
    rows.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **marker_options).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return _read_csv_verbatim(rows.sparkSession, path, rows.schema)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores.

    If names collide, the first column keeps the name and the others get a numeric suffix.
    """
    name_counts: Counter[str] = Counter()
    names = []
    for column in _restore_header_names(df.columns):
        name = (
            column.removeprefix(BYTE_ORDER_MARK)
            .strip('"')
            .strip()
            .lower()
            .replace(" ", "_")
        )
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return df.toDF(*names)


def _write_parsed_fields(
    records: DataFrame, types: dict[str, DataType]
) -> tuple[DataFrame, dict]:
    """Materialize records as typed fields and fragments as text; also return observed metrics."""
    is_complete = F.isnull("part")
    text = F.rtrim("record", F.lit("\r\n"))
    has_overflow = is_complete & (F.size("fields") > len(types))
    header_hash = F.when(
        is_complete & F.col("is_header"), F.xxhash64(parse_header_names(text))
    )
    observation = Observation()
    observed_df = with_column_no_pushdown(
        records, "fields", split_fields(text)
    ).observe(
        observation,
        F.count("part").alias("parts"),
        F.count_if(has_overflow).alias("surplus"),
        F.min(F.when(has_overflow, F.left(text, F.lit(200)))).alias("example"),
        F.min(header_hash).alias("one_header"),
        F.max(header_hash).alias("other_header"),
    )
    fields = (
        parse_field(replace_null_tokens(F.get("fields", index)), data_type).alias(
            f"field_{index}"
        )
        for index, data_type in enumerate(types.values())
    )
    fragment_text = F.when(~is_complete, F.col("record")).alias("record")
    parsed_df = materialize(
        observed_df.select(fragment_text, "is_header", "part", *fields)
    )
    metrics = observation.get
    return parsed_df, metrics | {
        "headers": {metrics["one_header"], metrics["other_header"]} - {None}
    }


def _to_spark_charset(charset: str) -> str:
    try:
        return _CHARSETS[codecs.lookup(charset).name]
    except LookupError:
        raise InputError(
            f"Cannot read {charset}; use one of {', '.join(_CHARSETS)}"
        ) from None


def _restore_header_names(columns: list[str]) -> list[str]:
    """Remove the position suffix that Spark's CSV reader appends to duplicate header names."""
    base_names = [
        name.removesuffix(str(position)) for position, name in enumerate(columns)
    ]
    name_counts = Counter(base.lower() for base in base_names)
    return [
        base if name_counts[base.lower()] > 1 else name
        for base, name in zip(base_names, columns)
    ]


def _read_csv_verbatim(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=_UNUSED_NULL_MARKER, **_CSV_OPTIONS
    )


def _cast_columns(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    columns_to_cast = [name for name in df.columns if types.get(name, TEXT) != TEXT]
    return df.withColumns(
        {name: parse_field(F.col(name), types[name]) for name in columns_to_cast}
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, collect_tuples

# Names that collide with the operators' internal and output columns, or need special handling.
CLASHING_COLUMNS = (
    "key row result size node path tokens draw place rank first start end digest weight bucket"
    " score kept epoch offset removed cleaned repeats family words _salt a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words; different seeds give unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstdk", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (n % 10 == 9 or n == num_words - 1) for n, word in enumerate(words)
    )


def edited(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows.

    Covers null, empty, blank and very long texts; null, extreme and duplicate ids; and duplicate rows.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 200_000)),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (5, generate_text(6, 60)),
        (None, generate_text(7, 60)),
        (None, generate_text(8, 60)),
        (None, None),
        (-(2**63), "Ünïcödé 日本語 🙂 \x00 <|endoftext|>"),
        (2**63 - 1, "one"),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], *label_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text, *labels) rows, adding `CLASHING_COLUMNS`."""
    columns = ["doc_id", "text", *label_columns, *CLASHING_COLUMNS]
    schema = pa.schema(
        (name, pa.int64() if name == "doc_id" else pa.string()) for name in columns
    )
    records = [dict(zip(columns, (*row, *CLASHING_COLUMNS))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def assert_preserves_columns(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and `CLASHING_COLUMNS` are unchanged unless replaced."""
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in set(CLASHING_COLUMNS) - set(replaced_columns):
        assert table[name].unique().to_pylist() == [name]


def assert_matches_corpus_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for the documents in `data_dir`."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))

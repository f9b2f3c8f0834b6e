"""Run a Spark SQL script against the four raw tables."""

import re
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.errors import InputError
from casario.functions.charsets import BYTE_ORDER_MARK
from casario.operators.joins import union_by_name
from casario.sources.csv import UTF_8
from casario.sources.outputs import OutputFormat, write_output
from casario.sources.storage import resolve_output_folder
from casario.sources.tables import read_extract, register_temp_views
from casario.vocabulary import EXTRACT_DATE

# Matches raw strings, strings, quoted identifiers, line comments, a block comment opener, or code.
_SQL_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\r\n]*|/\*|\w+|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping parts with no code."""
    statements = []
    start = 0
    position = 0
    has_code = False
    while position < len(script):
        token = _SQL_TOKEN_PATTERN.match(script, position)[0]
        position = (
            _find_comment_end(script, position)
            if token == "/*"
            else position + len(token)
        )
        if position is None:
            # Spark will report the unclosed comment after the preceding statements have run.
            return [*statements, script[start:]]
        if token == ";":
            statements += [script[start : position - 1]] * has_code
            start, has_code = position, False
        elif not (token.isspace() or token.startswith(("--", "/*"))):
            has_code = True
    return statements + [script[start:]] * has_code


def execute_script(
    spark: SparkSession,
    script: str,
    data_dir: str,
    output_dir: str,
    today: date,
    charset: str = UTF_8,
    file_format: OutputFormat = "csv",
) -> dict[int, DataFrame]:
    """Run the statements in order and return the written results, keyed by statement number.

    Each result is written in full as ``comando_<number>``, preserving row order, before the next
    statement runs. `today` is exposed as the SQL variable ``hoje``. Execution stops at the first
    failing statement.
    """
    register_temp_views(read_extract(spark, data_dir, charset))
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE hoje DATE DEFAULT DATE '{today.isoformat()}'"
    )
    results = {}
    for number, statement in enumerate(
        split_statements(script.removeprefix(BYTE_ORDER_MARK)), 1
    ):
        try:
            rows = spark.sql(statement)
            if rows.columns:
                results[number] = write_output(
                    rows, output_dir, f"comando_{number}", file_format
                )
        except Exception as error:
            raise InputError(f"Statement {number} failed: {error}") from error
    return results


def run_sql_script_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Run the management reports SQL script and return the union of its results."""
    script = (resources.files(__package__) / "management_reports.sql").read_text(
        "utf-8"
    )
    results = execute_script(
        spark, script, data_dir, resolve_output_folder(spark, output_dir), today
    )
    return union_by_name(
        rows.select(F.lit(number).alias("comando"), "*")
        for number, rows in results.items()
    )


def _find_comment_end(script: str, start: int) -> int | None:
    """Return the end offset of a possibly nested block comment, or None if it is unclosed."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return None

"""Build a register with unique primary keys and valid foreign keys."""

from collections import Counter
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.operators.controls import control_totals_by_disposition
from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.keys import row_hash
from casario.schema import PARENT_TABLES, SCHEMAS, get_id_column
from casario.sources.outputs import write_outputs
from casario.sources.storage import materialize, resolve_separate_output_folder
from casario.sources.tables import read_extract

ACCEPTED = "aceita"


def add_row_ids(rows: DataFrame) -> DataFrame:
    """Add a row id, `numero`, that distinguishes duplicate rows and is stable across reads.

    The id combines the Parquet row index with a 64-bit hash of the file path. Rows without this
    metadata, such as reassembled CSV records, are materialized with a generated id instead.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return materialize(rows.withColumn("numero", F.monotonically_increasing_id()))
    return rows.withColumn(
        "numero", F.xxhash64(metadata.file_path).bitwiseXOR(metadata.row_index)
    )


def validate_rows(
    df: DataFrame,
    table: str,
    validated_parents: DataFrame | None,
    observation: Observation,
) -> DataFrame:
    """Replace the unique row id `numero` with `destino`: `ACCEPTED` or a rejection reason.

    One row per primary key is flagged as `primeira`. `observation` counts rows before the joins.
    """
    key = get_id_column(table)
    columns = SCHEMAS[table].names
    fingerprint = row_hash(columns)
    key_stats = df.groupBy(key).agg(
        (F.min(fingerprint) != F.max(fingerprint)).alias("conflito"),
        F.min("numero").alias("primeiro"),
    )
    observed = df.observe(observation, F.count("*").alias("linhas"))
    rows = skew_safe_join(observed, key_stats, key).withColumn(
        "primeira", F.col("numero") == F.col("primeiro")
    )
    rejection_reason = (
        F.when(F.isnull(key), "id_nulo")
        .when(F.col("conflito"), "id_conflitante")
        .when(~F.col("primeira"), "copia")
    )
    if validated_parents is not None:
        foreign_key = get_id_column(PARENT_TABLES[table])
        is_accepted = F.col("destino") == ACCEPTED
        parents = validated_parents.where("primeira").select(
            foreign_key, is_accepted.alias("pai")
        )
        rows = skew_safe_join(rows, parents, foreign_key)
        rejection_reason = (
            rejection_reason.when(F.isnull(foreign_key), "vinculo_nulo")
            .when(F.isnull("pai"), "orfa")
            .when(~F.col("pai"), "pai_rejeitado")
        )
    return rows.select(
        *columns, "primeira", rejection_reason.otherwise(ACCEPTED).alias("destino")
    )


def run_enforce_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows with unique ids and valid foreign keys, and quarantine the rest with a reason.

    The output uses the data folder layout, so every other job can read it.
    """
    folder = resolve_separate_output_folder(spark, output_dir, data_dir)
    tables = read_extract(spark, data_dir)
    tasks = (partial(add_row_ids, rows) for rows in tables.values())
    with_row_ids = dict(zip(tables, execute_concurrently(spark, tasks)))
    validated = {}
    observations = {table: Observation() for table in tables}
    for table in tables:
        parents = validated.get(PARENT_TABLES.get(table))
        validated[table] = materialize(
            validate_rows(with_row_ids[table], table, parents, observations[table])
        )

    def write_table(table: str) -> DataFrame:
        rows = validated[table].drop("primeira")
        is_accepted = F.col("destino") == ACCEPTED
        outputs = {
            f"{table}.parquet": rows.where(is_accepted).drop("destino"),
            f"{table}_quarentena": rows.where(~is_accepted),
        }
        written = union_by_name(write_outputs(outputs, folder, "parquet").values())
        return control_totals_by_disposition(
            written.fillna({"destino": ACCEPTED}), table
        )

    # Materialize so the outputs are read back only once for both reconciliation and the result.
    totals = materialize(
        union_by_name(
            execute_concurrently(
                spark, (partial(write_table, table) for table in tables)
            )
        )
    )
    _reconcile_row_counts(totals, tables, observations)
    return totals


def _reconcile_row_counts(
    totals: DataFrame,
    tables: dict[str, DataFrame],
    observations: dict[str, Observation],
) -> None:
    """Raise if any table's written row count differs from its input row count."""
    written_counts: Counter[str] = Counter()
    for row in totals.collect():
        written_counts[row.tabela] += row.linhas
    for table, rows in tables.items():
        # Empty tables are not observed and retried tasks count twice, so fall back to a recount.
        matches_observed = (
            written_counts[table] > 0
            and written_counts[table] == observations[table].get["linhas"]
        )
        if not matches_observed and written_counts[table] != rows.count():
            raise RuntimeError(
                f"The accepted and quarantined rows of {table} do not add up"
            )

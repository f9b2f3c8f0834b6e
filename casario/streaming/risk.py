"""Incrementally maintained risk ratings for all active projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.operators.keys import known_projects, get_latest_records
from casario.operators.rating import (
    PRECOMPUTED_RATING_COLUMNS,
    RATING_INPUT_COLUMNS,
    is_active,
    precompute_ratings,
    resolve_ratings_as_of,
)
from casario.schema import REVISION_ORDER
from casario.sources.batches import TOMBSTONE_COLUMN, UpsertTable, with_null_version
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_table
from casario.streaming.runner import for_each_batch, read_stream
from casario.vocabulary import DELETE_OPERATION, FEED_END_DATE

_STORED_COLUMNS = ("id_projeto", "id_revisao", "situacao", *PRECOMPUTED_RATING_COLUMNS)
_OUTPUT_COLUMNS = (
    "id_projeto",
    "id_revisao",
    "situacao",
    "percentual_repasse",
    "atrasado",
    "risco",
)


def run_stream_project_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    today: date = FEED_END_DATE,
) -> DataFrame:
    """Keep the risk table of active projects up to date from the project change feed.

    Streaming state holds each project's latest revision, so an older revision that arrives late
    cannot overwrite it. The table stores the risk both before and after the due date, so a run
    with a different `today` can resume from the same checkpoint.
    """
    folder = output_path(spark, output_dir, "fluxo_risco")
    revisions = read_stream(spark, data_dir, "projetos_revisoes").select(
        "id_projeto", "operacao", *REVISION_ORDER, *RATING_INPUT_COLUMNS
    )
    projects = known_projects(
        read_table(spark, data_dir, "projetos"), *RATING_INPUT_COLUMNS
    )
    active_projects = with_null_version(
        projects.where(is_active()), revisions, REVISION_ORDER
    )
    initial_ratings = precompute_ratings(active_projects).select(*_STORED_COLUMNS)
    risk_table = UpsertTable(
        spark, join_path(folder, "projetos"), initial_ratings.schema, ["id_projeto"]
    )
    risk_table.start(initial_ratings)

    should_delete = F.when(
        is_active(), F.col("operacao") == DELETE_OPERATION
    ).otherwise(True)
    latest_revisions = get_latest_records(revisions, "id_projeto", REVISION_ORDER)
    updates = precompute_ratings(latest_revisions).select(
        *_STORED_COLUMNS, should_delete.alias(TOMBSTONE_COLUMN)
    )
    for_each_batch(
        updates,
        lambda batch_df, batch_id: risk_table.replace(batch_id, batch_df),
        folder,
        every,
        "update",
    )
    return resolve_ratings_as_of(risk_table.read(), today).select(*_OUTPUT_COLUMNS)

"""Publish the raw tables and the payments view to the session catalog.

Unlike temporary views, they last as long as the catalog. With a metastore they outlive the job;
without one they are available to all sessions of the application.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.concurrency import execute_concurrently
from casario.errors import InputError
from casario.operators.joins import skew_safe_join
from casario.operators.keys import get_latest_records
from casario.plans.reports import PAYMENTS_VIEW
from casario.schema import EVENT_ORDER
from casario.sources.storage import materialize, output_path, join_path, qualify_path
from casario.sources.tables import read_extract, read_table
from casario.vocabulary import PAID

NAMESPACE = "habitacao"

# Permanent views are stored as SQL text, so this duplicates the logic of `payments_by_stage`.
_CREATE_VIEW = f"""
    CREATE OR REPLACE VIEW {{namespace}}.{PAYMENTS_VIEW} AS
    SELECT
        etapa,
        count(*) AS total_pagamentos_pago,
        CAST(sum(valor_pago) AS DECIMAL(28, 2)) AS soma_valores_pg,
        try_divide(CAST(sum(valor_pago) AS DOUBLE), count(valor_pago)) AS ticket_med
    FROM {{namespace}}.pagamentos
    WHERE status_pagamento = '{PAID}'
    GROUP BY etapa
"""


def publish_extract(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the four raw tables to the namespace, overwriting earlier loads, and return the view."""
    if not re.fullmatch(r"\w+(\.\w+)*", namespace, re.ASCII):
        raise InputError(
            f"{namespace} is not a namespace of letters, digits and underscores"
        )
    folder = qualify_path(spark, output_path(spark, output_dir, namespace))
    tables = read_extract(spark, data_dir)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{folder}}", folder=folder
    )

    def save_table(name: str) -> None:
        path = join_path(folder, name)
        tables[name].write.saveAsTable(
            f"{namespace}.{name}", "parquet", "overwrite", path=path
        )

    execute_concurrently(spark, (partial(save_table, name) for name in tables))
    spark.sql(_CREATE_VIEW.format(namespace=namespace))
    return spark.table(f"{namespace}.{PAYMENTS_VIEW}")


def update_published_payments(events: DataFrame, namespace: str = NAMESPACE) -> None:
    """Upsert each payment's latest event into the published table. The view needs no refresh."""
    table_name = f"{namespace}.pagamentos"
    key = "id_pagamento"
    existing = events.sparkSession.table(table_name)
    latest = get_latest_records(events, key, EVENT_ORDER).select(existing.columns)
    merged = skew_safe_join(existing, latest.select(key), key, "left_anti").union(
        latest
    )
    materialize(merged).write.insertInto(table_name, overwrite=True)


def run_publish_catalog(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the raw tables and payments view, and return the view before and after the upsert."""

    def snapshot_view_in_new_session(label: str) -> DataFrame:
        view = spark.newSession().table(f"{namespace}.{PAYMENTS_VIEW}")
        return materialize(view.select(F.lit(label).alias("momento"), "*"))

    publish_extract(spark, data_dir, namespace, output_dir)
    before = snapshot_view_in_new_session("extrato")
    update_published_payments(
        read_table(spark, data_dir, "pagamentos_eventos"), namespace
    )
    after = snapshot_view_in_new_session("atualizado")
    return spark.read.parquet(*before.inputFiles(), *after.inputFiles())

"""Streaming payment totals, by construction stage and by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import add_hours, to_utc_date
from casario.functions.numbers import sum_money, safe_divide, total
from casario.operators.joins import union_by_name
from casario.schema import EVENT_ORDER
from casario.sources.batches import (
    INITIAL_BATCH_ID,
    BatchLog,
    UpsertTable,
    with_null_version,
)
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_table
from casario.streaming.runner import for_each_batch, read_stream
from casario.vocabulary import PAID

LATE_AFTER_HOURS = 24

_PAYMENT_COLUMNS = ("id_pagamento", "etapa", "valor_pago", "status_pagamento")


def run_stream_payments_by_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain paid totals per construction stage as payments are made and returned.

    An upsert table holds each payment's latest state. When a batch replaces a state, the old
    contribution is retracted and the new one added, so the totals are never fully recomputed.
    """
    folder = output_path(spark, output_dir, "fluxo_etapas")
    stream = read_stream(spark, data_dir, "pagamentos_eventos")
    events = stream.select(*_PAYMENT_COLUMNS, *EVENT_ORDER)
    snapshot = read_table(spark, data_dir, "pagamentos").select(*_PAYMENT_COLUMNS)
    initial_totals = _aggregate_stage_totals([_get_signed_contributions(snapshot, +1)])

    payment_states = UpsertTable(
        spark, join_path(folder, "pagamentos"), events.schema, ["id_pagamento"]
    )
    totals = BatchLog(spark, join_path(folder, "totais"), initial_totals.schema)
    payment_states.start(with_null_version(snapshot, events, EVENT_ORDER))
    if not totals.has(INITIAL_BATCH_ID):
        totals.write(
            INITIAL_BATCH_ID,
            _aggregate_stage_totals(
                [_get_signed_contributions(payment_states.read(before=0), +1)]
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        applied, replaced = payment_states.merge(batch_id, batch_df, EVENT_ORDER)
        deltas = [
            _get_signed_contributions(replaced, -1),
            _get_signed_contributions(applied, +1),
        ]
        totals.write(
            batch_id,
            _aggregate_stage_totals([totals.read_batches([batch_id - 1]), *deltas]),
        )

    for_each_batch(events, process_batch, folder, every)
    return totals.read_batches(totals.batches()[-1:]).drop("com_valor")


def _get_signed_contributions(payments: DataFrame, sign: int) -> DataFrame:
    """Return each paid row's contribution to its stage totals; a `sign` of -1 retracts it."""
    return payments.where(F.col("status_pagamento") == PAID).select(
        "etapa",
        F.lit(sign).alias("total_pagamentos_pago"),
        (F.col("valor_pago") * sign).alias("soma_valores_pg"),
        F.when(F.isnotnull("valor_pago"), sign).alias("com_valor"),
    )


def _aggregate_stage_totals(contributions: list[DataFrame]) -> DataFrame:
    amount = F.when(total("com_valor") > 0, sum_money("soma_valores_pg"))
    return (
        union_by_name(contributions)
        .groupBy("etapa")
        .agg(
            total("total_pagamentos_pago").alias("total_pagamentos_pago"),
            amount.alias("soma_valores_pg"),
            safe_divide(amount, total("com_valor")).alias("ticket_med"),
            total("com_valor").alias("com_valor"),
        )
        .where(F.col("total_pagamentos_pago") > 0)
    )


def aggregate_daily_payments(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute their count, amount and late count per UTC day and status."""
    is_late = F.col("recebido_em") > add_hours(F.col("ocorrido_em"), LATE_AFTER_HOURS)
    return (
        events.select(
            "id_evento",
            to_utc_date(F.col("ocorrido_em")).alias("dia"),
            "status_pagamento",
            "valor_pago",
            is_late.alias("tardio"),
        )
        .dropDuplicates(["id_evento"])
        .groupBy("dia", "status_pagamento")
        .agg(
            F.count("*").alias("eventos"),
            sum_money("valor_pago").alias("valor_pago"),
            F.count_if("tardio").alias("tardios"),
        )
    )


def run_stream_daily_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily payment totals, counting duplicates once and late events on their event date."""
    folder = output_path(spark, output_dir, "fluxo_diario")
    updates = aggregate_daily_payments(
        read_stream(spark, data_dir, "pagamentos_eventos")
    )
    daily_totals = UpsertTable(
        spark, join_path(folder, "totais"), updates.schema, ["dia", "status_pagamento"]
    )
    for_each_batch(
        updates,
        lambda batch_df, batch_id: daily_totals.replace(batch_id, batch_df),
        folder,
        every,
        "update",
    )
    return daily_totals.read()

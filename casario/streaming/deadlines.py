"""Detect payments that were opened but not settled by their deadline.

Deadlines use event time: one has passed once any event has a later timestamp. A late event can
still settle a payment or change its opening time, so results may be revised by later batches.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import MICROS_PER_HOUR, add_hours
from casario.operators.joins import skew_safe_join
from casario.schema import EVENT_ORDER, TIMESTAMP, INTEGER, MONEY, TEXT, build_schema
from casario.sources.batches import (
    TOMBSTONE_COLUMN,
    BatchLog,
    UpsertTable,
    SortedBatchStore,
)
from casario.sources.storage import output_path, join_path
from casario.streaming.runner import cache_batch, for_each_batch, read_stream
from casario.vocabulary import OPEN, PAID, RETURNED

DEADLINE_HOURS = 30 * 24

MISSED_DEADLINE_SCHEMA = build_schema(
    id_pagamento=INTEGER,
    id_projeto=INTEGER,
    valor_pago=MONEY,
    aberto_em=TIMESTAMP,
    liquidado_em=TIMESTAMP,
)

_EVENT_SCHEMA = build_schema(
    id_pagamento=INTEGER,
    ocorrido_em=TIMESTAMP,
    id_evento=INTEGER,
    status_pagamento=TEXT,
    id_projeto=INTEGER,
    valor_pago=MONEY,
)

# Timestamps used for data skipping are stored as epoch microseconds.
_OPENED_PAYMENT_SCHEMA = build_schema(prazo=INTEGER, id_pagamento=INTEGER)
_CLOCK_SCHEMA = build_schema(antes=INTEGER, agora=INTEGER)


def match_payment_settlements(events: DataFrame) -> DataFrame:
    """Return each payment's first open event and its first settlement at or after it, if any."""
    first_event = F.min(F.struct(*EVENT_ORDER, "id_projeto", "valor_pago"))
    openings = (
        events.where(F.col("status_pagamento") == OPEN)
        .groupBy("id_pagamento")
        .agg(
            first_event["id_projeto"].alias("id_projeto"),
            first_event["valor_pago"].alias("valor_pago"),
            first_event["ocorrido_em"].alias("aberto_em"),
        )
    )
    event_time = F.col("ocorrido_em")
    is_settlement = F.col("status_pagamento").isin(PAID, RETURNED) & (
        event_time >= F.col("aberto_em")
    )
    return (
        skew_safe_join(
            events.drop("id_projeto", "valor_pago"), openings, "id_pagamento", "inner"
        )
        .groupBy(*openings.columns)
        .agg(F.min(F.when(is_settlement, event_time)).alias("liquidado_em"))
    )


class PaymentDeadlineMonitor:
    """Maintain the missed deadlines table, along with its event history and event-time clock.

    The clock is the maximum event time seen so far. Events are sorted by payment and openings by
    deadline, so a batch reads only the payments it references and those that have just become due.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = DEADLINE_HOURS):
        self._hours = hours
        self._events = SortedBatchStore(
            spark, join_path(folder, "eventos"), _EVENT_SCHEMA, "id_pagamento"
        )
        self._openings = SortedBatchStore(
            spark, join_path(folder, "aberturas"), _OPENED_PAYMENT_SCHEMA, "prazo"
        )
        self._clock = BatchLog(spark, join_path(folder, "relogio"), _CLOCK_SCHEMA)
        self.missed = UpsertTable(
            spark,
            join_path(folder, "vencidos"),
            MISSED_DEADLINE_SCHEMA,
            ["id_pagamento"],
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, then re-evaluate its payments and any that have just become due."""
        new_events = self._events.write(batch_id, events)
        deadline_micros = (
            F.unix_micros("ocorrido_em") + self._hours * MICROS_PER_HOUR
        ).alias("prazo")
        open_events = new_events.where(F.col("status_pagamento") == OPEN)
        self._openings.write(
            batch_id, open_events.select(deadline_micros, "id_pagamento")
        )

        previous_time, current_time = map(
            F.lit, self._advance_clock(new_events, batch_id)
        )
        is_newly_due = (F.col("prazo") >= previous_time) & (
            F.col("prazo") < current_time
        )
        newly_due = self._openings.read(batch_id).where(is_newly_due)
        candidate_ids = new_events.select("id_pagamento").union(
            newly_due.select("id_pagamento")
        )
        with cache_batch(candidate_ids.dropna().distinct()) as affected_ids:
            history = self._events.read_near(affected_ids, batch_id).union(new_events)
            settlements = match_payment_settlements(
                skew_safe_join(history, affected_ids, "id_pagamento", "left_semi")
            )
            deadline = add_hours(F.col("aberto_em"), self._hours)
            is_on_time = (
                F.coalesce(
                    "liquidado_em", F.timestamp_micros(current_time.cast("long"))
                )
                <= deadline
            )
            # An on-time payment needs a tombstone only if it was previously recorded as missed.
            previously_missed = self.missed.read_keys(
                affected_ids, before=batch_id
            ).select("id_pagamento", F.lit(True).alias("listado"))
            updates = settlements.join(
                previously_missed, "id_pagamento", "left"
            ).withColumn(TOMBSTONE_COLUMN, is_on_time)
            self.missed.replace(
                batch_id, updates.where(F.col("listado") | ~F.col(TOMBSTONE_COLUMN))
            )

    def _advance_clock(self, new_events: DataFrame, batch_id: int) -> Row:
        """Store and return the maximum event time before and after this batch."""
        previous_clock = self._clock.read_batches([batch_id - 1] if batch_id else [])
        previous_time = previous_clock.select("agora").scalar()
        batch_max_df = new_events.select(
            F.max(F.unix_micros("ocorrido_em")).alias("ultimo")
        )
        clock = batch_max_df.select(
            previous_time.alias("antes"),
            F.greatest(previous_time, "ultimo").alias("agora"),
        )
        return self._clock.write(batch_id, clock).first()


def run_stream_unsettled_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of payments that were neither paid nor returned within 30 days."""
    folder = output_path(spark, output_dir, "fluxo_prazos")
    events = read_stream(spark, data_dir, "pagamentos_eventos").select(
        _EVENT_SCHEMA.names
    )
    monitor = PaymentDeadlineMonitor(spark, folder)
    for_each_batch(events, monitor.update, folder, every)
    return monitor.missed.read()

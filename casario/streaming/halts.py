"""Detect payments made soon after their project was reported halted or cancelled.

Either side of a pair can arrive arbitrarily late, so a stream-stream join could never evict state,
and could not split a hot project across tasks. Each feed is persisted to a store instead, from
which a micro-batch reads only its own projects, and only as far back as its rows can match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import MICROS_PER_HOUR, add_hours, to_period_index
from casario.operators.joins import skew_safe_join, union_by_name
from casario.sources.batches import BatchLog, SortedBatchStore
from casario.sources.storage import output_path, join_path
from casario.streaming.runner import cache_batch, for_each_batch, read_stream
from casario.vocabulary import DELETE_OPERATION, PAID, STOPPED_STATUSES

HALT_WINDOW_HOURS = 30 * 24

# A (project, day) bucket is salted across several tasks once it needs more comparisons than this.
COMPARISONS_PER_SALT = 1_000_000

_EVENT_COLUMNS = ("id_evento", "ocorrido_em", "valor_pago")
_HALT_COLUMNS = ("id_revisao", "revisado_em", "situacao")
_JOIN_KEYS = ["id_projeto", "dia"]


def union_payments_and_halts(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union paid events and halt revisions, adding their event time in microseconds (`instante`)."""
    is_halt = F.col("situacao").isin(*STOPPED_STATUSES) & (
        F.col("operacao") != DELETE_OPERATION
    )
    payments = events.where(F.col("status_pagamento") == PAID).select(
        "id_projeto", *_EVENT_COLUMNS
    )
    halts = revisions.where(is_halt).select("id_projeto", *_HALT_COLUMNS)
    return (
        union_by_name([payments, halts])
        .where(F.isnotnull("id_projeto"))
        .withColumn("instante", F.unix_micros(F.coalesce("ocorrido_em", "revisado_em")))
    )


def join_payments_to_halts(payments: DataFrame, halts: DataFrame) -> DataFrame:
    """Join paid events to their project's halts in the preceding `HALT_WINDOW_HOURS`.

    The range join is bucketed by project and day. Payments in a skewed bucket are salted, and the
    bucket's halts are replicated to every salt.

    The lookups are hinted as sort-merge joins. Spark estimates their size from the compressed
    source files, ignoring replication, and would otherwise broadcast tables that need many times
    that much memory.
    """
    paid_at = F.col("ocorrido_em")
    halted_at = F.col("revisado_em")
    window_end = add_hours(halted_at, HALT_WINDOW_HOURS)
    payments = payments.select(
        "id_projeto", *_EVENT_COLUMNS, _day_bucket(paid_at).alias("dia")
    )
    buckets = payments.groupBy(_JOIN_KEYS).agg(
        F.count("*").alias("pagos"),
        F.min(paid_at).alias("de"),
        F.max(paid_at).alias("ate"),
    )
    # Join on the two periods that a halt's window overlaps, to avoid exploding it into every day.
    buckets = buckets.withColumn("periodo", _window_bucket(F.col("de")))
    halt_periods = F.explode(
        F.array(_window_bucket(halted_at), _window_bucket(window_end))
    ).alias("periodo")
    halts = halts.select("id_projeto", *_HALT_COLUMNS, halt_periods)
    halts = skew_safe_join(
        halts, buckets.hint("merge"), ["id_projeto", "periodo"], "inner"
    )
    halts = halts.where((halted_at <= F.col("ate")) & (window_end >= F.col("de")))
    num_salts = F.least(F.ceil(F.sum("pagos") / COMPARISONS_PER_SALT), F.max("pagos"))
    salt_counts = halts.groupBy(_JOIN_KEYS).agg(num_salts.alias("sais"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Fix the partition count: AQE looks at bytes, not work, and would coalesce the salts again.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = skew_safe_join(
            df, salt_counts.hint("merge"), _JOIN_KEYS, "inner"
        ).withColumn("sal", salt)
        return df.drop("sais").repartition(num_partitions, *_JOIN_KEYS, "sal")

    return (
        add_salt(payments, F.pmod(F.xxhash64("id_evento"), "sais"))
        .join(
            add_salt(halts, F.explode(F.sequence(F.lit(0), F.col("sais") - 1))),
            [*_JOIN_KEYS, "sal"],
        )
        .where(paid_at.between(halted_at, window_end))
        .select(
            "id_evento",
            "id_revisao",
            "id_projeto",
            "situacao",
            halted_at,
            paid_at,
            "valor_pago",
        )
    )


class PaymentAfterHaltMonitor:
    """Maintains the matched payment-halt pairs and the payment and halt history they come from."""

    def __init__(self, records: DataFrame, folder: str):
        spark = records.sparkSession
        sort_columns = ("id_projeto", "instante")
        payments, halts = _split_payments_and_halts(records)
        self._payments = SortedBatchStore(
            spark, join_path(folder, "pagamentos"), payments.schema, *sort_columns
        )
        self._halts = SortedBatchStore(
            spark, join_path(folder, "paralisacoes"), halts.schema, *sort_columns
        )
        pair_schema = join_payments_to_halts(
            self._payments.read(0), self._halts.read(0)
        ).schema
        self.pairs = BatchLog(spark, join_path(folder, "pares"), pair_schema)

    def update(self, records: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of `union_payments_and_halts` output.

        A pair is emitted once both of its sides have arrived.
        """
        with cache_batch(records.distinct()) as distinct_records:
            payments, halts = _split_payments_and_halts(distinct_records)
            payments = _append_new_rows(self._payments, payments, "id_evento", batch_id)
            halts = _append_new_rows(self._halts, halts, "id_revisao", batch_id)
        lookback_bounds = payments.withColumn(
            "instante", F.col("instante") - HALT_WINDOW_HOURS * MICROS_PER_HOUR
        )
        earlier_halts = self._halts.read_near(lookback_bounds, batch_id)
        earlier_payments = self._payments.read_near(halts, batch_id)
        new_payment_pairs = join_payments_to_halts(payments, halts.union(earlier_halts))
        self.pairs.write(
            batch_id,
            new_payment_pairs.union(join_payments_to_halts(earlier_payments, halts)),
        )


def run_stream_payments_after_halt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join both streams to find payments made within 30 days after a halt or cancellation."""
    folder = output_path(spark, output_dir, "fluxo_paralisacoes")
    records = union_payments_and_halts(
        read_stream(spark, data_dir, "pagamentos_eventos"),
        read_stream(spark, data_dir, "projetos_revisoes"),
    )
    monitor = PaymentAfterHaltMonitor(records, folder)
    for_each_batch(records, monitor.update, folder, every)
    return monitor.pairs.read()


def _day_bucket(timestamp: Column) -> Column:
    return to_period_index(timestamp, 24)


def _window_bucket(timestamp: Column) -> Column:
    return to_period_index(timestamp, HALT_WINDOW_HOURS)


def _split_payments_and_halts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    payments = records.where(F.isnotnull("id_evento")).drop(*_HALT_COLUMNS)
    return payments, records.where(F.isnotnull("id_revisao")).drop(*_EVENT_COLUMNS)


def _append_new_rows(
    store: SortedBatchStore, df: DataFrame, id_column: str, batch_id: int
) -> DataFrame:
    """Append and return the rows that are not already stored.

    A redelivered row has the same project and event time as the original, so `read_near` is enough
    to detect it.
    """
    existing = store.read_near(df, batch_id)
    return store.write(batch_id, df.join(existing, id_column, "left_anti"))

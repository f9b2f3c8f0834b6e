"""Alert on the first payment that takes a project's transfers above its contract value.

A late event changes every subsequent balance, so a project's movements must be retained. They are
persisted to a ledger rather than to streaming state, where a single task would hold all rows of a
hot project. Each project's latest balance is also stored, so a micro-batch reads the ledger only
as far back as its own events go.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casario.functions.numbers import sum_money, zero_if_null
from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.keys import known_projects
from casario.operators.sequences import OrderedGroups
from casario.schema import (
    EVENT_ORDER,
    TIMESTAMP,
    INTEGER,
    MONEY,
    MONEY_TOTAL,
    build_schema,
)
from casario.sources.batches import TOMBSTONE_COLUMN, UpsertTable, SortedBatchStore
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_table
from casario.streaming.runner import cache_batch, for_each_batch, read_stream
from casario.vocabulary import PAID, RETURNED

ALERT_SCHEMA = build_schema(
    id_projeto=INTEGER,
    id_evento=INTEGER,
    ocorrido_em=TIMESTAMP,
    saldo=MONEY_TOTAL,
    valor_total=MONEY,
)


def get_balance_movements(events: DataFrame) -> DataFrame:
    """Select the events that change a project's balance; `valor` is negated for returned payments."""
    is_paid = F.col("status_pagamento") == PAID
    amount = F.col("valor_pago")
    return (
        events.where(F.col("status_pagamento").isin(PAID, RETURNED))
        .where(F.isnotnull("id_projeto") & amount.isNotNull())
        .select(
            "id_projeto",
            *EVENT_ORDER,
            F.when(is_paid, amount).otherwise(-amount).alias("valor"),
            is_paid.alias("pago"),
            F.unix_micros("ocorrido_em").alias("instante"),
        )
    )


class OverfundingMonitor:
    """Maintains overfunding alerts, along with project balances and the ledger of movements."""

    def __init__(self, projects: DataFrame, movement_schema: StructType, folder: str):
        spark, key = projects.sparkSession, "id_projeto"
        opening_balance = zero_if_null("valor_repassado").cast(MONEY_TOTAL)
        accounts = (
            known_projects(projects, "valor_total", "valor_repassado")
            .where(F.isnotnull("valor_total"))
            .select(key, "valor_total", opening_balance.alias("saldo_final"))
        )
        self._accounts = UpsertTable(
            spark, join_path(folder, "contas"), accounts.schema, [key]
        )
        self._ledger = SortedBatchStore(
            spark, join_path(folder, "movimentos"), movement_schema, key, "instante"
        )
        self.alerts = UpsertTable(
            spark, join_path(folder, "alertas"), ALERT_SCHEMA, [key]
        )
        self._accounts.start(accounts)

    def update(self, movements: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of movements, then insert, update or delete the affected alerts."""
        recent_movements = self._ledger.read_near(movements, batch_id)
        new_movements = self._ledger.write(
            batch_id,
            movements.distinct().join(recent_movements, "id_evento", "left_anti"),
        )

        balance_deltas = new_movements.groupBy("id_projeto").agg(
            F.min("ocorrido_em").alias("desde"), sum_money("valor").alias("novo")
        )
        balance = (F.col("saldo_final") + F.col("novo")).cast(MONEY_TOTAL)
        affected_accounts = self._accounts.read_keys(
            new_movements, before=batch_id
        ).join(balance_deltas, "id_projeto")
        with cache_batch(
            affected_accounts.withColumn("saldo_final", balance)
        ) as accounts:
            self._accounts.replace(batch_id, accounts)
            accounts_to_recheck = self._reopened(accounts, batch_id)
            history = skew_safe_join(
                recent_movements.union(new_movements),
                accounts_to_recheck,
                "id_projeto",
                "inner",
            )
            with cache_batch(_get_movements_to_replay(history)) as replay_movements:
                self.alerts.replace(batch_id, _compute_alert_changes(replay_movements))

    def _reopened(self, accounts: DataFrame, batch_id: int) -> DataFrame:
        """Return the accounts to recheck, excluding those whose alert predates all new movements."""
        existing_alerts = self.alerts.read_keys(accounts, before=batch_id).select(
            "id_projeto", "ocorrido_em"
        )
        alerted_at = F.col("ocorrido_em")
        return (
            accounts.join(existing_alerts, "id_projeto", "left")
            .where(alerted_at.isNull() | (alerted_at >= F.col("desde")))
            .withColumn("alertado", alerted_at.isNotNull())
            .drop("ocorrido_em")
        )


def _get_movements_to_replay(history: DataFrame) -> DataFrame:
    """Return each project's movements from its earliest new one onward, plus one opening row.

    Earlier movements raised no alert and are unaffected. The opening row, whose null ordering
    columns sort first, rolls the latest balance back to its value before the replayed movements.
    """
    account_columns = ["id_projeto", "valor_total", "saldo_final", "alertado"]
    replayed = history.where(F.col("ocorrido_em") >= F.col("desde"))
    opening_rows = replayed.groupBy(account_columns).agg(
        (-sum_money("valor")).alias("valor")
    )
    return union_by_name(
        [replayed.select(*account_columns, *EVENT_ORDER, "pago", "valor"), opening_rows]
    )


def _compute_alert_changes(movements: DataFrame) -> DataFrame:
    """Return each project's alert, or a tombstone if its existing alert no longer applies."""
    ordered_groups = OrderedGroups(movements, ["id_projeto"], EVENT_ORDER)
    balance = (F.col("saldo_final") + F.col("movimentado")).cast(MONEY_TOTAL)
    exceeds_contract = F.col("pago") & (balance > F.col("valor_total"))
    return (
        ordered_groups.running_total(movements, F.col("valor"), "movimentado")
        .withColumn(
            "excesso",
            F.when(exceeds_contract, F.struct(*EVENT_ORDER, balance.alias("saldo"))),
        )
        .where(F.col("alertado") | F.isnotnull("excesso"))
        .groupBy("id_projeto", "valor_total")
        .agg(F.min("excesso").alias("primeiro"))
        .select(
            "id_projeto",
            "valor_total",
            "primeiro.*",
            F.isnull("primeiro").alias(TOMBSTONE_COLUMN),
        )
    )


def run_stream_overfunding_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise one alert per project, at the first payment that takes it over its contract value."""
    folder = output_path(spark, output_dir, "fluxo_excessos")
    movements = get_balance_movements(
        read_stream(spark, data_dir, "pagamentos_eventos")
    )
    monitor = OverfundingMonitor(
        read_table(spark, data_dir, "projetos"), movements.schema, folder
    )
    for_each_batch(movements, monitor.update, folder, every)
    return monitor.alerts.read()

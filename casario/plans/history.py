"""Change feed analyses: status history, status as of payment time and completion probabilities."""

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.operators.joins import skew_safe_join, union_by_name
from casario.operators.keys import known_projects
from casario.operators.sequences import OrderedGroups
from casario.schema import REVISION_ORDER
from casario.sources.storage import output_path, store
from casario.sources.tables import read_table, read_tables
from casario.vocabulary import (
    CANCELLED,
    COMPLETED,
    DELETE_OPERATION,
    PAID,
    STOPPED_STATUSES,
)


def build_project_status_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each project; `valido_ate` is exclusive.

    Revisions with the same timestamp are deduplicated to the latest one. A delete closes the open
    period without starting a new one, and the current period has a null `valido_ate`.
    """
    is_deleted = F.col("operacao") == DELETE_OPERATION
    status = F.when(~is_deleted, F.col("situacao"))
    state = F.struct(is_deleted.alias("excluido"), status.alias("situacao"))
    changes = revisions.where(F.isnotnull("id_projeto"))
    states = changes.groupBy("id_projeto", "revisado_em").agg(
        F.max_by(state, "id_revisao").alias("estado")
    )

    timeline = OrderedGroups(changes, ["id_projeto"], ["revisado_em"])
    revised_at = F.col("revisado_em")
    starts_period = ~F.col("estado").eqNullSafe(F.col("estado_anterior"))
    states = timeline.previous(states, F.col("estado"), "estado_anterior")
    states = timeline.previous(
        states, F.when(starts_period, revised_at), "inicio_anterior"
    )

    # A revision either belongs to the open period, or closes it and starts a new one.
    period_starts = F.array_compact(
        F.array("inicio_anterior", F.when(starts_period, revised_at))
    )
    ends_period = starts_period & (F.col("valido_de") < revised_at)
    return (
        states.withColumn("valido_de", F.explode(period_starts))
        .groupBy("id_projeto", "valido_de")
        .agg(
            F.max(F.when(ends_period, revised_at)).alias("valido_ate"),
            F.max(F.when(~ends_period, F.col("estado.situacao"))).alias("situacao"),
            F.count_if(~ends_period & ~F.col("estado.excluido")).alias("revisoes"),
        )
        .where(F.col("revisoes") > 0)
    )


def run_project_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the project status history table."""
    history = build_project_status_history(
        read_table(spark, data_dir, "projetos_revisoes")
    )
    return store(history, output_path(spark, output_dir, "historico_situacao"))


def join_payments_to_status_as_of(
    events: DataFrame, revisions: DataFrame, projects: DataFrame
) -> DataFrame:
    """As-of join paid events to their project's status, flagging payments to stopped projects.

    Events and revisions are unioned into one timeline per project, and each event takes the latest
    preceding revision. A range join would match each event to every earlier revision. Events
    before a project's first revision fall back to the known project's status in the extract.
    """
    payments = events.where(F.col("status_pagamento") == PAID).select(
        "id_projeto", F.col("ocorrido_em").alias("instante"), "id_evento", "valor_pago"
    )
    changes = revisions.where(F.isnotnull("id_projeto")).select(
        "id_projeto",
        F.col("revisado_em").alias("instante"),
        "id_revisao",
        F.when(F.col("operacao") != DELETE_OPERATION, F.col("situacao")).alias(
            "situacao_revisada"
        ),
    )
    entries = union_by_name([payments, changes])
    # Revisions have a null id_evento, so they sort before events with the same timestamp.
    timeline = OrderedGroups(
        entries, ["id_projeto"], ["instante", "id_evento", "id_revisao"]
    )
    revision = F.when(
        F.isnotnull("id_revisao"), F.struct("id_revisao", "situacao_revisada")
    )
    enriched = timeline.previous(entries.distinct(), revision, "vigente").dropna(
        subset="id_evento"
    )

    status = F.when(F.isnull("vigente"), F.col("situacao")).otherwise(
        F.col("vigente.situacao_revisada")
    )
    return skew_safe_join(
        enriched, known_projects(projects, "situacao"), "id_projeto"
    ).select(
        "id_evento",
        "id_projeto",
        F.col("instante").alias("ocorrido_em"),
        "valor_pago",
        "vigente.id_revisao",
        status.alias("situacao"),
        F.coalesce(status.isin(*STOPPED_STATUSES), F.lit(False)).alias("indevido"),
    )


def run_payments_by_status_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that were made while their project was halted or cancelled."""
    tables = read_tables(
        spark, data_dir, "pagamentos_eventos", "projetos_revisoes", "projetos"
    )
    return join_payments_to_status_as_of(*tables)


def count_status_transitions(revisions: DataFrame) -> DataFrame:
    """Count transitions from one status (`origem`) to another (`destino`) per programme."""
    states = (
        revisions.where(F.col("operacao") != DELETE_OPERATION)
        .where(F.isnotnull("id_projeto") & F.isnotnull("situacao"))
        .select("id_projeto", *REVISION_ORDER, "programa", "situacao")
    )
    return (
        OrderedGroups(states, ["id_projeto"], REVISION_ORDER)
        .previous(states.distinct(), F.struct("programa", "situacao"), "anterior")
        .where(F.col("anterior.situacao") != F.col("situacao"))
        .groupBy(
            F.col("anterior.programa").alias("programa"),
            F.col("anterior.situacao").alias("origem"),
            F.col("situacao").alias("destino"),
        )
        .agg(F.count("*").alias("movimentos"))
    )


def compute_completion_probabilities(revisions: DataFrame) -> DataFrame:
    """Compute the probability of eventual completion for each programme and status.

    The observed transitions form a Markov chain whose absorbing states are completed, cancelled
    and any status with no outgoing transitions. Spark counts the transitions; each programme's
    chain, with one row per pair of status labels, is then solved exactly by state elimination.
    The transition matrix is stored sparsely, so thousands of misspelt labels add little overhead.
    """

    # Nested so that it is pickled by value, and executors do not need this package installed.
    def solve_chain(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        exit_counts = Counter()
        successors = defaultdict(Counter)
        predecessors = defaultdict(set)
        for origin, target, count in zip(
            pdf["origem"], pdf["destino"], pdf["movimentos"]
        ):
            exit_counts.update({origin: count, target: 0})
            if origin not in (COMPLETED, CANCELLED):
                successors[origin][target] = count
                predecessors[target].add(origin)

        # Eliminate rare labels first: they have few neighbours, so they add few transitions.
        order = sorted(
            exit_counts.keys() - {COMPLETED},
            key=lambda status: (exit_counts[status], status),
        )
        transition_probs = {}
        for status in order:
            successors[status].pop(status, None)
            # A status with no outgoing transitions maps to None, a sink with probability 0.
            targets = successors.pop(status) or Counter({None: 1})
            total = targets.total()
            transition_probs[status] = {
                target: count / total for target, count in targets.items()
            }
            for source in filter(successors.__contains__, predecessors.pop(status, ())):
                incoming_weight = successors[source].pop(status)
                for target, prob in transition_probs[status].items():
                    successors[source][target] += incoming_weight * prob
                    predecessors[target].add(source)

        completion_probs = {COMPLETED: 1.0, None: 0.0}
        for status in reversed(order):
            completion_probs[status] = sum(
                prob * completion_probs[target]
                for target, prob in transition_probs[status].items()
            )
        return pd.DataFrame(
            {
                "programa": key[0],
                "situacao": list(exit_counts),
                "saidas": list(exit_counts.values()),
                "probabilidade": [
                    min(completion_probs[status], 1.0) for status in exit_counts
                ],
            }
        )

    schema = "programa string, situacao string, saidas bigint, probabilidade double"
    return (
        count_status_transitions(revisions)
        .groupBy("programa")
        .applyInPandas(solve_chain, schema)
    )


def run_completion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each status's completion probability from historical status transitions."""
    return compute_completion_probabilities(
        read_table(spark, data_dir, "projetos_revisoes")
    )

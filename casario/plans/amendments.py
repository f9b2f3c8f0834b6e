"""Contract value increases and deadline extensions recorded in the change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.functions.dates import parse_strict_date
from casario.operators.joins import union_by_name
from casario.operators.keys import known_projects
from casario.operators.rating import is_active
from casario.operators.sequences import OrderedGroups
from casario.schema import REVISION_ORDER
from casario.sources.tables import read_tables
from casario.vocabulary import DELETE_OPERATION, FEED_END_DATE

# Sentinel value that offices enter for a project that has no due date yet.
PLACEHOLDER_DUE_DATE = date(2099, 12, 31)

_CONTRACT_TERM_COLUMNS = ("situacao", "valor_total", "dt_conclusao_prevista")


def find_contract_amendments(
    projects: DataFrame, revisions: DataFrame, as_of_date: date
) -> DataFrame:
    """Find projects with a value increase or a deadline extension, excluding deleted projects.

    atraso_encoberto flags active projects that are on time only because their deadline moved.
    """
    changes_df = revisions.where(F.isnotnull("id_projeto"))
    deduplicated_df = changes_df.select(
        "id_projeto", *REVISION_ORDER, "operacao", *_CONTRACT_TERM_COLUMNS
    ).distinct()
    is_deleted = F.col("operacao").eqNullSafe(DELETE_OPERATION)
    contract_value = F.col("valor_total")
    due_date = parse_strict_date(F.col("dt_conclusao_prevista"))
    # The extract's row has nulls in the revision order columns, so it sorts first.
    versions_df = union_by_name(
        [deduplicated_df, known_projects(projects, *_CONTRACT_TERM_COLUMNS)]
    ).select(
        "id_projeto",
        *REVISION_ORDER,
        is_deleted.alias("excluido"),
        is_active().alias("ativo"),
        F.when(~is_deleted & (contract_value > 0), contract_value).alias("valor"),
        F.when(~is_deleted, F.nullif(due_date, F.lit(PLACEHOLDER_DUE_DATE))).alias(
            "prazo"
        ),
    )
    ordered_revisions = OrderedGroups(changes_df, ["id_projeto"], REVISION_ORDER)
    for term_col in ("valor", "prazo"):
        versions_df = ordered_revisions.previous(
            versions_df, F.col(term_col), f"{term_col}_anterior"
        )

    sort_key = F.struct(*REVISION_ORDER)

    def build_term_aggregates(term_col: str, increases_col: str) -> list[Column]:
        sort_key_if_present = F.when(F.isnotnull(term_col), sort_key)
        return [
            F.count_if(F.col(term_col) > F.col(f"{term_col}_anterior")).alias(
                increases_col
            ),
            F.min_by(term_col, sort_key_if_present).alias(f"{term_col}_inicial"),
            F.max_by(term_col, sort_key_if_present).alias(f"{term_col}_atual"),
        ]

    has_hidden_delay = (
        F.col("ativo")
        & (F.col("prazo_inicial") < as_of_date)
        & (F.col("prazo_atual") >= as_of_date)
    )
    return (
        versions_df.groupBy("id_projeto")
        .agg(
            *build_term_aggregates("valor", "aumentos"),
            *build_term_aggregates("prazo", "prorrogacoes"),
            *(F.max_by(name, sort_key).alias(name) for name in ("excluido", "ativo")),
        )
        .where(~F.col("excluido") & (F.col("aumentos") + F.col("prorrogacoes") > 0))
        .withColumn("atraso_encoberto", F.coalesce(has_hidden_delay, F.lit(False)))
        .drop("excluido", "ativo")
    )


def run_contract_amendments(
    spark: SparkSession, data_dir: str, as_of_date: date = FEED_END_DATE
) -> DataFrame:
    """Report value increases and deadline extensions, flagging delays hidden by a new due date."""
    return find_contract_amendments(
        *read_tables(spark, data_dir, "projetos", "projetos_revisoes"), as_of_date
    )

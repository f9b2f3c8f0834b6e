"""Monthly snapshots of the deficit coverage indicator.

A snapshot reflects the data received by the end of its month. Revisions received later go into
later snapshots, even if their effective date is earlier. A month's snapshot and all subsequent
ones are recomputed only if rows for that month are backfilled.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casario.errors import InputError
from casario.operators.joins import union_by_name
from casario.plans.indicators import deficit_coverage
from casario.schema import REVISION_ORDER
from casario.sources.batches import (
    TOMBSTONE_COLUMN,
    INITIAL_BATCH_ID,
    BatchLog,
    UpsertTable,
    with_null_version,
)
from casario.sources.feeds import (
    ArrivalPeriod,
    FeedCheckpoint,
    compute_period_fingerprints,
)
from casario.sources.storage import output_path, join_path
from casario.sources.tables import read_tables
from casario.vocabulary import DELETE_OPERATION

_DELIVERED_UNITS_COLUMN = "unidades_entregues"
_PROJECT_COLUMNS = ("id_projeto", "id_municipio", _DELIVERED_UNITS_COLUMN)


class CoverageSnapshots:
    """Maintains monthly snapshots and their state: projects and delivered units per municipality.

    Totals are updated incrementally. Each month adds the units of its revised projects and
    subtracts those of the replaced rows, so the cost is proportional to the changes. The full
    projects table is aggregated only once, during the initial load.
    """

    def __init__(
        self,
        projects: DataFrame,
        revisions: DataFrame,
        municipalities: DataFrame,
        folder: str,
    ):
        spark = projects.sparkSession
        self._revisions = revisions
        self._municipalities = municipalities
        self._months = compute_period_fingerprints(revisions, "id_revisao")
        self._extract = with_null_version(
            projects.select(*_PROJECT_COLUMNS), revisions, REVISION_ORDER
        )
        self._projects = UpsertTable(
            spark, join_path(folder, "projetos"), self._extract.schema, ["id_projeto"]
        )
        self._homes = BatchLog(
            spark, join_path(folder, "entregas"), _sum_delivered_units(projects).schema
        )
        snapshot_schema = self._coverage(self._extract, None).schema
        self._editions = BatchLog(spark, join_path(folder, "edicoes"), snapshot_schema)
        self._receipts = FeedCheckpoint(spark, folder)

    def refresh(self) -> DataFrame:
        """Build snapshots that are missing or whose input has changed, and return all snapshots."""
        published = self._receipts.latest()
        if missing_months := published.keys() - {
            month.number for month in self._months
        }:
            raise InputError(
                f"The feed no longer has the published months {sorted(missing_months)}"
            )
        self._projects.start(self._extract)
        if not self._homes.has(INITIAL_BATCH_ID):
            self._homes.write(
                INITIAL_BATCH_ID, _sum_delivered_units(self._projects.read(before=0))
            )
        # A snapshot depends on its own month and all earlier ones, so fingerprints are cumulative.
        fingerprints = accumulate(self._months.values())
        for batch_id, (month, fingerprint) in enumerate(
            zip(self._months, fingerprints)
        ):
            if published.get(month.number) != fingerprint:
                self._apply(batch_id, month)
                self.publish(month)
                self._receipts.issue(month, fingerprint)
        return self._editions.read()

    def publish(self, month: ArrivalPeriod) -> None:
        """Write or overwrite the snapshot for a month whose revisions have already been applied."""
        delivered_units_df = self._homes.read_batches([list(self._months).index(month)])
        self._editions.write(
            month.number, self._coverage(delivered_units_df, month.first_day)
        )

    def _apply(self, batch_id: int, month: ArrivalPeriod) -> None:
        changes_df = month.rows(self._revisions).select(
            *_PROJECT_COLUMNS,
            *REVISION_ORDER,
            (F.col("operacao") == DELETE_OPERATION).alias(TOMBSTONE_COLUMN),
        )
        applied_df, replaced_df = self._projects.merge(
            batch_id, changes_df, REVISION_ORDER
        )
        added_df = applied_df.where(~F.col(TOMBSTONE_COLUMN))
        retracted_df = replaced_df.withColumn(
            _DELIVERED_UNITS_COLUMN, -F.col(_DELIVERED_UNITS_COLUMN)
        )
        self._homes.write(
            batch_id,
            _sum_delivered_units(
                self._homes.read_batches([batch_id - 1]), added_df, retracted_df
            ),
        )

    def _coverage(
        self, delivered_units_df: DataFrame, month_start: date | None
    ) -> DataFrame:
        month_col = F.lit(month_start).cast("date").alias("mes")
        return deficit_coverage(delivered_units_df, self._municipalities).select(
            month_col, "*"
        )


def run_refresh_deficit_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh deficit coverage after each month's project changes, retaining every snapshot."""
    tables = read_tables(spark, data_dir, "projetos", "projetos_revisoes", "municipios")
    return CoverageSnapshots(
        *tables, output_path(spark, output_dir, "cobertura_mensal")
    ).refresh()


def _sum_delivered_units(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy("id_municipio")
        .agg(F.sum(_DELIVERED_UNITS_COLUMN).alias(_DELIVERED_UNITS_COLUMN))
    )

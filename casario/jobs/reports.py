"""Register the raw tables as SQL views and build the five management reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casario.operators.controls import control_totals
from casario.plans import reports
from casario.sources.csv import UTF_8
from casario.sources.outputs import OutputFormat, write_outputs
from casario.sources.storage import resolve_output_folder
from casario.sources.tables import read_extract, register_temp_views
from casario.vocabulary import EXTRACT_DATE

# The column summed to produce each report's control total.
CONTROL_TOTAL_COLUMNS = {
    "state_overview": "total_unidades_entregues",
    "overdue_projects": "dias_atraso",
    "underfunded_projects": "valor_pendente",
    "beneficiary_profile": "total_beneficiario",
    "payments_by_stage": "soma_valores_pg",
}


def run_sql_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
    charset: str = UTF_8,
    file_format: OutputFormat = "csv",
) -> DataFrame:
    """Register temp views, write the five management reports and return their control totals.

    The tables and the payments view stay available to ``spark.sql`` for the rest of the session.
    """
    folder = resolve_output_folder(spark, output_dir)
    register_temp_views(read_extract(spark, data_dir, charset))
    projects = spark.table("projetos")
    municipalities = spark.table("municipios")
    results = {
        "state_overview": reports.state_overview(projects, municipalities),
        "overdue_projects": reports.overdue_projects(projects, municipalities, today),
        "underfunded_projects": reports.underfunded_projects(projects, municipalities),
        "beneficiary_profile": reports.beneficiary_profile(
            spark.table("beneficiarios"), projects
        ),
        "payments_by_stage": reports.publish_payments_view(spark.table("pagamentos")),
    }
    return control_totals(
        write_outputs(results, folder, file_format), CONTROL_TOTAL_COLUMNS, "relatorio"
    )

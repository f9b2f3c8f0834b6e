"""Test that published indicators share a scan of the projects and match the standalone queries."""

import pytest

from casario.jobs.cleaning import get_cleaned_table_name
from casario.jobs.indicators import publish_indicators
from casario.operators.cleaning import clean_projects
from casario.schema import SCHEMAS
from casario.sources.outputs import write_outputs
from casario.sources.tables import read_tables
from casario.vocabulary import EXTRACT_DATE
from tests.support import (
    append_rows,
    assert_matches_sql,
    count_scanned_rows,
    override_spark_conf,
)

QUERIES = {
    "indicador_a_eficiencia_uf": "delivery_efficiency",
    "indicador_b_top10_municipios": "top_municipalities",
    "indicador_b_modalidade": "investment_by_modality",
    "indicador_b_resumo": "investment_concentration",
    "indicador_c_deficit_vs_entregas": "deficit_coverage",
}


def write_cleaned_tables(spark, data_dir: str) -> None:
    projects, municipalities = read_tables(spark, data_dir, "projetos", "municipios")
    cleaned = {"projetos": clean_projects(projects), "municipios": municipalities}
    write_outputs(
        {get_cleaned_table_name(table): df for table, df in cleaned.items()},
        data_dir,
        "parquet",
    )


def test_six_indicators_scan_projects_twice(spark, tmp_path):
    projects = [
        {
            "id_municipio": n % 10,
            "modalidade": f"Faixa {n % 3 + 1}",
            "situacao": "Em execução",
        }
        for n in range(3000)
    ]
    municipalities = [
        {"id_municipio": n, "nome_municipio": str(n), "uf": "AA"} for n in range(10)
    ]
    data_dir = append_rows(tmp_path, projetos=projects, municipios=municipalities)
    write_cleaned_tables(spark, data_dir)

    def publish() -> None:
        publish_indicators(spark, data_dir, EXTRACT_DATE, "parquet")

    # The report also reads the risk table back, which here has a row for every project.
    assert len(projects) < count_scanned_rows(spark, publish) < 3.5 * len(projects)


@pytest.mark.parametrize("project_copies, place_copies", [(2, 2), (0, 1), (1, 0)])
def test_indicators_match_standalone_queries_with_nulls_duplicates_and_empty_tables(
    spark, untidy, tmp_path, project_copies, place_copies
):
    def with_nulls(table: str) -> list[dict]:
        rows = untidy[table]
        return [
            *rows,
            *(row | {name: None} for name in SCHEMAS[table].names for row in rows[:3]),
        ]

    data_dir = append_rows(
        tmp_path,
        projetos=with_nulls("projetos") * project_copies,
        municipios=with_nulls("municipios") * place_copies,
    )
    write_cleaned_tables(spark, data_dir)

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        publish_indicators(spark, data_dir, EXTRACT_DATE, "parquet")

    for output_name, query in QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{data_dir}/{output_name}"), query, data_dir
        )

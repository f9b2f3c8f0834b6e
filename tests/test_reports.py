"""Test reports and indicators on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from casario.operators.cleaning import clean_projects
from casario.plans import indicators, reports
from tests.support import assert_same_rows, make_df, collect_tuples

TODAY = date(2026, 5, 1)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a table name, a subset of its columns and row tuples."""

    def build_df(name: str, columns: str, *rows: tuple):
        return make_df(spark, name, [dict(zip(columns.split(), row)) for row in rows])

    return build_df


@pytest.fixture
def places(table):
    columns = "id_municipio nome_municipio uf deficit_habitacional"
    rows = [
        (1, "A", "AA", 200),
        (2, "B", "BB", 0),
        (3, "C", "CC", 50),
        (4, "D", None, 10),
    ]
    return table("municipios", columns, *rows)


def test_state_overview_rounds_half_up_and_sorts_null_percentages_last(table, places):
    projects = table(
        "projetos",
        "id_projeto id_municipio unidades_previstas unidades_entregues",
        *[
            (1, 1, 20_000, 201),
            (None, 1, None, None),
            (2, 2, 0, 5),
            (3, 4, 10, 5),
            (4, 9, 1, 1),
        ],
    )

    assert collect_tuples(reports.state_overview(projects, places)) == [
        (None, 1, 10, 5, 50.0),
        ("AA", 1, 20_000, 201, 1.01),
        ("BB", 1, 0, 5, None),
    ]


def test_in_progress_project_is_overdue_from_day_after_due_date(table, places):
    projects = table(
        "projetos",
        "id_municipio situacao dt_conclusao_prevista",
        (1, "Em execução", "2026-05-01"),
        (1, "Em execução", "2026-04-30"),
        (1, "Em execução", "2025-05-01"),
        (1, "Contratado", "2020-01-01"),
        (9, "Em execução", "2020-01-01"),
    )

    overdue = reports.overdue_projects(projects, places, TODAY)
    assert collect_tuples(overdue, "dias_atraso") == [(365,), (1,)]


def test_underfunding_threshold_is_applied_after_rounding(table, places):
    projects = table(
        "projetos",
        "id_municipio situacao valor_total valor_repassado",
        (1, "Contratado", 100_000, 0),
        (1, "Contratado", 100_000, 49_994),
        (1, "Contratado", 100_000, 49_995),
        (1, "Contratado", 0, 0),
        (1, "Cancelado", 100, 1),
        (1, None, 100, 1),
    )

    underfunded = reports.underfunded_projects(projects, places)
    expected = [(49.99, 50_006), (0, 100_000)]
    assert collect_tuples(underfunded, "valor_percentual", "valor_pendente") == expected


def test_profile_percentages_count_all_rows_and_use_project_income_band(table):
    projects = table(
        "projetos", "id_projeto programa modalidade", (1, "Teto", "Faixa 1")
    )
    beneficiaries = table(
        "beneficiarios",
        "id_beneficiario id_projeto sexo renda_mensal",
        *[(1, 1, "F", 9000), (None, 1, None, None), (2, 9, "F", 1)],
    )

    assert collect_tuples(reports.beneficiary_profile(beneficiaries, projects)) == [
        ("Teto", 1, 50, 100, 9000)
    ]


def test_delivery_efficiency_is_null_without_completed_or_in_progress_projects(
    table, places
):
    projects = table(
        "projetos",
        "id_municipio situacao dt_inicio dt_conclusao_real",
        (1, "Concluído", "2024-01-01", "2024-01-31"),
        *[(1, "Concluído"), (1, "Concluído"), (1, "Em execução"), (2, "Paralisado")],
        (4, "Concluído"),
    )

    assert_same_rows(
        indicators.delivery_efficiency(clean_projects(projects), places),
        [("AA", 3, 1, 30, 75), ("BB", 0, 0, None, None)],
    )


def test_top_municipalities_group_and_break_ties_by_name_and_total_includes_unmatched(
    table,
):
    municipality_rows = [
        (1, "Z", "AA"),
        (2, "Z", "AA"),
        (3, "É", "AA"),
        (4, "Y", "AA"),
        (5, None, "AA"),
    ]
    municipalities = table(
        "municipios", "id_municipio nome_municipio uf", *municipality_rows
    )
    project_rows = [(1, 20), (2, 10), (3, 20), (4, 20), (5, 100), (9, 30)]
    projects = table("projetos", "id_municipio valor_total", *project_rows)

    top = indicators.top_municipalities(projects, municipalities, count=2)
    assert collect_tuples(top) == [("Z", "AA", 30), ("Y", "AA", 20)]
    concentration = indicators.investment_concentration(
        projects, municipalities, count=2
    )
    assert collect_tuples(concentration, "valor") == [(25,)]


@pytest.mark.parametrize(
    "in_band, without_band, share", [(75, 25, 75), (0, 0, 0), (None, 5, 0)]
)
def test_null_modality_is_omitted_from_output_but_counted_in_total(
    table, places, in_band, without_band, share
):
    rows = [("Faixa 1", in_band), (None, without_band)]
    projects = table("projetos", "modalidade valor_total", *rows)

    by_modality = indicators.investment_by_modality(projects, places)
    assert collect_tuples(by_modality) == [("Faixa 1", in_band or 0, share)]


def test_deficit_coverage_counts_each_municipality_deficit_once(table, places):
    projects = table(
        "projetos", "id_municipio unidades_entregues", (1, 10), (1, 40), (2, 5)
    )

    assert_same_rows(
        indicators.deficit_coverage(projects, places),
        [("AA", 50, 200, 25), ("BB", 5, 0, None), ("CC", 0, 50, 0)],
    )

"""Tests of the row-level rules on hand-picked cases. Taxpayer numbers (CPFs) are synthetic."""

from datetime import date

from casario.operators.cleaning import (
    clean_beneficiaries,
    clean_payments,
    clean_projects,
    parse_dates,
)
from casario.operators.quality import quality_log
from casario.operators.rating import rate_projects
from tests.support import assert_same_rows, make_df, collect_tuples


def assert_rule_cases(
    spark,
    table,
    rule,
    input_cols: list[str],
    output_cols: list[str],
    cases: list[tuple],
):
    """Check `rule` against cases that list `input_cols` values, then expected `output_cols` values."""
    df = make_df(spark, table, [dict(zip(input_cols, case)) for case in cases])
    assert collect_tuples(rule(df), *output_cols) == [
        case[len(input_cols) :] for case in cases
    ]


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2020",
        "2020-1-05",
        "2020-01-05 ",
        "2020-01-05\n",
        "2020-01-1T",
    ]
    invalid_dates += [
        "05/01/2020",
        "0000-01-01",
        "+020-01-01",
        "２０２０-01-05",
        "x",
        "",
        None,
    ]
    cases = [("2020-02-29", date(2020, 2, 29)), ("1582-10-10", date(1582, 10, 10))]
    cases += [(text, None) for text in invalid_dates]
    assert_rule_cases(
        spark, "pagamentos", parse_dates, ["dt_pagamento"], ["dt_pagamento"], cases
    )


def test_flags_completion_date_unless_status_is_completed(spark):
    cases = [
        ("2024-01-01", "Concluído", False),
        ("2024-01-01", "concluído", True),
        ("2024-01-01", "Conclui\N{COMBINING ACUTE ACCENT}do", True),
        ("2024-01-01", None, True),
        ("2024-02-30", "Paralisado", False),
        (None, None, False),
    ]
    input_cols = ["dt_conclusao_real", "situacao"]
    assert_rule_cases(
        spark, "projetos", clean_projects, input_cols, ["flag_inconsistencia"], cases
    )


def test_flags_and_caps_transfers_above_contract_value(spark):
    cases = [
        (100, 120, "Valor Inconsistente", 100),
        (100, 100, "Valor Consistente", 100),
        (100, None, "Valor Consistente", None),
        (None, 50, "Valor Consistente", 50),
    ]
    input_cols = ["valor_total", "valor_repassado"]
    output_cols = ["flag_inconsistencia_valor", "valor_repassado"]
    assert_rule_cases(spark, "projetos", clean_projects, input_cols, output_cols, cases)


def test_cpf_format(spark):
    well_formed = ["000.000.000-00", "\t000.000.000-00 \n", "０００.０００.０００-００"]
    malformed = [
        "00000000000",
        "000.000.000-000",
        "000,000.000-00",
        "000. 000.000-00",
        "",
        None,
    ]
    cases = [(cpf, False) for cpf in well_formed] + [(cpf, True) for cpf in malformed]
    assert_rule_cases(
        spark,
        "beneficiarios",
        clean_beneficiaries,
        ["cpf"],
        ["flag_cpf_invalido"],
        cases,
    )


def test_recomputes_income_band_and_flags_label_mismatch(spark):
    cases = [
        (2640, "Até R$ 2.640", "Faixa 1", False),
        (2640.01, "ate r$ 2.640", "Faixa 2", True),
        (4400, "R$ 2.641 a R$ 4.400", "Faixa 2", False),
        (4400.01, "R$ 4.401 ou mais", "Faixa 3", False),
        (5000, "Faixa 3 (acima de R$ 4.400)", "Faixa 3", True),
        (-1, "FAIXA 10", "Faixa 1", False),
        (1000, "outra", "Faixa 1", True),
        (None, "Faixa 2", None, True),
        (None, None, None, True),
    ]
    input_cols = ["renda_mensal", "faixa_renda"]
    output_cols = [
        "faixa_renda",
        "flag_faixa_renda_inconsistente",
        "faixa_renda_original",
    ]
    cases = [(*case, case[1]) for case in cases]
    assert_rule_cases(
        spark, "beneficiarios", clean_beneficiaries, input_cols, output_cols, cases
    )


def test_flags_only_payments_dated_before_known_project_start(spark):
    start_dates = [(1, "2024-03-10"), (2, "soon"), (None, "2030-01-01")]
    projects_df = make_df(
        spark,
        "projetos",
        [{"id_projeto": n, "dt_inicio": day} for n, day in start_dates],
    )
    cases = [
        (1, 1, "2024-03-09", "Data Inválida"),
        (2, 1, "2024-03-10", "Data Válida"),
        (3, 1, None, "Data Válida"),
        (4, 2, "2000-01-01", "Data Válida"),
        (5, 9, "2000-01-01", "Data Válida"),
        (6, None, "2000-01-01", "Data Válida"),
    ]

    def apply_rule(payments_df):
        return clean_payments(payments_df, projects_df).orderBy("id_pagamento")

    input_cols = ["id_pagamento", "id_projeto", "dt_pagamento"]
    assert_rule_cases(
        spark, "pagamentos", apply_rule, input_cols, ["flag_data_invalida"], cases
    )


def test_risk_classes(spark):
    cases = [
        (100, 50, "2026-05-01", 50, False, "Baixo"),
        (100, 49, "2026-05-01", 49, False, "Médio"),
        (10_000_000, 5_000_000, "2026-05-01", 50, False, "Médio"),
        (10_000_000, 0, "2026-05-01", 0, False, "Médio"),
        (100, 50, "2026-04-30", 50, True, "Médio"),
        (100, 49, "2026-04-30", 49, True, "Alto"),
        (10_000_000, 5_000_000, "2026-04-30", 50, True, "Alto"),
        (9_999_999, 20_000_000, None, 100, False, "Baixo"),
        (0, 0, "2026-04-30", None, True, "Alto"),
        (None, 50, "2026-05-01", None, False, "Médio"),
        (100, None, "2026-05-01", None, False, "Baixo"),
        (-100, 10, "2026-05-01", 100, False, "Baixo"),
    ]

    def apply_rule(projects_df):
        return rate_projects(projects_df, date(2026, 5, 1))

    input_cols = ["valor_total", "valor_repassado", "dt_conclusao_prevista"]
    output_cols = ["percentual_repasse", "atrasado", "risco"]
    assert_rule_cases(spark, "projetos", apply_rule, input_cols, output_cols, cases)


def test_rules_on_missing_optional_columns_are_skipped_and_logged(spark):
    projects_df = make_df(spark, "projetos", [{}]).drop("valor_total", "nome_projeto")
    payments_df = make_df(spark, "pagamentos", [{"id_pagamento": 1}]).drop(
        "dt_pagamento"
    )
    cleaned_tables = {
        "projetos": clean_projects(projects_df),
        "pagamentos": clean_payments(payments_df, projects_df),
    }

    assert "flag_inconsistencia_valor" not in cleaned_tables["projetos"].columns
    assert collect_tuples(cleaned_tables["pagamentos"], "flag_data_invalida") == [
        ("Data não informada",)
    ]
    assert_same_rows(
        quality_log(cleaned_tables),
        [
            ("projetos", "flag", "flag_inconsistencia", 0),
            ("projetos", "nulo", "id_projeto", 1),
            ("projetos", "nulo", "id_municipio", 1),
            ("projetos", "nulo", "nome_projeto", 0),
            ("projetos", "nulo", "situacao", 1),
            ("pagamentos", "flag", "flag_data_invalida", None),
            ("pagamentos", "nulo", "id_pagamento", 0),
            ("pagamentos", "nulo", "id_projeto", 1),
            ("pagamentos", "nulo", "dt_pagamento", 0),
            ("pagamentos", "nulo", "status_pagamento", 1),
        ],
    )

from datetime import date

import pytest

from casario import cli
from casario.catalog import get_all_queries
from casario.plans.reports import run_overdue_projects
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0

    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == sorted(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_clean_and_indicators_run_as_separate_commands(untidy_dir, tmp_path, capsys):
    assert cli.main(["clean", untidy_dir, str(tmp_path)]) == 0
    assert "flag_cpf_invalido" in capsys.readouterr().out

    assert cli.main(["indicators", str(tmp_path), "--today", "2026-05-01"]) == 0
    assert (tmp_path / "relatorio_final" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "command, output", [("full-run", "relatorio_final"), ("reports", "state_overview")]
)
def test_jobs_write_requested_format(untidy_dir, tmp_path, command, output):
    assert cli.main([command, untidy_dir, str(tmp_path), "--format", "parquet"]) == 0
    assert list((tmp_path / output).glob("*.parquet"))


def test_query_applies_options_and_saves_full_result(spark, sample_dir, tmp_path):
    options = [
        "--today",
        "2024-01-01",
        "--save-in",
        str(tmp_path),
        "--format",
        "parquet",
    ]

    assert cli.main(["query", "overdue_projects", sample_dir, *options]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "overdue_projects")),
        run_overdue_projects(spark, sample_dir, date(2024, 1, 1)),
    )


def test_sql_can_query_raw_tables_and_payments_view(untidy_dir, capsys):
    statement = """
        SELECT count(*) = (SELECT sum(total_pagamentos_pago) FROM vw_pagamentos_por_etapa) AS agree
        FROM pagamentos WHERE status_pagamento = 'Pago'"""

    assert cli.main(["sql", statement, untidy_dir]) == 0
    assert "true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["no_such_query"], "There is no query no_such_query"),
        (["state_overview"], "neither projetos.parquet nor projetos.csv"),
        (
            ["--every", "1 hour", "state_overview"],
            "state_overview does not take --every",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tmp_path, capsys, arguments, message
):
    assert cli.main(["query", *arguments, str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_script_prints_and_writes_every_result(untidy_dir, tmp_path, capsys):
    script = tmp_path / "consultas.sql"
    script.write_text(
        "SELECT 'primeira'; SELECT count(*) AS linhas FROM projetos", encoding="utf-8"
    )

    assert cli.main(["script", str(script), untidy_dir, str(tmp_path / "out")]) == 0
    stdout = capsys.readouterr().out
    assert stdout.index("primeira") < stdout.index("linhas")
    assert (tmp_path / "out" / "comando_2" / "_SUCCESS").exists()

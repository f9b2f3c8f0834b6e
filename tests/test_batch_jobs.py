import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casario.catalog import get_crosscheck_sql
from casario.errors import InputError
from casario.jobs import cleaning, full_run
from casario.jobs.cleaning import (
    clean_folder,
    read_cleaned_table,
    run_clean_projects,
    run_cleaning_job,
)
from casario.jobs.full_run import (
    clean_and_publish,
    compute_control_totals,
    run_full_run,
)
from casario.jobs.indicators import publish_indicators
from casario.jobs.repair import run_repair_garbled_text
from casario.jobs.reports import run_sql_reports_job
from casario.schema import EXTRACT_TABLES
from tests.plain_files import NULL_MARKERS
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    read_rows,
    collect_tuples,
)
from tests.untidy import to_mojibake

TODAY = date(2026, 5, 1)

# The taxpayer number (CPF) is synthetic test data.
SMALL_EXTRACT = {
    "municipios": "id_municipio,nome_municipio,uf,deficit_habitacional\n1,São A,AA,50\n",
    "projetos": (
        "Id Projeto,id_municipio,nome_projeto,programa,modalidade,situacao,unidades_entregues,"
        "valor_total,valor_repassado,dt_inicio,dt_conclusao_prevista,dt_conclusao_real,Observação\n"
        '1,1," Vila ""B""\n2",Teto,Faixa 1,Em execução,5,100,120,2024-01-10,2025-01-10,,à parte\n'
    ),
    "beneficiarios": "id_projeto,cpf,renda_mensal,faixa_renda\n1,000.000.001-00,3000,Faixa 1\n",
    "pagamentos": "id_pagamento,id_projeto,valor_pago,dt_pagamento\n1,1,40,2024-01-09\n",
}


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for table, text in SMALL_EXTRACT.items():
        (input_dir / f"{table}.csv").write_text(text, encoding="utf-8")
    return input_dir


@pytest.fixture
def as_read_from_csv(data_dir, tmp_path) -> str:
    """Copy the extract tables in `data_dir`, replacing null markers as the CSV reader does."""
    tables = {
        table: [
            {
                name: None if value in NULL_MARKERS else value
                for name, value in row.items()
            }
            for row in read_rows(data_dir, table)
        ]
        for table in EXTRACT_TABLES
    }
    return append_rows(tmp_path / "as-read", **tables)


def read_output_records(table_dir: Path) -> list[dict]:
    """Read an output table's part files in name order with the standard library CSV reader."""
    records = []
    for part_file in sorted(table_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def raise_os_error(*_):
    raise OSError("stopped by the test")


def test_cleaning_job_writes_tables_and_quality_log(
    spark, data_dir, as_read_from_csv, tmp_path
):
    output_dir = str(tmp_path / "out")

    assert_matches_sql(
        run_cleaning_job(spark, data_dir, output_dir), "quality_log", as_read_from_csv
    )
    for table, query in [
        ("projetos", "clean_projects"),
        ("beneficiarios", "clean_beneficiaries"),
        ("pagamentos", "clean_payments"),
    ]:
        assert_matches_sql(
            read_cleaned_table(spark, output_dir, table), query, as_read_from_csv
        )


def test_full_run_control_totals(spark, data_dir, as_read_from_csv):
    def query_totals(query: str, column: str | None) -> tuple:
        source_sql = get_crosscheck_sql(query) or f"FROM {query}"
        sum_expr = f"coalesce(sum({column}), 0)" if column else "NULL"
        (row,) = (
            connect_duckdb(as_read_from_csv)
            .sql(f"SELECT count(*), {sum_expr} FROM ({source_sql})")
            .fetchall()
        )
        return row

    expected = {
        "municipios_tratados": query_totals("municipios", "deficit_habitacional"),
        "projetos_tratados": query_totals("clean_projects", "valor_repassado"),
        "beneficiarios_tratados": query_totals("clean_beneficiaries", "renda_mensal"),
        "pagamentos_tratados": query_totals("clean_payments", "valor_pago"),
        "indicador_a_eficiencia_uf": query_totals(
            "delivery_efficiency", "total_projetos_concluidos"
        ),
        "indicador_b_top10_municipios": query_totals(
            "top_municipalities", "valor_total"
        ),
        "indicador_b_modalidade": query_totals("investment_by_modality", "valor_total"),
        "indicador_b_resumo": query_totals("investment_concentration", None),
        "indicador_c_deficit_vs_entregas": query_totals(
            "deficit_coverage", "unidades_entregues"
        ),
        "indicador_d_risco_projetos": query_totals("project_risk", "valor_repassado"),
        "relatorio_final": query_totals("consolidated_report", "valor_total"),
    }
    expected_rows = [(name, *totals) for name, totals in expected.items()]
    assert_same_rows(run_full_run(spark, data_dir), expected_rows)


def test_converts_latin_1_to_utf_8_and_keeps_unknown_columns(spark, csv_dir, tmp_path):
    for table, text in SMALL_EXTRACT.items():
        (csv_dir / f"{table}.csv").write_text(text, encoding="latin1")

    clean_folder(spark, str(csv_dir), str(tmp_path / "out"), charset="latin1")

    (project,) = read_output_records(tmp_path / "out" / "projetos_tratados")
    assert project["nome_projeto"] == ' Vila "B"\n2'
    assert project["situacao"] == "Em execução"
    assert project["observação"] == "à parte"
    assert project["valor_repassado"] == "100.00"


def test_mixed_line_endings_do_not_drop_payments(spark, csv_dir, tmp_path):
    records = "".join(f"{n},1,Pago" + ("\r\n" if n < 50 else "\n") for n in range(100))
    header = "id_pagamento,id_projeto,status_pagamento\r\n"
    (csv_dir / "pagamentos.csv").write_bytes((header + records).encode())

    clean_folder(spark, str(csv_dir), str(tmp_path))

    output_records = read_output_records(tmp_path / "pagamentos_tratados")
    assert [payment["status_pagamento"] for payment in output_records] == ["Pago"] * 100


def test_parquet_input_keeps_unknown_columns_and_checks_required_columns(
    spark, untidy, tmp_path
):
    data_dir = append_rows(tmp_path)
    projects_df = make_df(spark, "projetos", untidy["projetos"]).withColumn(
        "agente", F.lit("x")
    )

    projects_df.write.parquet(f"{data_dir}/projetos.parquet", mode="overwrite")
    assert "agente" in run_clean_projects(spark, data_dir).columns

    projects_df.drop("situacao").write.parquet(
        f"{data_dir}/projetos.parquet", mode="overwrite"
    )
    with pytest.raises(InputError, match="lacks required columns: situacao"):
        run_full_run(spark, data_dir)


def test_invalid_input_fails_before_writing_output(spark, csv_dir, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(
        InputError, match="neither municipios.parquet nor municipios.csv"
    ):
        clean_and_publish(spark, str(tmp_path), str(output_dir), TODAY)

    (csv_dir / "beneficiarios.csv").write_text("id_projeto,faixa_renda\n")
    with pytest.raises(
        InputError, match="beneficiarios .* required columns: cpf, renda_mensal"
    ):
        clean_and_publish(spark, str(csv_dir), str(output_dir), TODAY)
    assert not output_dir.exists()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_interrupted_run_resumes_from_cleaned_tables(
    spark, csv_dir, tmp_path, monkeypatch, file_format
):
    def run_pipeline() -> list[tuple]:
        clean_and_publish(
            spark, str(csv_dir), str(tmp_path), TODAY, file_format=file_format
        )
        return sorted(
            collect_tuples(compute_control_totals(spark, str(tmp_path), file_format))
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "publish_indicators", raise_os_error)
        run_pipeline()
    with monkeypatch.context() as patch:
        patch.setattr(full_run, "clean_folder", raise_os_error)
        resumed_totals = run_pipeline()

    assert ("indicador_d_risco_projetos", 1, 100) in resumed_totals
    assert run_pipeline() == resumed_totals


def test_cleaning_reruns_when_input_changes_before_resume(spark, csv_dir, tmp_path):
    clean_and_publish(
        spark, str(csv_dir), str(tmp_path), TODAY, stop_after_cleaning=True
    )
    (csv_dir / "pagamentos.csv").write_text(
        SMALL_EXTRACT["pagamentos"] + "2,1,5,2024-02-01\n"
    )
    clean_and_publish(
        spark, str(csv_dir), str(tmp_path), TODAY, stop_after_cleaning=True
    )

    assert len(read_output_records(tmp_path / "pagamentos_tratados")) == 2


def test_indicators_reject_missing_or_partially_overwritten_tables(
    spark, csv_dir, tmp_path, monkeypatch
):
    with pytest.raises(InputError, match="absent"):
        publish_indicators(spark, str(tmp_path), TODAY)

    clean_folder(spark, str(csv_dir), str(tmp_path))
    monkeypatch.setattr(cleaning, "write_output", raise_os_error)
    with pytest.raises(OSError):
        clean_folder(spark, str(csv_dir), str(tmp_path))
    with pytest.raises(InputError, match="has not finished"):
        publish_indicators(spark, str(tmp_path), TODAY)


def test_reports_job_writes_sorted_output_and_registers_one_view(
    spark, sample_dir, tmp_path
):
    first_run_rows = collect_tuples(
        run_sql_reports_job(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        run_sql_reports_job(spark, sample_dir, str(tmp_path)), first_run_rows
    )

    for report, column in [
        ("state_overview", "total_porcentagem"),
        ("overdue_projects", "dias_atraso"),
        ("underfunded_projects", "valor_percentual"),
    ]:
        values = [
            float(record[column] or "-inf")
            for record in read_output_records(tmp_path / report)
        ]
        assert len(values) > 1 and values == sorted(values, reverse=True)
    assert [view.name for view in spark.catalog.listTables(pattern="vw_*")] == [
        "vw_pagamentos_por_etapa"
    ]
    view_df = spark.sql("SELECT * FROM vw_pagamentos_por_etapa")
    assert_matches_sql(view_df, "payments_by_stage", sample_dir)


def reference_repair_encoding(value):
    while isinstance(value, str) and not value.isascii():
        try:
            value = value.encode("latin1").decode()
        except UnicodeError:
            break
    return value


def test_reports_and_repairs_mojibake(spark, data_dir, tmp_path):
    report_df = run_repair_garbled_text(spark, data_dir, str(tmp_path))

    repair_counts = Counter()
    for table in EXTRACT_TABLES:
        rows = read_rows(data_dir, table)
        cells = (
            (name, value, reference_repair_encoding(value))
            for row in rows
            for name, value in row.items()
        )
        repair_counts.update((table, *cell) for cell in cells if cell[1] != cell[2])
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"{table}.parquet")),
            [tuple(map(reference_repair_encoding, row.values())) for row in rows],
        )
    assert repair_counts
    assert_same_rows(
        report_df, [(*cell, count) for cell, count in repair_counts.items()]
    )
    assert run_repair_garbled_text(spark, str(tmp_path)).isEmpty()


def test_repairs_nested_mojibake_and_preserves_lookalikes(spark, tmp_path):
    # Deliberately corrupted test data.
    nested_mojibake = "é"
    for _ in range(9):
        nested_mojibake = to_mojibake(nested_mojibake)
    lookalikes = ["SÃO", "Ã£ ł", "Ã£ é", "\xed\xa0\x80", "\xc0\x80"]
    names = [nested_mojibake, to_mojibake("a😀"), *lookalikes]
    data_dir = append_rows(
        tmp_path, municipios=[{"nome_municipio": name} for name in names]
    )

    repairs_df = run_repair_garbled_text(spark, data_dir).select("valor_corrigido")
    assert_same_rows(repairs_df, [("é",), ("a😀",)])
    with pytest.raises(InputError, match="would overwrite"):
        run_repair_garbled_text(spark, data_dir, f"file:{data_dir}/")

"""Test jobs that improve the register's data quality or read an externally produced register."""

from collections import defaultdict
from datetime import date

import pytest

from casario.catalog import get_crosscheck_sql
from casario.errors import InputError
from casario.jobs.indicators import (
    publish_indicators_from_files,
    run_indicators_from_files,
)
from casario.jobs.integrity import run_enforce_integrity
from casario.jobs.merging import run_merge_deliveries
from casario.jobs.release import run_beneficiary_release
from casario.plans.audits import run_quality_log
from casario.plans.diagnostics import run_label_variants
from casario.plans.impact import run_quality_impact
from casario.schema import DELIVERED_TABLES, SCHEMAS, get_id_column
from tests import plain_files
from tests.plain_files import NULL_MARKERS, PlainFile
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_tuples,
)

AMOUNT_COLUMNS = {
    "projetos": "valor_total",
    "beneficiarios": "renda_mensal",
    "pagamentos": "valor_pago",
}


def test_enforce_integrity_is_idempotent_and_lossless(
    spark, untidy, untidy_dir, tmp_path
):
    first_run_df = run_enforce_integrity(spark, untidy_dir, str(tmp_path))

    assert_same_rows(
        run_enforce_integrity(spark, str(tmp_path)),
        first_run_df.where("destino = 'aceita'"),
    )
    accepted_df = spark.read.parquet(str(tmp_path / "projetos.parquet"))
    quarantined_df = spark.read.parquet(str(tmp_path / "projetos_quarentena"))
    input_rows = [tuple(row.values()) for row in read_rows(untidy_dir, "projetos")]
    assert_same_rows(accepted_df.union(quarantined_df.drop("destino")), input_rows)
    with pytest.raises(InputError, match="would overwrite"):
        run_enforce_integrity(spark, str(tmp_path), str(tmp_path))


def reference_merge(data_dir: str, table: str) -> list[tuple[str, dict]]:
    """Return (merge outcome, row) for every delivered record and existing row of the table."""
    id_column = get_id_column(table)
    seen_files = set()
    outcomes = []
    latest_by_id = {}
    files = [
        file for file in read_rows(data_dir, "remessas") if file["tabela"] == table
    ]
    for file in sorted(
        files, key=lambda file: (file["recebido_em"], file["id_remessa"])
    ):
        is_resent = (file["codificacao"], file["conteudo"]) in seen_files
        seen_files.add((file["codificacao"], file["conteudo"]))
        for row in PlainFile.of(file).rows():
            if is_resent or row[id_column] is None:
                outcomes.append(("reenviada" if is_resent else "sem_id", row))
            else:
                outcomes += (
                    [("superada", latest_by_id[row[id_column]])]
                    if row[id_column] in latest_by_id
                    else []
                )
                latest_by_id[row[id_column]] = row
    existing_rows = read_rows(data_dir, table)
    existing_ids = {row[id_column] for row in existing_rows}
    outcomes += [
        ("atualizada" if row_id in existing_ids else "inserida", row)
        for row_id, row in latest_by_id.items()
    ]
    return outcomes + [
        ("substituida" if row[id_column] in latest_by_id else "mantida", row)
        for row in existing_rows
    ]


def test_merge_deliveries_matches_sequential_upserts(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(plain_files, "DATE_COLUMNS", ())
    totals_df = run_merge_deliveries(spark, data_dir, str(tmp_path))

    amounts = defaultdict(list)
    for table in DELIVERED_TABLES:
        columns = [*SCHEMAS[table].names, "id_remessa"]
        expected_rows = []
        for outcome, row in reference_merge(data_dir, table):
            amounts[table, outcome].append(row[AMOUNT_COLUMNS[table]] or 0)
            if outcome in ("mantida", "atualizada", "inserida"):
                expected_rows.append(tuple(map(row.get, columns)))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"{table}.parquet")), expected_rows
        )
    assert_same_rows(
        totals_df,
        [(*group, len(values), sum(values)) for group, values in amounts.items()],
    )
    assert run_quality_log(spark, str(tmp_path)).count() == 20


def test_release_suppresses_groups_under_ten_and_reports_suppressed_count(
    spark, tmp_path
):
    beneficiaries = [
        {"id_beneficiario": n, "sexo": "F" if n < 10 else "M"} for n in range(19)
    ]
    data_dir = append_rows(tmp_path, beneficiarios=beneficiaries * 2)

    release_df = run_beneficiary_release(spark, data_dir, str(tmp_path / "out"))

    assert collect_tuples(release_df) == [(0, None, None, None, "F", None, 10)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "beneficiarios_retidos"))
    ) == [(9,)]


def compute_metrics_by_state(
    data_dir: str, states: set[str]
) -> dict[tuple, float | None]:
    metric_specs = {
        "media_dias_execucao": (
            "delivery_efficiency",
            "max(media_dias_execucao)",
            None,
        ),
        "taxa_conclusao": ("delivery_efficiency", "max(taxa_conclusao)", None),
        "percentual_cobertura": ("deficit_coverage", "max(percentual_cobertura)", None),
        "projetos_risco_alto": ("project_risk", "count(*) FILTER (risco = 'Alto')", 0),
    }
    metrics = {}
    for name, (query, agg_expr, default) in metric_specs.items():
        statement = (
            f"SELECT uf, {agg_expr} FROM ({get_crosscheck_sql(query)}) GROUP BY uf"
        )
        value_by_state = dict(connect_duckdb(data_dir).sql(statement).fetchall())
        metrics |= {
            (state, name): value_by_state.get(state, default) for state in states
        }
    return metrics


def test_quality_impact_matches_normalizing_labels_then_enforcing_integrity(
    spark, data_dir, tmp_path
):
    canonical_labels = {
        row[:3]: row[3] for row in collect_tuples(run_label_variants(spark, data_dir))
    }
    normalized_tables = {
        table: [
            {
                name: canonical_labels.get((table, name, value), value)
                for name, value in row.items()
            }
            for row in read_rows(data_dir, table)
        ]
        for table in ("projetos", "municipios")
    }
    run_enforce_integrity(
        spark,
        append_rows(tmp_path / "respelt", **normalized_tables),
        str(tmp_path / "mended"),
    )
    states = {row["uf"] for row in read_rows(data_dir, "municipios")} - {None}
    after = compute_metrics_by_state(append_rows(tmp_path / "mended"), states)

    expected = [
        (
            *key,
            before,
            after[key],
            None if None in (before, after[key]) else after[key] - before,
        )
        for key, before in compute_metrics_by_state(data_dir, states).items()
    ]
    assert_same_rows(run_quality_impact(spark, data_dir), expected)


def test_indicators_from_files_match_report_when_no_amounts_need_capping(
    spark, untidy, tmp_path
):
    def replace_null_markers(row: dict) -> dict:
        return {
            name: None if value in NULL_MARKERS else value
            for name, value in row.items()
        }

    def is_within_budget(row: dict) -> bool:
        amounts = row["valor_repassado"], row["valor_total"]
        return None in amounts or amounts[0] <= amounts[1]

    tables = dict(
        projetos=list(filter(is_within_budget, untidy["projetos"])),
        municipios=untidy["municipios"],
    )
    parsed_tables = {
        table: list(map(replace_null_markers, rows)) for table, rows in tables.items()
    }

    report_df = run_indicators_from_files(
        spark, append_rows(tmp_path / "given", **tables)
    )

    assert_matches_sql(
        report_df,
        "consolidated_report",
        append_rows(tmp_path / "read", **parsed_tables),
    )


def test_externally_cleaned_files_are_validated_but_not_recleaned(spark, tmp_path):
    projects_csv = tmp_path / "projetos_tratados.csv"
    municipalities_csv = tmp_path / "municipios_tratados.csv"
    args = (
        spark,
        str(projects_csv),
        str(municipalities_csv),
        str(tmp_path / "out"),
        date(2026, 5, 1),
    )
    projects_csv.write_text(
        "valor_repassado,id_projeto,id_municipio,nome_projeto,programa,modalidade,situacao,"
        "unidades_entregues,valor_total,dt_inicio,dt_conclusao_prevista,dt_conclusao_real\n"
        "120,1,7.0,A,Teto,Faixa 1,Contratado,12.0,100,2024-01-10,2025-01-10,\n"
    )
    with pytest.raises(InputError, match="municipios_tratados.csv is absent"):
        publish_indicators_from_files(*args)
    municipalities_csv.write_text("id_municipio,nome_municipio\n7,B\n")
    with pytest.raises(
        InputError, match="lacks required columns: uf, deficit_habitacional"
    ):
        publish_indicators_from_files(*args)
    municipalities_csv.write_text(
        "id_municipio,nome_municipio,uf,deficit_habitacional\n7,B,AA,50\n"
    )

    risk_df = publish_indicators_from_files(*args).where("secao = 'Indicador D'")

    assert collect_tuples(risk_df, "uf", "valor_repassado", "percentual_repasse") == [
        ("AA", 120, 120)
    ]
    assert len(list((tmp_path / "out").glob("*/_SUCCESS"))) == 7

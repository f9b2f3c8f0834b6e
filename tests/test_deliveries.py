import re
from collections import Counter, defaultdict

import pytest

from casario.jobs.deliveries import (
    run_clean_payment_files,
    run_load_beneficiary_files,
    run_load_project_files,
)
from casario.operators.quality import KEY_COLUMNS
from casario.plans.deliveries import run_file_layout_audit, run_file_quality_log
from casario.schema import DELIVERED_TABLES, SCHEMAS
from casario.sources.deliveries import get_typed_records
from tests.plain_files import PlainFile, parse_iso_date
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples


def load_reference_files(data_dir: str, *tables: str) -> list[PlainFile]:
    return [
        PlainFile.of(row)
        for row in read_rows(data_dir, "remessas")
        if row["tabela"] in tables
    ]


def get_project_start_dates(data_dir: str) -> dict[int, list]:
    start_dates = defaultdict(list)
    for project in read_rows(data_dir, "projetos"):
        if project["id_projeto"] is not None:
            start_dates[project["id_projeto"]].append(
                parse_iso_date(project["dt_inicio"])
            )
    return start_dates


def reference_clean_payments(
    file: PlainFile, start_dates: dict[int, list]
) -> list[dict]:
    rows = []
    for row in file.rows():
        for start_date in start_dates.get(row["id_projeto"], [None]):
            is_before_start = (
                start_date and row["dt_pagamento"] and row["dt_pagamento"] < start_date
            )
            label = "Data Inválida" if is_before_start else "Data Válida"
            label = label if "dt_pagamento" in file.header else "Data não informada"
            rows.append(row | {"dt_inicio": start_date, "flag_data_invalida": label})
    return rows


def reference_quality_flags(table: str, row: dict) -> dict[str, bool]:
    if table == "pagamentos":
        return {"flag_data_invalida": row["flag_data_invalida"] == "Data Inválida"}
    if table == "projetos":
        amounts = row["valor_repassado"], row["valor_total"]
        has_completion_date = row["dt_conclusao_real"] is not None
        return {
            "flag_inconsistencia": has_completion_date
            and row["situacao"] != "Concluído",
            "flag_inconsistencia_valor": None not in amounts
            and amounts[0] > amounts[1],
        }
    label = (row["faixa_renda"] or "").lower()
    income = row["renda_mensal"]
    band_patterns = [
        r"faixa 1|at[ée] r\$ 2\.640",
        r"faixa 2|2\.641|4\.400",
        r"faixa 3|4\.401",
    ]
    declared_band = [
        band for band, pattern in enumerate(band_patterns) if re.search(pattern, label)
    ][:1]
    return {
        "flag_cpf_invalido": re.sub(r"\d", "0", row["cpf"] or "").strip()
        != "000.000.000-00",
        "flag_faixa_renda_inconsistente": (
            income is None or declared_band != [(income > 2640) + (income > 4400)]
        ),
    }


@pytest.mark.parametrize(
    "table, run",
    [
        ("projetos", run_load_project_files),
        ("beneficiarios", run_load_beneficiary_files),
        ("pagamentos", run_clean_payment_files),
    ],
)
def test_every_record_is_loaded_or_quarantined(spark, data_dir, tmp_path, table, run):
    files = load_reference_files(data_dir, table)
    start_dates = get_project_start_dates(data_dir)
    expected_rows = [
        row
        for file in files
        for row in (
            reference_clean_payments(file, start_dates)
            if table == "pagamentos"
            else file.rows()
        )
    ]

    loaded_df = run(spark, data_dir, str(tmp_path))

    assert loaded_df.columns[: len(SCHEMAS[table]) + 1] == [
        "id_remessa",
        *SCHEMAS[table].names,
    ]
    assert_same_rows(
        loaded_df,
        [tuple(row[name] for name in loaded_df.columns) for row in expected_rows],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / f"{table}_quarentena"))
    expected_quarantined = [(file.id,) for file in files for _ in range(file.surplus)]
    assert_same_rows(quarantine_df.select("id_remessa"), expected_quarantined)


def test_file_quality_log(spark, data_dir):
    start_dates = get_project_start_dates(data_dir)
    expected = []
    for file in load_reference_files(data_dir, *DELIVERED_TABLES):
        rows = (
            reference_clean_payments(file, start_dates)
            if file.table == "pagamentos"
            else file.rows()
        )
        flag_counts = Counter(
            dict.fromkeys(
                reference_quality_flags(file.table, defaultdict(lambda: None)), 0
            )
        )
        for row in rows:
            flag_counts.update(reference_quality_flags(file.table, row))
        if file.table == "pagamentos" and "dt_pagamento" not in file.header:
            flag_counts["flag_data_invalida"] = None
        if not {"valor_total", "valor_repassado"} <= set(file.header):
            del flag_counts["flag_inconsistencia_valor"]
        expected += [
            (file.id, file.table, "flag", name, count)
            for name, count in flag_counts.items()
        ]
        for key in KEY_COLUMNS[file.table]:
            null_count = sum(key in file.header and row[key] is None for row in rows)
            expected.append((file.id, file.table, "nulo", key, null_count))

    assert_same_rows(run_file_quality_log(spark, data_dir), expected)


def test_file_layout_audit(spark, data_dir):
    deliveries = read_rows(data_dir, "remessas")
    expected = []
    for delivery in deliveries:
        file, content = PlainFile.of(delivery), delivery["conteudo"]
        schema_columns = set(
            SCHEMAS[file.table].names if file.table in DELIVERED_TABLES else []
        )
        is_utf8 = content.decode(errors="ignore").encode() == content
        expected.append(
            (
                file.id,
                file.header,
                sorted(schema_columns - set(file.header)),
                sorted(set(file.header) - schema_columns),
                len(file.records),
                sum(len(record) < len(file.header) for record in file.records),
                file.surplus,
                delivery["codificacao"] == "latin1"
                and is_utf8
                and not content.isascii(),
                min(
                    other["id_remessa"]
                    for other in deliveries
                    if other["conteudo"] == content
                ),
            )
        )

    assert_same_rows(run_file_layout_audit(spark, data_dir), expected)


def test_reads_large_field_with_quotes_and_newlines_intact(spark):
    name = 'a"\r\n,' * 200_000
    content = 'nome_projeto,id_projeto\n"' + name.replace('"', '""') + '",7\n'
    deliveries_df = make_df(
        spark, "remessas", [{"tabela": "projetos", "conteudo": content.encode()}]
    )

    records_df = get_typed_records(deliveries_df, "projetos")
    assert collect_tuples(records_df, "id_projeto", "nome_projeto") == [(7, name)]

import re
import unicodedata

from casario.operators.quality import KEY_COLUMNS
from casario.plans.audits import run_null_key_audit, run_quality_log
from casario.plans.diagnostics import run_label_variants
from tests.support import append_rows, assert_same_rows, get_final_plan
from tests.untidy import to_mojibake


def test_label_variants_map_to_most_frequent_spelling_per_column(spark, tmp_path):
    # Deliberately misspelled and corrupted test data.
    canonical = "Concluído"
    variants = [
        "CONCLUÍDO",
        " Concluído ",
        "Concluido",
        unicodedata.normalize("NFD", canonical),
    ]
    variants += [
        to_mojibake(canonical),
        to_mojibake(to_mojibake(canonical)),
        f"{canonical}\t",
        f"{canonical}\r",
        f"\xa0{canonical}",
    ]
    statuses = [canonical] * 3 + variants * 2 + ["Concluída", "Cancelado", None]
    data_dir = append_rows(
        tmp_path,
        projetos=[{"situacao": status, "programa": "concluido"} for status in statuses],
        beneficiarios=[{"sexo": sex, "nome": sex} for sex in ("f", "F", "M")],
    )

    assert_same_rows(
        run_label_variants(spark, data_dir),
        [("projetos", "situacao", variant, canonical, 2) for variant in variants]
        + [("beneficiarios", "sexo", "f", "F", 1)],
    )


def test_null_key_audit_scans_only_key_columns(spark, untidy_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(run_null_key_audit(spark, untidy_dir)),
    )

    assert set(re.findall(r"(\w+)#", ",".join(scans))) == set(
        sum(KEY_COLUMNS.values(), ())
    )


def test_quality_log_counts_duplicated_payments_without_exploding_rows(
    spark, untidy_dir
):
    assert "sequence(" not in get_final_plan(run_quality_log(spark, untidy_dir))

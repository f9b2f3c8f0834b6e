from datetime import date

import pytest

from casario.errors import InputError
from casario.jobs.publishing import publish_extract
from casario.jobs.scripts import execute_script, split_statements
from tests.test_batch_jobs import read_output_records


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;b', 'it''s;', 'c\\';', \"d;\", `e;` -- não; it's\r\n",
        " /* one; /* two; ' */ still; */ SELECT /*+ COALESCE(1) */ r'\\'",
        "\nSELECT '--', '/*'\n-- the end;",
    ]
    script = f"{statements[0]};\n; -- nothing\n/* ; */;{statements[1]};{statements[2]}"

    assert split_statements(script) == statements
    assert split_statements("SELECT 1; /* never closed; 2")[1] == " /* never closed; 2"


def test_execute_script_runs_in_order_and_stops_at_first_failure(
    spark, untidy_dir, tmp_path
):
    script = """
        CREATE OR REPLACE TEMPORARY VIEW dias AS SELECT hoje + int(id) AS dia FROM range(3);
        SELECT dia FROM dias ORDER BY dia DESC;;
        SELECT 1 / (id_projeto - id_projeto) FROM projetos;
        SELECT 4"""

    with pytest.raises(InputError, match="Statement 3 failed"):
        execute_script(spark, script, untidy_dir, str(tmp_path), date(2026, 5, 1))

    days = [record["dia"] for record in read_output_records(tmp_path / "comando_2")]
    assert days == ["2026-05-03", "2026-05-02", "2026-05-01"]
    assert not (tmp_path / "comando_4").exists()


def test_publish_extract_rejects_sql_injection_in_namespace(spark, untidy_dir):
    with pytest.raises(InputError, match="not a namespace"):
        publish_extract(spark, untidy_dir, "a LOCATION '/'")

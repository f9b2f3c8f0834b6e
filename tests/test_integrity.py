"""Check that the integrity job assigns each row exactly one `destino`, using few table scans."""

import pytest
from pyspark.sql import Observation

from casario.jobs import integrity
from casario.jobs.integrity import add_row_ids, run_enforce_integrity
from casario.schema import EXTRACT_TABLES, SCHEMAS
from casario.sources.outputs import write_outputs
from casario.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    count_scanned_rows,
    override_spark_conf,
    collect_tuples,
)


def test_tables_are_scanned_fewer_than_six_times(spark, sample_dir):
    input_count = sum(len(read_rows(sample_dir, table)) for table in EXTRACT_TABLES)

    scanned_count = count_scanned_rows(
        spark, lambda: run_enforce_integrity(spark, sample_dir).collect()
    )

    assert input_count < scanned_count < 6 * input_count


def test_row_ids_are_stable_across_file_splits(spark, tmp_path):
    for amount in range(3):
        data_dir = append_rows(tmp_path, pagamentos=[{"valor_pago": amount}] * 50)

    def collect_with_row_ids(bytes_per_task: str) -> list[tuple]:
        split_conf = {"maxPartitionBytes": bytes_per_task, "minPartitionNum": "1"}
        with override_spark_conf(
            spark,
            {f"spark.sql.files.{name}": value for name, value in split_conf.items()},
        ):
            df = add_row_ids(read_table(spark, data_dir, "pagamentos"))
            return collect_tuples(df, "numero", "valor_pago")

    single_partition_rows = collect_with_row_ids("1g")
    assert len(dict(single_partition_rows)) == 150
    assert_same_rows(collect_with_row_ids("500"), single_partition_rows)


def test_dirty_rows_duplicated_across_files_are_preserved(spark, untidy, tmp_path):
    for _ in range(2):
        data_dir = append_rows(
            tmp_path, **{table: [*untidy[table], {}] for table in EXTRACT_TABLES}
        )
    output_dir = tmp_path / "out"

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals = run_enforce_integrity(spark, data_dir, str(output_dir))

    assert_matches_sql(totals, "enforce_integrity", data_dir)
    for table in EXTRACT_TABLES:
        accepted_df = spark.read.parquet(str(output_dir / f"{table}.parquet"))
        quarantined_df = spark.read.parquet(str(output_dir / f"{table}_quarentena"))
        assert quarantined_df.columns == [*SCHEMAS[table].names, "destino"]
        combined_df = accepted_df.union(quarantined_df.drop("destino"))
        assert_same_rows(combined_df, read_table(spark, data_dir, table))


@pytest.mark.parametrize("bytes_per_task", ["1g", "24"])
def test_deduplicates_multiline_csv_rows(spark, tmp_path, bytes_per_task):
    for table in EXTRACT_TABLES:
        (tmp_path / f"{table}.csv").write_text("id_projeto\n")
    duplicate_rows = '1,"a name\non more lines\nthan fit\nin one block",5\n' * 3
    header = "id_municipio,nome_municipio,deficit_habitacional\n"
    (tmp_path / "municipios.csv").write_text(header + duplicate_rows + ",,2\n")

    with override_spark_conf(
        spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}
    ):
        totals = run_enforce_integrity(spark, str(tmp_path)).drop("tabela")

    assert_same_rows(totals, [("aceita", 1, 5), ("copia", 2, 10), ("id_nulo", 1, 2)])


@pytest.mark.parametrize("kept", [0, 1])
def test_job_fails_when_rows_are_lost_on_write(spark, tmp_path, monkeypatch, kept):
    def write_truncated(outputs, *args):
        return write_outputs(
            {name: df.limit(kept) for name, df in outputs.items()}, *args
        )

    monkeypatch.setattr(integrity, "write_outputs", write_truncated)
    data_dir = append_rows(
        tmp_path, municipios=[{"id_municipio": 1}, {"id_municipio": 2}]
    )

    with pytest.raises(RuntimeError, match="rows of municipios do not add up"):
        run_enforce_integrity(spark, data_dir)


def test_job_tolerates_rows_double_counted_by_task_retry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Observation, "get", {"linhas": 2})
    data_dir = append_rows(tmp_path, municipios=[{"id_municipio": 1}])

    assert collect_tuples(run_enforce_integrity(spark, data_dir)) == [
        ("municipios", "aceita", 1, 0)
    ]

"""Tests that batch cost scales with batch size, regardless of stored history or project skew."""

import pytest
from pyspark.sql import functions as F

from casario.catalog import get_all_queries
from casario.schema import SCHEMAS
from casario.sources import batches, ranges
from casario.sources.batches import SortedBatchStore
from casario.sources.ranges import prune_by_key_ranges
from casario.sources.storage import materialize
from casario.streaming import halts
from casario.streaming.halts import join_payments_to_halts
from tests.support import (
    append_rows,
    assert_same_rows,
    get_final_plan,
    count_scanned_rows,
    override_spark_conf,
    collect_tuples,
)

QUERIES = get_all_queries()

STORED_ROW_COUNT = 100_000

# Rows are generated from their id: one per minute, with a third of them skewed to one project.
TIMESTAMP_EXPR = "timestamp_seconds(1777593600 + 60 * id)"
PROJECT_ID_EXPR = "if(id % 3 = 0, 0, id) AS id_projeto"
PAYMENT_EXPRS = f"id AS id_pagamento; {PROJECT_ID_EXPR}; 1 AS valor_pago"
COLUMN_EXPRS = {
    "projetos": "id AS id_projeto; 1 AS id_municipio; 1000000000 AS valor_total",
    "beneficiarios": PROJECT_ID_EXPR,
    "pagamentos": PAYMENT_EXPRS,
    "pagamentos_eventos": f"id AS id_evento; {TIMESTAMP_EXPR} AS ocorrido_em; {TIMESTAMP_EXPR} AS recebido_em; {PAYMENT_EXPRS};"
    " if(id % 5 = 4, 'Em aberto', 'Pago') AS status_pagamento",
    "projetos_revisoes": f"id AS id_revisao; {TIMESTAMP_EXPR} AS revisado_em; {TIMESTAMP_EXPR} AS recebido_em; {PROJECT_ID_EXPR};"
    " 'U' AS operacao",
}


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch):
    """Shrink Parquet pages and the pruning threshold to simulate tables 100 times larger."""
    monkeypatch.setattr(ranges, "RESTRICT_FROM_BYTES", 100)
    with override_spark_conf(spark, {"parquet.page.row.count.limit": "200"}):
        yield


def append_generated_rows(
    spark, data_dir: str, table: str, start: int, end: int
) -> None:
    df = spark.range(start, end, 1, 1).selectExpr(*COLUMN_EXPRS[table].split(";"))
    df.to(SCHEMAS[table]).write.parquet(f"{data_dir}/{table}.parquet", mode="append")


@pytest.mark.parametrize(
    "name, static, growing",
    [
        ("stream_unsettled_payments", None, "pagamentos_eventos"),
        ("stream_overfunding_alerts", "projetos", "pagamentos_eventos"),
        ("stream_payments_by_stage", "pagamentos", "pagamentos_eventos"),
        ("stream_payments_after_halt", None, "pagamentos_eventos"),
        ("stream_beneficiary_quality", None, "beneficiarios"),
        ("stream_clean_payments", "projetos", "pagamentos"),
    ],
)
def test_small_batch_scans_small_fraction_of_history(
    spark, tmp_path, name, static, growing
):
    data_dir = append_rows(tmp_path)
    output_dir = str(tmp_path / "out")
    for table in filter(None, (static, growing)):
        append_generated_rows(spark, data_dir, table, 0, STORED_ROW_COUNT)
    QUERIES[name](spark, data_dir, output_dir)
    append_generated_rows(
        spark, data_dir, growing, STORED_ROW_COUNT - 5, STORED_ROW_COUNT + 15
    )

    scanned_rows = count_scanned_rows(
        spark, lambda: QUERIES[name](spark, data_dir, output_dir)
    )

    assert 0 < scanned_rows < STORED_ROW_COUNT / 20


def test_incremental_refresh_does_not_reaggregate_all_projects(spark, tmp_path):
    data_dir = append_rows(tmp_path)
    output_dir = str(tmp_path / "out")
    refresh = QUERIES["refresh_deficit_coverage"]
    append_generated_rows(spark, data_dir, "projetos", 0, STORED_ROW_COUNT)
    append_generated_rows(spark, data_dir, "projetos_revisoes", 0, 10)
    refresh(spark, data_dir, output_dir)
    append_generated_rows(
        spark, data_dir, "projetos_revisoes", STORED_ROW_COUNT - 10, STORED_ROW_COUNT
    )

    assert (
        0
        < count_scanned_rows(spark, lambda: refresh(spark, data_dir, output_dir))
        < STORED_ROW_COUNT / 20
    )


def test_batch_store_reads_few_directories_as_of_any_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    store = SortedBatchStore(spark, str(tmp_path), spark.range(1).schema, "id")
    for batch_id in range(12):
        store.write(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))

    for before, expected_dir_count in {0: 0, 2: 2, 8: 4, 9: 1, 12: 2}.items():
        df = store.read(before)
        assert sorted(collect_tuples(df)) == [(i,) for i in range(before)]
        assert (
            len({path.rpartition("/")[0] for path in df.inputFiles()})
            == expected_dir_count
        )
    assert store.next_batch() == 12
    (tmp_path / "span=3" / "batch=11" / "_SUCCESS").unlink()
    assert store.next_batch() == 11


def test_lookup_of_all_keys_still_prunes_earlier_weeks(spark, tmp_path):
    df = spark.range(STORED_ROW_COUNT).selectExpr(
        "id % 5000 AS key", "id * 600000000 AS micros"
    )
    store = SortedBatchStore(spark, str(tmp_path), df.schema, "key", "micros")
    store.start(df)
    pruned_df = store.read_near(
        df.where(f"micros >= {STORED_ROW_COUNT - 5000} * 600000000L"), before=0
    )

    assert 5000 <= count_scanned_rows(spark, pruned_df.collect) < 7000


def test_range_pruning_keeps_all_sparse_keys_with_few_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_CELLS", 70)
    monkeypatch.setattr(ranges, "MAX_RANGES", 5)
    keys = [None, -(2**63), 2**63 - 1, *(i**7 for i in range(-150, 150))]
    stored_df = materialize(spark.createDataFrame([(key,) for key in keys], "key long"))
    lookup_df = spark.createDataFrame(
        [(key,) for key in keys[:3] + keys[3::2]], "key long"
    )

    assert set(collect_tuples(prune_by_key_ranges(stored_df, lookup_df, "key"))) >= set(
        collect_tuples(lookup_df)
    )


def test_salting_spreads_skewed_project_day_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(halts, "COMPARISONS_PER_SALT", 1000)
    common_exprs = ("1L AS id_projeto", "1 AS valor_pago", "'Paralisado' AS situacao")
    payments_df = spark.range(2000).selectExpr(
        *common_exprs, "id AS id_evento", "timestamp(100 + id) AS ocorrido_em"
    )
    halts_df = spark.range(50).selectExpr(
        *common_exprs, "id AS id_revisao", "timestamp(id) AS revisado_em"
    )

    counts_df = (
        join_payments_to_halts(payments_df, halts_df)
        .groupBy(F.spark_partition_id())
        .count()
    )

    rows_per_task = [count for (count,) in collect_tuples(counts_df, "count")]
    assert sum(rows_per_task) == 100_000 and max(rows_per_task) < 40_000


def test_halt_join_does_not_broadcast_based_on_file_size(spark):
    common_exprs = (
        "pmod(id, 2) AS id_projeto",
        "1 AS valor_pago",
        "'Paralisado' AS situacao",
    )
    hours = range(-800, 800, 15)
    time_expr = "timestamp(3600 * id)"
    hours_df = spark.range(hours.start, hours.stop, hours.step)
    payments_df = materialize(
        hours_df.selectExpr(
            *common_exprs, "id AS id_evento", f"{time_expr} AS ocorrido_em"
        )
    )
    halts_df = materialize(
        hours_df.selectExpr(
            *common_exprs, "id AS id_revisao", f"{time_expr} AS revisado_em"
        )
    )

    joined_df = join_payments_to_halts(payments_df, halts_df).select(
        "id_evento", "id_revisao"
    )

    # Disable AQE broadcasts based on runtime size, leaving only those based on size estimates.
    with override_spark_conf(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        assert "Broadcast" not in get_final_plan(joined_df)
    assert_same_rows(
        joined_df,
        [
            (payment, halt)
            for payment in hours
            for halt in hours
            if payment - halt in range(0, 721, 2)
        ],
    )

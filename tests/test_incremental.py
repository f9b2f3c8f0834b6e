"""Check that stored tables are unaffected by input batching, arrival order and restarts."""

import random
import time
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from casario.catalog import get_all_queries
from casario.jobs.editions import CoverageSnapshots
from casario.jobs.reflag import (
    apply_start_date_revisions,
    get_or_create_flagged_payments,
)
from casario.schema import DELIVERED_TABLES, INTEGER, TEXT, get_id_column, build_schema
from casario.sources import batches, ranges
from casario.sources.batches import TOMBSTONE_COLUMN, BatchLog, UpsertTable
from casario.sources.feeds import ArrivalPeriod
from casario.sources.tables import read_tables
from casario.streaming.intake import run_stream_file_intake
from tests.plain_files import PlainFile
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    feed_timestamp,
    read_rows,
    collect_tuples,
)

QUERIES = get_all_queries()

# The source tables that each streaming query reads incrementally.
STREAM_INPUTS = {
    "stream_clean_payments": ["pagamentos"],
    "stream_beneficiary_quality": ["beneficiarios"],
    "stream_payments_by_stage": ["pagamentos_eventos"],
    "stream_daily_payments": ["pagamentos_eventos"],
    "stream_project_risk": ["projetos_revisoes"],
    "stream_overfunding_alerts": ["pagamentos_eventos"],
    "stream_payments_after_halt": ["pagamentos_eventos", "projetos_revisoes"],
    "stream_unsettled_payments": ["pagamentos_eventos"],
}


@pytest.fixture(autouse=True)
def like_large_histories(monkeypatch):
    """Lower the thresholds so that small tables exercise key-range lookups and batch compaction."""
    monkeypatch.setattr(ranges, "RESTRICT_FROM_BYTES", 100)
    monkeypatch.setattr(batches, "FAN_IN", 2)


def delete_last_commit(output_dir) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def run_incrementally(
    spark,
    run_stream,
    tables: dict,
    streaming_tables: list[str],
    base_dir,
    num_chunks: int = 3,
):
    """Append the input in chunks and run the stream after each, simulating a crash after the second."""
    data_dir = base_dir / "data"
    output_dir = base_dir / "output"
    append_rows(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in streaming_tables},
    )
    for chunk_index in range(num_chunks):
        chunk = {
            name: tables[name][chunk_index::num_chunks] for name in streaming_tables
        }
        if chunk_index == 2:
            delete_last_commit(output_dir)
        result = run_stream(spark, append_rows(data_dir, **chunk), str(output_dir))
    return result


@pytest.mark.parametrize(
    "name", ["stream_overfunding_alerts", "stream_unsettled_payments"]
)
def test_alerts_match_sql_after_each_batch_in_arrival_order(
    spark, untidy, tmp_path, name
):
    events = sorted(
        untidy["pagamentos_eventos"], key=lambda event: event["recebido_em"]
    )
    append_rows(tmp_path, projetos=untidy["projetos"])
    for start in range(0, len(events), 210):
        data_dir = append_rows(tmp_path, pagamentos_eventos=events[start : start + 210])
        assert_matches_sql(
            QUERIES[name](spark, data_dir, str(tmp_path / "out")), name, data_dir
        )


def test_risk_stream_does_not_reprocess_revisions_on_later_run_date(
    spark, untidy_dir, tmp_path
):
    name = "stream_project_risk"
    past_df = QUERIES[name](spark, untidy_dir, str(tmp_path), today=date(2000, 1, 1))
    past_overdue_count = past_df.where("atrasado").count()
    files_before = set(tmp_path.rglob("*.parquet"))

    current_df = QUERIES[name](spark, untidy_dir, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert current_df.where("atrasado").count() > past_overdue_count
    assert_matches_sql(current_df, name, untidy_dir)


def make_event_feeder(spark, query_name: str, base_dir, column: str):
    """Return a function that processes (hour, status, amount) events and collects one result column."""
    event_ids = count(1)

    def feed_events(*events: tuple) -> list:
        rows = [
            dict(
                id_evento=next(event_ids),
                ocorrido_em=feed_timestamp(hour),
                id_pagamento=1,
                id_projeto=1,
            )
            | dict(status_pagamento=status, valor_pago=amount)
            for hour, status, amount in events
        ]
        data_dir = append_rows(base_dir, pagamentos_eventos=rows)
        result = QUERIES[query_name](spark, data_dir, str(base_dir / "out"))
        return [value for (value,) in collect_tuples(result, column)]

    return feed_events


def test_late_events_update_and_retract_alert_but_subsequent_refunds_do_not(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        projetos=[{"id_projeto": 1, "valor_total": 100, "valor_repassado": 60}],
    )
    feed_events = make_event_feeder(
        spark, "stream_overfunding_alerts", tmp_path, "saldo"
    )

    assert feed_events((10, "Pago", 40), (20, "Pago", 5), (30, "Devolvido", 50)) == [
        105
    ]
    assert feed_events((5, "Pago", 1)) == [101]
    assert feed_events((1, "Devolvido", 6)) == []


def test_deadline_expires_in_event_time_and_late_settlement_clears_alert(
    spark, tmp_path
):
    feed_events = make_event_feeder(
        spark, "stream_unsettled_payments", tmp_path, "aberto_em"
    )

    assert feed_events((0, "Pago", 1), (1, "Em aberto", 1), (721, "other", 1)) == []
    assert feed_events((722, "other", 1)) == [feed_timestamp(1)]
    assert feed_events((721, "Pago", 1)) == []


def reference_ingestion_summary(deliveries: list[dict]) -> list[tuple]:
    summary = []
    for table in DELIVERED_TABLES:
        files = [file for file in deliveries if file["tabela"] == table]
        distinct_files = {
            (file["codificacao"], file["conteudo"]): PlainFile.of(file)
            for file in files
        }
        rows = [row for file in distinct_files.values() for row in file.rows()]
        ids = {row[get_id_column(table)] for row in rows} - {None}
        rejected_count = sum(file.surplus for file in distinct_files.values())
        duplicate_count = len(files) - len(distinct_files)
        summary.append(
            (
                table,
                len(distinct_files),
                duplicate_count,
                len(rows),
                len(ids),
                rejected_count,
            )
        )
    return summary


def test_ingestion_loads_each_distinct_file_once_across_restarts(
    spark, untidy, tmp_path
):
    result = run_incrementally(
        spark, run_stream_file_intake, untidy, ["remessas"], tmp_path
    )
    assert_same_rows(result, reference_ingestion_summary(untidy["remessas"]))


def test_ingestion_matches_reference_on_sample_files(spark, sample_dir):
    expected = reference_ingestion_summary(read_rows(sample_dir, "remessas"))
    assert_same_rows(run_stream_file_intake(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name, failing_write",
    [("upsert_projects", 4), ("upsert_payments", 5), ("refresh_deficit_coverage", 10)],
)
def test_feed_jobs_resume_after_failed_write(
    spark, untidy_dir, tmp_path, monkeypatch, name, failing_write
):
    original_write = BatchLog.write
    write_counter = count(1)

    def write_or_fail(log, batch_id, df):
        if next(write_counter) == failing_write:
            raise OSError("stopped by the test")
        return original_write(log, batch_id, df)

    monkeypatch.setattr(BatchLog, "write", write_or_fail)
    with pytest.raises(OSError):
        QUERIES[name](spark, untidy_dir, str(tmp_path))

    assert_matches_sql(
        QUERIES[name](spark, untidy_dir, str(tmp_path)), name, untidy_dir
    )


@pytest.mark.parametrize(
    "name, feed, key",
    [
        ("upsert_projects", "projetos_revisoes", "id_projeto"),
        ("upsert_payments", "pagamentos_eventos", "id_pagamento"),
        ("refresh_deficit_coverage", "projetos_revisoes", None),
    ],
)
def test_feed_jobs_process_late_rows_in_open_and_closed_periods(
    spark, untidy, tmp_path, name, feed, key
):
    def arrives_late(index: int, row: dict) -> bool:
        received_at = row["recebido_em"]
        return (
            received_at >= feed_timestamp(1700)
            or received_at.month == 6
            or index % 7 == 0
        )

    output_dir = tmp_path / "out"
    indexed_rows = list(enumerate(untidy[feed]))
    early_rows = [row for index, row in indexed_rows if not arrives_late(index, row)]
    late_rows = [row for index, row in indexed_rows if arrives_late(index, row)]
    QUERIES[name](
        spark, append_rows(tmp_path, **untidy | {feed: early_rows}), str(output_dir)
    )
    data_dir = append_rows(tmp_path, **{feed: late_rows})

    assert_matches_sql(QUERIES[name](spark, data_dir, str(output_dir)), name, data_dir)
    if key:
        (quarantine_dir,) = output_dir.glob("*/quarentena")
        null_key_count = sum(row[key] is None for row in untidy[feed])
        assert spark.read.parquet(str(quarantine_dir)).count() == null_key_count > 0


def test_republishing_month_overwrites_only_its_partition(spark, untidy_dir, tmp_path):
    tables = read_tables(
        spark, untidy_dir, "projetos", "projetos_revisoes", "municipios"
    )
    snapshots = CoverageSnapshots(*tables, str(tmp_path))
    published_rows = collect_tuples(snapshots.refresh())
    files_before = set(tmp_path.glob("edicoes/*/*.parquet"))

    snapshots.publish(ArrivalPeriod(date(2026, 6, 1)))

    changed_files = files_before ^ set(tmp_path.glob("edicoes/*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"batch=202606"}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "edicoes")).drop("batch"), published_rows
    )


def test_reflagging_keeps_every_payment_and_is_idempotent(
    spark, untidy, untidy_dir, tmp_path
):
    table_names = ("pagamentos", "projetos", "projetos_revisoes")
    payments, projects, revisions = read_tables(spark, untidy_dir, *table_names)
    table = get_or_create_flagged_payments(payments, projects, str(tmp_path))
    revised_ids = {
        revision["id_projeto"] for revision in untidy["projetos_revisoes"]
    } - {None}
    before = collect_tuples(table.read())

    apply_start_date_revisions(table, revisions)
    after = collect_tuples(table.read())
    apply_start_date_revisions(table, revisions)

    assert_same_rows(table.read(), after)
    assert_same_rows([row[:6] for row in after], [row[:6] for row in before])
    assert_same_rows(
        *(
            [row for row in rows if row[1] not in revised_ids]
            for rows in (after, before)
        )
    )


def test_incremental_reflagging_matches_single_run(spark, tmp_path):
    append_rows(
        tmp_path,
        projetos=[{"id_projeto": n, "dt_inicio": "2020-01-01"} for n in (1, 2, 3)],
        pagamentos=[{"id_projeto": n, "dt_pagamento": "2020-06-01"} for n in (1, 2, 3)],
    )
    # Project 1 is revised twice, project 2 is revised and reverted, and project 3 is revised last.
    start_dates_by_run = [
        {1: "2021-01-01", 2: "2021-01-01"},
        {1: "2021-02-01", 2: "2020-01-01"},
        {3: "2022-01-01"},
    ]
    for run, start_dates in enumerate(start_dates_by_run):
        metadata = {
            "operacao": "U",
            "revisado_em": feed_timestamp(run),
            "recebido_em": feed_timestamp(run),
        }
        revisions = [
            metadata
            | {
                "id_revisao": 10 * run + project_id,
                "id_projeto": project_id,
                "dt_inicio": start_date,
            }
            for project_id, start_date in start_dates.items()
        ]
        data_dir = append_rows(tmp_path, projetos_revisoes=revisions)
        changed_df = QUERIES["reflag_payments"](spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(changed_df, "reflag_payments", data_dir)
    assert sorted(collect_tuples(changed_df, "id_projeto")) == [(1,), (3,)]


def test_upsert_table_is_consistent_across_replays_and_compaction(spark, tmp_path):
    schema = build_schema(key=INTEGER, version=INTEGER, value=TEXT)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    initial_rows = [(None, None, "no key")] * 2 + [
        (key, None, "start") for key in [*range(20), 3, 19]
    ]
    table.start(spark.createDataFrame(initial_rows, schema))
    rng, latest_by_key = random.Random(0), {}
    versions = rng.sample(range(100), 100)

    for batch_id in range(5):
        changes = [
            (rng.randrange(12), versions.pop(), str(batch_id), rng.random() < 0.3)
            for _ in range(8)
        ]
        changes_df = spark.createDataFrame(changes, [*schema.names, TOMBSTONE_COLUMN])
        for _ in range(2):
            table.merge(batch_id, changes_df, ["version"])
        for change in changes:
            latest_by_key[change[0]] = max(change, latest_by_key.get(change[0], change))

        unchanged_rows = [row for row in initial_rows if row[0] not in latest_by_key]
        upserted_rows = [
            tuple(row) for *row, is_deleted in latest_by_key.values() if not is_deleted
        ]
        assert_same_rows(table.read(), unchanged_rows + upserted_rows)

    assert table.merge(5, changes_df, ["version"]).applied.isEmpty()
    assert_same_rows(table.read(before=0), initial_rows)
    assert (tmp_path / "span=4" / "batch=3").exists()


def test_compaction_does_not_rewrite_base_table(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).withColumn("value", F.xxhash64("id"))
    table = UpsertTable(spark, str(tmp_path), df.schema, ["id"])
    table.start(df)
    for batch_id, changed_count in enumerate([10, 10, 50_000, 10]):
        table.replace(batch_id, df.where(F.col("id") < changed_count))

    assert spark.read.parquet(str(tmp_path / "span=2" / "batch=1")).count() == 10
    assert spark.read.parquet(str(tmp_path / "span=4" / "batch=3")).count() == 50_000
    assert table.read().count() == 100_000


def test_batch_log_skips_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(1).schema)
    log.write(0, spark.range(2))
    log.write(1, spark.range(5))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()

    assert_same_rows(log.read(), [(0,), (1,)])

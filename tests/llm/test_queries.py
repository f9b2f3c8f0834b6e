"""Tests for the corpus queries and pipeline on realistic and empty tables."""

import html
import re
import zlib
from collections import Counter
from functools import partial
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from casario.concurrency import execute_concurrently
from casario.llm import queries
from casario.llm.corpus import read_corpus_table
from casario.sources.storage import materialize
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.llm.test_near_dedup import reference_clusters
from tests.llm.test_packing import assert_packed_without_gaps, encode_texts
from tests.support import assert_same_rows, read_rows, collect_tuples

QUERIES = {"pipeline": corpus_pipeline.run, **queries.get_all_corpus_queries()}

NOTICES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General Public License": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture
def without_python():
    """Fail the test if a written DataFrame uses Python on executors or a Cartesian or nested-loop join."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@pytest.mark.parametrize("rows", [0, 3])
def test_handles_empty_and_all_null_tables(spark, sample_dir, tmp_path, rows):
    for filename in ("documents.parquet", "labels.parquet", "pages.parquet"):
        schema = pq.read_schema(f"{sample_dir}/{filename}")
        pq.write_table(pa.Table.from_pylist([{}] * rows, schema), tmp_path / filename)

    def count_rows(query) -> int:
        return len(query(spark, str(tmp_path)).collect())

    counts = execute_concurrently(
        spark, (partial(count_rows, query) for query in QUERIES.values())
    )
    # With no tokens the mixing budget is zero, so these two queries return no rows.
    expected = dict.fromkeys(QUERIES, rows) | {"source_mixing": 0, "pipeline": 0}
    assert dict(zip(QUERIES, counts)) == expected


def test_exact_dedup(spark, sample_dir):
    reference_sql = queries.get_crosscheck_sql("exact_dedup")
    assert_matches_corpus_sql(
        queries.run_exact_dedup(spark, sample_dir), reference_sql, sample_dir
    )


def test_token_counts(spark, sample_dir, texts):
    counts = [len(ids) - 1 for ids in encode_texts(list(texts.values()))]
    expected = [(i, len(texts[i].encode()), n, n > 512) for i, n in zip(texts, counts)]
    assert_same_rows(queries.run_token_counts(spark, sample_dir), expected)


def test_license_scan(spark, sample_dir, texts, without_python):
    licenses_df = materialize(queries.run_license_scan(spark, sample_dir))
    expected = {
        i: sorted(NOTICES[name] for name in NOTICES if name in texts[i]) for i in texts
    }
    assert dict(collect_tuples(licenses_df, "doc_id", "families")) == expected


def test_near_dedup(spark, sample_dir, texts):
    doc_ids = sorted(texts)
    clusters = reference_clusters([texts[i] for i in doc_ids])
    result_df = queries.run_near_dedup(spark, sample_dir)
    assert dict(collect_tuples(result_df, "doc_id", "class_id")) == {
        doc_ids[n]: doc_ids[min(clusters[n])] for n in clusters
    }


def test_substring_dedup_removes_nearly_all_long_duplicates(spark, sample_dir, texts):
    def count_duplicate_ngrams(corpus_texts) -> int:
        word_lists = [text.split() for text in corpus_texts]
        ngram_sets = [
            {" ".join(words[n : n + 50]) for n in range(len(words) - 49)}
            for words in word_lists
        ]
        return sum(map(len, ngram_sets)) - len(set().union(*ngram_sets))

    deduped_texts = dict(
        collect_tuples(queries.run_substring_dedup(spark, sample_dir), "doc_id", "text")
    )
    assert count_duplicate_ngrams(
        deduped_texts.values()
    ) < 0.005 * count_duplicate_ngrams(texts.values())
    assert sum(deduped_texts[i] == texts[i] for i in texts) > 0.7 * len(texts)


def test_source_mixing(spark, sample_dir, texts, without_python):
    mixed_df = materialize(queries.run_source_mixing(spark, sample_dir))
    tokens_by_domain = Counter()
    for domain, count in collect_tuples(mixed_df, "domain", "n_tokens"):
        tokens_by_domain[domain] += count
    budget = sum(len(text.split()) for text in texts.values())
    shares = {domain: count / budget for domain, count in tokens_by_domain.items()}
    assert shares == pytest.approx(queries.MIX_LEVELS[0].weights, abs=0.02)


def test_quality_rules(spark, sample_dir):
    checked_df = materialize(queries.run_quality_rules(spark, sample_dir))
    assert_matches_corpus_sql(
        checked_df.drop("kept"), queries.get_crosscheck_sql("base_measures"), sample_dir
    )
    assert checked_df.where("base_failed AND kept").isEmpty()
    labeled_df = checked_df.where("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    match_counts = Counter(
        kept == bool(label)
        for kept, label in collect_tuples(labeled_df, "kept", "quality")
    )
    assert match_counts[True] > 0.97 * match_counts.total()


def test_html_extraction(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.run_html_extraction(spark, sample_dir), expected)


def test_sequence_packing(spark, sample_dir, texts):
    packed = queries.run_sequence_packing(spark, sample_dir).toArrow()
    token_ids_by_doc = dict(zip(texts, encode_texts(list(texts.values()))))
    for doc_id, start, length, checksum in collect_tuples(
        packed, "doc_id", "start", "length", "ids_crc32"
    ):
        chunk_ids = token_ids_by_doc[doc_id][start : start + length]
        assert checksum == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in chunk_ids)
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(packed["length"].to_pylist()) == total_tokens
    assert assert_packed_without_gaps(packed, 1024) < 1.005 * total_tokens / 1024


def test_toxicity_on_held_out_labels(spark, large_sample_dir):
    scored_df = materialize(queries.run_toxicity(spark, large_sample_dir))
    for doc_id, held_out in collect_tuples(scored_df, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    confusion_matrix = Counter(
        collect_tuples(
            scored_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_takes_effect_on_previous_stage_output(spark, sample_dir):
    columns = ("doc_id", "text", "lang", "source")
    rows = [
        tuple(row[name] for name in columns)
        for row in read_rows(sample_dir, "documents")
    ]
    documents_df = make_corpus_df(
        spark,
        rows + [(*row, None, None) for row in make_edge_case_rows()],
        "lang",
        "source",
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, sample_dir))
        assert filtered_df.dtypes == documents_df.dtypes
        assert Counter(collect_tuples(filtered_df, *columns)) < Counter(
            collect_tuples(documents_df, *columns)
        )
        assert_preserves_columns(filtered_df)
        documents_df = filtered_df
    remaining_texts = [text or "" for (text,) in collect_tuples(documents_df, "text")]
    assert all(
        len(cluster) == 1 for cluster in reference_clusters(remaining_texts).values()
    )
    first_chunks_df = packing_stage(spark, documents_df, sample_dir).where("piece = 0")
    assert Counter(collect_tuples(first_chunks_df, "doc_id")) == Counter(
        collect_tuples(documents_df, "doc_id")
    )

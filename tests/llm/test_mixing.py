from collections import Counter

import pytest
from pyspark.sql import functions as F

from casario.llm.corpus import document_key
from casario.llm.mixing import MixLevel, MixConfig, allocate_leaf_budgets, mix_sources
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_tuples

LEVELS = (
    MixLevel("lang", {"en": 3, "de": 1, "xx": 0}),
    MixLevel("source", {"wiki": 2}),
)
AVAILABLE_BY_GROUP = {
    ("en", "wiki"): 100,
    ("en", "web"): 900,
    ("de", "wiki"): 5000,
    ("de", None): 5000,
    ("xx", "web"): 1000,
}


@pytest.mark.parametrize(
    "options, expected",
    [
        (dict(total_tokens=120), [60, 30, 20, 10]),
        (dict(total_tokens=1200), [100, 800, 200, 100]),
        (dict(total_tokens=1200, max_epochs=4), [400, 500, 200, 100]),
        (dict(corpus_share=1 / 3), [100, 900, 2000, 1000]),
        (dict(total_tokens=10**15, max_epochs=2), [200, 1800, 10_000, 10_000]),
    ],
    ids=[
        "by weight",
        "siblings first",
        "epochs",
        "then ancestors",
        "beyond the supply",
    ],
)
def test_allocates_leaf_budgets(spark, options, expected):
    rows = [(list(path), tokens) for path, tokens in AVAILABLE_BY_GROUP.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    budgets = collect_tuples(
        allocate_leaf_budgets(leaves_df, MixConfig(LEVELS, **options)), "path", "budget"
    )
    assert {tuple(path): budget for path, budget in budgets} == dict(
        zip(AVAILABLE_BY_GROUP, expected)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_samples_shuffled_epoch_prefix_closest_to_each_leaf_budget(spark, seed):
    rows = [(n, "w " * (1 + n % 19), "hot" if n % 40 else "rare") for n in range(4000)]
    documents_df = make_corpus_df(spark, rows, "source")
    config = MixConfig(
        [MixLevel("source", {"hot": 4})], total_tokens=12_500, max_epochs=3, seed=seed
    )

    expected = []
    doc_hash = F.xxhash64(document_key())
    epoch_hashes = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(epoch), doc_hash) for epoch in range(3))
    )
    sort_keys = dict(collect_tuples(documents_df.select("doc_id", epoch_hashes)))
    for source, remaining_budget in (("hot", 10_000), ("rare", 2_500)):
        source_docs = [
            (n, len(text.split())) for n, text, label in rows if label == source
        ]
        candidates = sorted(
            (e, sort_keys[n][e], n, n_tokens)
            for n, n_tokens in source_docs
            for e in range(3)
        )
        for epoch, _, n, n_tokens in candidates:
            if 2 * remaining_budget >= n_tokens:
                expected.append((n, epoch, n_tokens))
            remaining_budget -= n_tokens
    mixed_df = mix_sources(documents_df.repartition(5 + seed), config)
    assert_same_rows(collect_tuples(mixed_df, "doc_id", "epoch", "n_tokens"), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_large_leaf_meets_budget_exactly_with_custom_token_counts(spark):
    documents_df = spark.range(70_000).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source"
    )
    config = MixConfig([MixLevel("source")], total_tokens=3 * 12_345)
    assert mix_sources(documents_df, config, tokens=F.lit(3)).count() == 12_345


def test_duplicate_rows_are_sampled_all_or_none(spark):
    documents_df = make_corpus_df(
        spark, [(n % 10, "a b", None) for n in range(50)], "source"
    )
    mixed_df = mix_sources(
        documents_df, MixConfig([MixLevel("source")], corpus_share=0.52)
    )
    assert list(Counter(collect_tuples(mixed_df, "doc_id")).values()) == [5] * 5


def test_handles_edge_case_rows(spark):
    documents_df = make_corpus_df(
        spark, [(*row, None, None) for row in make_edge_case_rows()], "lang", "source"
    )
    mixed_df = mix_sources(
        documents_df, MixConfig(LEVELS, corpus_share=2, max_epochs=2)
    )
    expected = [
        (i, text, e, len((text or "").split()))
        for i, text in make_edge_case_rows()
        for e in (0, 1)
    ]
    assert_same_rows(
        collect_tuples(mixed_df, "doc_id", "text", "epoch", "n_tokens"), expected
    )
    assert_preserves_columns(mixed_df, "epoch")


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixLevel("lang", {"en": -1})

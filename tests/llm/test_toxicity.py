"""The insults and their misspellings in this module are synthetic test data."""

import numpy as np
import pytest

from casario.llm import toxicity
from casario.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

INSULTS = ("blockhead", "nincompoop", "numbskull")
TEXTS = [
    generate_text(n, 40) + (f" You {INSULTS[n % 3]}!" if n % 5 == 0 else " You too!")
    for n in range(400)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(400)]


def fit(spark, rows, labels, **options):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(make_corpus_df(spark, rows), labels, **options)


def predict_labels(spark, model, texts: list[str]) -> list[int]:
    scored_df = score_toxicity(make_corpus_df(spark, enumerate(texts)), model)
    return [
        predicted
        for _, predicted in sorted(collect_tuples(scored_df, "doc_id", "predicted"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, enumerate(TEXTS), LABELS)


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    words = ["BLOCKHEADS", "blockheaad", "nincompo0p", "numbskul", "window", "garden"]
    texts = [
        f"{generate_text(1000 + n, 15)} {word}, {generate_text(2000 + n, 15)}"
        for n, word in enumerate(words)
    ]
    assert predict_labels(spark, model, texts) == [1, 1, 1, 1, 0, 0]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(1, 200_000)
    assert predict_labels(
        spark, model, [clean_text, clean_text + " numbskull" * 6000]
    ) == [0, 1]


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = [*enumerate(TEXTS), *enumerate(TEXTS), (500, "a"), (501, "b"), (None, "c")][
        ::-1
    ]
    labels = [*LABELS, *LABELS, (500, 0), (500, 1), (501, None), (None, 1), (502, 1)]
    np.testing.assert_array_equal(fit(spark, rows, labels).embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_classifier", lambda texts, labels, *_: (texts, labels)
    )
    duplicate_id_rows = [(n % 2, text) for n, text in enumerate(TEXTS)]
    _, labels = fit(spark, duplicate_id_rows, LABELS, rows_per_class=30)
    assert np.bincount(labels).tolist() == [30, 30]
    texts, _ = fit(spark, enumerate(TEXTS), LABELS, bytes_per_class=2000)
    assert 3000 < sum(map(len, texts.to_pylist())) <= 4000


def test_predicts_non_toxic_when_trained_on_single_class(spark):
    model = fit(spark, make_edge_case_rows(), [(1, 1), (5, 1)])
    assert predict_labels(spark, model, ["", generate_text(5, 60)]) == [0, 0]


def test_handles_edge_case_rows(spark, model):
    documents_df = make_corpus_df(
        spark, [*make_edge_case_rows(), (5, "blockhead"), (None, "blockhead")]
    )
    scored_df = score_toxicity(documents_df, model)
    assert all(
        0 <= s <= 1 and p == (s >= 0.5)
        for s, p in collect_tuples(scored_df, "score", "predicted")
    )
    assert_preserves_columns(scored_df, "score")

    non_toxic_df = drop_toxic(documents_df, model)
    assert_same_rows(
        collect_tuples(non_toxic_df, "doc_id", "text"), make_edge_case_rows()
    )
    assert_preserves_columns(non_toxic_df)

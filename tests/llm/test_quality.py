import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casario.llm.measures import MEASURES, MeasuredTexts
from casario.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    apply_rules,
    rank_by_rejections_per_cost,
    check_quality,
    order_rules,
)
from casario.llm.queries import REPORTED_MEASURES
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = st.sampled_from(
    ["a ", "b ", "a b a b a ", "\n", "\r", "\x0b", "\x1c", "\xa0", "é#", "|"]
)

# Synthetic low-quality texts, each designed to fail exactly one rule.
WORDS = generate_text(1, 100).split()
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 9),
    "repeated_phrases": " ".join(WORDS + WORDS[:20]),
    "repeated_lines": "".join(f"{word} {word}s\nclick here today\n" for word in WORDS),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(50)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "symbols": " ".join(f"{word}#" for word in WORDS),
    "words_without_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "bullet_lines": "".join(f"- {word} {word}s {word}ed\n" for word in WORDS),
    "cut_off_lines": "".join(f"{word} {word}s...\n" for word in WORDS),
}


def reference_quality_metrics(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=6))
def test_metrics_match_reference_implementation(texts):
    metrics = MeasuredTexts(pa.array(texts)).with_measures(MEASURES)
    actual = zip(*(metrics[name].tolist() for name in REPORTED_MEASURES))
    assert list(actual) == list(map(reference_quality_metrics, texts))


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    documents_df = make_corpus_df(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(2, 100)])
    )
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        results = sorted(
            collect_tuples(
                apply_rules(documents_df, rules), "doc_id", "rejected_by", "kept"
            )
        )
        assert [row[1:] for row in results] == [
            *((name, False) for name in LOW_QUALITY_TEXTS),
            (None, True),
        ]


def test_rules_short_circuit_on_first_rejection(spark):
    def is_too_long(texts):
        assert texts["n_words"].all()
        return texts["n_words"] > 50

    documents_df = make_corpus_df(
        spark, enumerate(["", generate_text(1, 20), None, generate_text(2, 60)] * 3)
    )
    result_df = apply_rules(
        documents_df, [DEFAULT_RULES[0], QualityRule("long", is_too_long)]
    )
    assert Counter(collect_tuples(result_df, "rejected_by")) == {
        ("few_words",): 6,
        ("long",): 3,
        (None,): 3,
    }


def test_rule_ranking_ignores_already_rejected_rows():
    rejection_matrix = np.array(
        [[1, 1, 0]] * 50 + [[0, 1, 0]] * 5 + [[0, 0, 1]] * 10, bool
    )
    assert rank_by_rejections_per_cost(rejection_matrix, np.array([1, 1, 1])) == [
        1,
        2,
        0,
    ]
    assert rank_by_rejections_per_cost(rejection_matrix, np.array([1, 2, 0.1])) == [
        2,
        0,
        1,
    ]


def test_orders_cheap_and_selective_rules_first(spark):
    def expensive_predicate(texts):
        sum(range(2_000_000))
        return texts["n_chars"] % 2 == 0

    rules = [
        QualityRule("costly", expensive_predicate),
        QualityRule("cheap", lambda texts: texts["n_chars"] % 3 == 0),
    ]
    documents_df = make_corpus_df(spark, ((n, "x" * n) for n in range(300)))
    ordered_rules = order_rules(documents_df, rules, sample_rows=100)
    assert [rule.name for rule in ordered_rules] == ["cheap", "costly"]


def test_handles_edge_case_rows(spark):
    checked_df = check_quality(
        make_corpus_df(spark, make_edge_case_rows()), report=REPORTED_MEASURES
    )
    expected = [
        (i, *reference_quality_metrics(text or ""), len(text or "") > 100)
        for i, text in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_tuples(checked_df, "doc_id", *REPORTED_MEASURES, "kept"), expected
    )
    assert_preserves_columns(checked_df, "kept")

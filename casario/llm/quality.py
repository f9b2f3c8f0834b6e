"""Quality rules, applied as a cascade that short-circuits at a document's first rejection.

Each rule is profiled on a sample, and the rules are then ordered by how many of the remaining
documents they reject per second of CPU time. The order affects the job's cost and which rule is
reported for a document that fails several, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casario.llm.arrays import map_slices, iter_slices
from casario.llm.corpus import sanitize_text, expand_struct
from casario.llm.measures import MeasuredTexts

SAMPLE_ROWS = 2_000

# Enough rows per task that startup overhead does not dominate the timings.
_SAMPLE_ROWS_PER_TASK = 500


class QualityRule(NamedTuple):
    """A named rule whose vectorised `rejects` predicate flags the texts that fail it."""

    name: str
    rejects: Callable[[MeasuredTexts], np.ndarray]


def make_max_percent_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> QualityRule:
    """Build a rule that rejects texts where one metric exceeds `max_percent` of another."""
    return QualityRule(
        name, lambda texts: 100 * texts[numerator] > max_percent * texts[denominator]
    )


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Most thresholds follow Rae et al., "Scaling language models" (2021), appendix A.
DEFAULT_RULES = (
    QualityRule("few_words", lambda texts: texts["n_words"] < MIN_WORDS),
    make_max_percent_rule(
        "repeated_phrases", "n_repeat_words", "n_words", MAX_REPEATED_PERCENT
    ),
    make_max_percent_rule("repeated_lines", "dup_line_chars", "n_chars", 30),
    make_max_percent_rule("stuttering", "n_echo_words", "n_words", 30),
    QualityRule(
        "short_words", lambda texts: texts["word_chars"] < 2 * texts["n_words"]
    ),
    QualityRule(
        "long_words", lambda texts: texts["word_chars"] > 12 * texts["n_words"]
    ),
    make_max_percent_rule("symbols", "n_symbols", "n_words", 10),
    make_max_percent_rule("words_without_letters", "n_letterless_words", "n_words", 40),
    make_max_percent_rule("shouting", "n_capital_words", "n_words", 50),
    make_max_percent_rule("bullet_lines", "n_bullet_lines", "n_lines", 90),
    make_max_percent_rule("cut_off_lines", "n_ellipsis_lines", "n_lines", 30),
)


def check_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules for these documents with `order_rules`, then run `apply_rules`.

    Sampling requires an extra scan of the documents. To avoid it, order the rules on a few files
    or on an earlier crawl and call `apply_rules` directly.
    """
    return apply_rules(
        documents, order_rules(documents, rules, report, sample_rows), report
    )


def apply_rules(
    documents: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics named in `report`, `rejected_by` (the first failed rule) and `kept`.

    Reported metrics are computed for every document; all others are computed lazily, for the
    documents that remain when a rule first needs them. All metrics are 0 for null or empty text.
    Each row is evaluated independently on its full text, so ids and duplicate rows have no effect.
    Empty input returns no rows.
    """

    def evaluate_slice(values: pa.Array) -> pa.Array:
        texts = MeasuredTexts(values)
        reported_metrics = [texts[name] for name in report]
        reasons = np.full(len(values), None, object)
        remaining_indices = np.arange(len(values))
        for rule in rules:
            if not len(remaining_indices):
                break
            rejected = rule.rejects(texts)
            if rejected.any():
                reasons[remaining_indices[rejected]] = rule.name
                remaining_indices, texts = remaining_indices[~rejected], texts.where(
                    ~rejected
                )
        rejected_by = pa.array(reasons, pa.string())
        return pa.StructArray.from_arrays(
            [*reported_metrics, rejected_by, rejected_by.is_null()],
            [*report, "rejected_by", "kept"],
        )

    @F.arrow_udf(
        "".join(f"{name} long, " for name in report)
        + "rejected_by string, kept boolean"
    )
    def evaluate_rules(values: pa.Array) -> pa.Array:
        return map_slices(evaluate_slice, values)

    return expand_struct(documents, evaluate_rules(sanitize_text()))


def order_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Sort rules by descending rejections per unit cost, profiled on about `sample_rows` documents.

    A rule's rejection count excludes documents rejected by an earlier rule, and its cost excludes
    the metrics in `report`, which are computed anyway.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            base_texts = MeasuredTexts(values).with_measures(report)
            rejection_masks, seconds = [], []
            for rule in rules:
                texts = base_texts.where(np.ones(len(values), bool))
                start_time = time.thread_time()
                rejection_masks.append(rule.rejects(texts))
                seconds.append((time.thread_time() - start_time) / len(values))
            yield pa.record_batch(
                {
                    "rejected": np.transpose(rejection_masks).tolist(),
                    "seconds": [seconds] * len(values),
                }
            )

    if len(rules) < 2:
        return list(rules)
    profile_rows = (
        documents.select(sanitize_text())
        .sample(min(1.0, sample_rows / max(documents.count(), 1)), seed=0)
        .repartition(sample_rows // _SAMPLE_ROWS_PER_TASK + 1)
        .mapInArrow(profile_rules, "rejected array<boolean>, seconds array<double>")
        .collect()
    )
    if not profile_rows:
        return list(rules)
    rejected, seconds = (np.array(column) for column in zip(*profile_rows))
    return [
        rules[index]
        for index in rank_by_rejections_per_cost(rejected, seconds.mean(axis=0))
    ]


def rank_by_rejections_per_cost(rejected: np.ndarray, costs: np.ndarray) -> list[int]:
    """Greedily order the columns of a document-by-rule rejection matrix by rejections per cost."""
    order, remaining = [], list(range(len(costs)))
    while remaining:
        # A pseudocount of 0.5 ensures that rules with no rejections are ordered by cost.
        scores = (rejected[:, remaining].sum(axis=0) + 0.5) / np.maximum(
            costs[remaining], 1e-12
        )
        order.append(remaining.pop(int(scores.argmax())))
        rejected = rejected[~rejected[:, order[-1]]]
    return order

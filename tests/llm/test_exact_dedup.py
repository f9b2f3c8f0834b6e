import hashlib
import random
from collections import defaultdict

import pytest

from casario.llm.exact_dedup import ExactDedup
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_tuples


def reference_duplicate_flags(rows, choose) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    flags = []
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text).digest()
        flags += [
            (i, keep_id, len(ids), n == ids.index(keep_id), digest)
            for n, i in enumerate(ids)
        ]
    return flags


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_cases_match_reference(spark, keep, choose):
    rows = [
        *make_edge_case_rows(),
        (-7, "ONE"),
        (None, "One"),
        (8, "É"),
        (9, "é"),
        (10, "one "),
    ]
    rows += [(None, "no id"), (None, "NO ID")]
    assert_same_rows(
        ExactDedup(keep).mark(make_corpus_df(spark, rows)),
        reference_duplicate_flags(rows, choose),
    )


def test_deep_tree_with_hot_key_matches_reference(spark):
    rng = random.Random(1)
    rows = [
        (n - 2000, "hot" if n % 3 == 0 else str(rng.randrange(2500)))
        for n in range(6000)
    ]
    dedup = ExactDedup(fan_in=3, entries_per_node=100)
    assert_same_rows(
        dedup.mark(make_corpus_df(spark, rows)), reference_duplicate_flags(rows, min)
    )


def test_texts_with_colliding_digests_are_not_merged(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "AB"), (4, "cd"), (5, "ef")]
    flagged = ExactDedup(digest=lambda data: bytes(32)).mark(
        make_corpus_df(spark, rows)
    )
    assert dict(collect_tuples(flagged, "doc_id", "keep_id")) == {
        1: 1,
        2: 2,
        3: 1,
        4: 2,
        5: 5,
    }


def test_drop_copies_keeps_one_full_row_per_text(spark):
    documents = make_corpus_df(spark, make_edge_case_rows())
    deduplicated = ExactDedup().drop_copies(documents)
    assert deduplicated.columns == documents.columns
    expected = set(make_edge_case_rows()) - {(2, ""), (None, None)}
    assert_same_rows(collect_tuples(deduplicated, "doc_id", "text"), list(expected))
    assert_preserves_columns(deduplicated)

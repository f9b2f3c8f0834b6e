import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from casario.llm.darts import compute_signatures
from casario.llm.links import find_connected_components
from casario.llm.near_dedup import NearDedup
from casario.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    edited,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_tuples,
)


def reference_shingle_weights(text: str) -> Counter:
    words = text.lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def reference_clusters(texts: list[str]) -> dict[int, set[int]]:
    """Map each text index to its near-duplicate cluster by comparing all pairs that share a shingle."""
    shingle_weights = list(map(reference_shingle_weights, texts))
    inverted_index = {}
    for text_idx, weights in enumerate(shingle_weights):
        for shingle in weights:
            inverted_index.setdefault(shingle, []).append(text_idx)
    pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(shingle_weights[a], shingle_weights[b]) >= 0.8 - 1e-9
    ]
    singletons = [(text_idx, None) for text_idx in range(len(texts))]
    return reference_connected_components(
        [*singletons, *((node, edge) for edge in edges for node in edge)]
    )


def make_overlapping_texts() -> list[str]:
    """Build variants on both sides of the similarity threshold, an edit chain, and texts sharing a passage."""
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    variants = [
        edited(base_text, rng.sample(range(150), 1 + n % 5), "xy"[n % 2])
        for n in range(120)
    ]
    edit_chain = [edited(generate_text(2, 150), range(0, 14 * n, 7)) for n in range(10)]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + n // 2, 15 + n // 2 % 9)} {n}"
        for n in range(80)
    ]
    return variants + edit_chain + shared_prefix_texts


@pytest.mark.parametrize(
    "first, second",
    [
        (generate_text(1, 400), edited(generate_text(1, 400), range(0, 400, 45))),
        (generate_text(1, 8), generate_text(1, 8) + " more"),
        (generate_text(1, 30), " ".join([generate_text(1, 30)] * 9)),
        (generate_text(1, 30_000), generate_text(1, 12_000)),
        (generate_text(1, 50), generate_text(2, 50)),
    ],
    ids=["edited", "short", "weighted", "long", "unrelated"],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    first_signature, second_signature = compute_signatures(
        JaccardSimilarity().bags(pa.array([first, second])), 4096
    )
    expected = reference_similarity(
        reference_shingle_weights(first), reference_shingle_weights(second)
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "two words", generate_text(1, 500)]
    batched = compute_signatures(JaccardSimilarity().bags(pa.array(texts)), 64)
    unbatched = [
        compute_signatures(JaccardSimilarity().bags(pa.array([text])), 64)[0].tolist()
        for text in texts
    ]
    assert batched.tolist() == unbatched


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = NearDedup(JaccardSimilarity(threshold)).banding()
    assert (1 - threshold**rows_per_band) ** num_bands <= 1e-4


def test_clusters_match_all_pairs_reference(spark):
    words = generate_text(9, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts = (
        make_overlapping_texts()
        + boundary_texts
        + [generate_text(4, 70).upper(), generate_text(4, 70)]
    )
    clusters = reference_clusters(texts)
    expected = [
        (n, min(cluster), len(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    ]
    assert_same_rows(
        NearDedup().mark(make_corpus_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize("block_weight", [2_500, 1_000_000])
def test_finds_all_connected_components_in_hot_bucket(spark, block_weight):
    texts = make_overlapping_texts()
    rows = [
        (n, text, reference_shingle_weights(text).total(), 0, len(texts))
        for n, text in enumerate(texts)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, text string, weight double, bucket long, size long"
    )
    components_df = find_connected_components(
        nodes_df.drop("text"),
        nodes_df.select("node", "text"),
        JaccardSimilarity(),
        block_weight,
    )
    expected = {
        node: cluster
        for node, cluster in reference_clusters(texts).items()
        if len(cluster) > 1
    }
    assert (
        reference_connected_components(
            collect_tuples(components_df, "node", "component")
        )
        == expected
    )


def test_dedup_keeps_one_full_row_per_cluster_of_edge_case_rows(spark):
    duplicate_rows = [(10 + n, generate_text(10, 30)) for n in range(1500)]
    documents_df = make_corpus_df(
        spark,
        [
            *make_edge_case_rows(),
            (None, edited(generate_text(4, 200_000), [7])),
            *duplicate_rows,
        ],
    )
    deduped_df = NearDedup().drop_copies(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = {*make_edge_case_rows(), duplicate_rows[0]} - {
        (2, ""),
        (3, " \n\t "),
        (None, None),
    }
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), list(expected))
    assert_preserves_columns(deduped_df)

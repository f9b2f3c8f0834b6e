"""Test the distributed operators against plain Python reference implementations."""

import itertools
import math
import os
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from casario.operators.components import connected_components
from casario.operators.joins import skew_safe_join
from casario.operators.keys import get_consistent_records
from casario.operators.quantiles import exact_quantiles
from casario.operators.sequences import SLICE_ROWS_CONFIG_KEY, OrderedGroups
from casario.operators.typos import find_one_edit_pairs
from tests.support import (
    assert_same_rows,
    get_final_plan,
    reference_connected_components,
    override_spark_conf,
    collect_tuples,
)


def nulls_first_key(value) -> tuple:
    return (value is not None, value)


def test_get_consistent_records_deduplicates_and_drops_conflicts(spark):
    rows = [
        *[(1, "a", None)] * 3,
        *[(2, "a", None), (2, None, "a")],
        *[(3, "ab", "c"), (3, "a", "bc")],
        *[(4, "a", ""), (4, "a", None)],
        (5, None, None),
        (None, "a", "b"),
    ]
    df = spark.createDataFrame(rows, "id long, x string, y string")

    assert_same_rows(get_consistent_records(df, "id", ["x"]), [(1, "a"), (5, None)])


def test_skew_safe_join_triggers_aqe_skew_handling_unlike_plain_join(spark):
    join_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(200_000, numPartitions=8).select(
        join_key.alias("key"), F.rand(0).alias("x")
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    with override_spark_conf(spark, low_threshold_conf):
        skew_safe_df = (
            skew_safe_join(skewed_df, lookup_df, "key").groupBy("key").sum("x", "count")
        )
        plain_join_df = (
            skewed_df.join(lookup_df, "key", "left").groupBy("key").sum("x", "count")
        )
        assert "skew=true" in get_final_plan(skew_safe_df)
        assert "skew=true" not in get_final_plan(plain_join_df)
        assert_same_rows(skew_safe_df, plain_join_df)


@pytest.mark.parametrize("slice_rows", [1, 13, 10**6])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_with_hot_keys_heavy_ties_and_nulls(spark, keys, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        (
            rng.choice(["hot", "hot", None, 'q"\\', str(rng.randrange(40))]),
            rng.choice([5, 5, None, rng.randrange(100), rng.randrange(100)]),
            rng.choice([None, -3, 1, 10]),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, step int, amount long")

    def compute_expected_total(key, step) -> int:
        group_rows = (row for row in rows if not keys or row[0] == key)
        return sum(
            row[2] or 0
            for row in group_rows
            if nulls_first_key(row[1]) <= nulls_first_key(step)
        )

    with override_spark_conf(spark, {SLICE_ROWS_CONFIG_KEY: str(slice_rows)}):
        totals_df = OrderedGroups(df, keys, ["step"]).running_total(
            df, F.col("amount"), "total"
        )
    expected = [(*row, compute_expected_total(*row[:2])) for row in rows]
    assert_same_rows(totals_df.select("key", "step", "amount", "total"), expected)


@pytest.mark.parametrize("slice_rows", [1, 13, 10**6])
def test_previous_returns_last_non_null_value_across_empty_slices(spark, slice_rows):
    rng = random.Random(slice_rows)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(40)]),
            step,
            rng.choice([step] + [None] * 20),
        )
        for step in range(600)
    ]
    df = spark.createDataFrame(rows, "key int, step int, value int")
    filtered_df = df.where(F.col("step") % 100 < 60)
    expected, last_value_by_key = [], {}
    for key, step, value in (row for row in rows if row[1] % 100 < 60):
        expected.append((step, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value

    with override_spark_conf(spark, {SLICE_ROWS_CONFIG_KEY: str(slice_rows)}):
        result_df = OrderedGroups(df, ["key"], ["step"]).previous(
            filtered_df, F.col("value"), "previous"
        )
    assert_same_rows(result_df.select("step", "previous"), expected)


@pytest.mark.parametrize("keys, group_size", [(["key"], 50_000), ([], 100_000)])
def test_running_total_splits_skewed_group_across_partitions(spark, keys, group_size):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(100_000).withColumn("key", skewed_key)
    many_partitions_conf = {
        SLICE_ROWS_CONFIG_KEY: "1000",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with override_spark_conf(spark, many_partitions_conf):
        totals_df = OrderedGroups(df, keys, ["id"]).running_total(df, F.lit(1), "total")
        partition_stats_df = totals_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("total")
        )
        _, partition_sizes, max_totals = zip(*collect_tuples(partition_stats_df))
    assert max(max_totals) == group_size
    assert max(partition_sizes) < 10_000


def test_exact_quantiles(spark):
    rng = random.Random(0)
    cents_by_key = {
        "single": [7],
        "pair": [1, 2],
        "equal": [5] * 50,
        "one bucket": [10**9 + rng.randrange(200) for _ in range(300)],
        None: [rng.choice([-1, 0, 1]) * 10 ** rng.randrange(17) for _ in range(300)],
    }
    amounts_by_key = {
        key: sorted(Decimal(n) / 100 for n in cents)
        for key, cents in cents_by_key.items()
    }
    rows = [
        (key, amount)
        for key in amounts_by_key
        for amount in [*amounts_by_key[key], None]
    ]
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    df = spark.createDataFrame(rows, "key string, amount decimal(18,2)")

    assert_same_rows(
        exact_quantiles(df, ["key"], "amount", quantiles),
        [
            (
                key,
                len(amounts),
                *(amounts[math.ceil(q * len(amounts)) - 1] for q in quantiles.values()),
            )
            for key, amounts in amounts_by_key.items()
        ],
    )


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(2000)]
    edges += [(5500, n) for n in range(5000, 6000)]
    edges += [(-rng.randrange(1, 900), -rng.randrange(1, 900)) for _ in range(450)]
    edges += [(2**63 - 1, -(2**63)), (7000, 7000), (7001, None)]
    components = reference_connected_components(
        (node, edge) for edge in edges for node in edge if node is not None
    )

    result_df = connected_components(spark.createDataFrame(edges, "x long, y long"))

    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_same_rows(result_df, expected)


def test_one_edit_pairs_among_all_short_texts(spark):
    texts = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product("aé😀", repeat=n)
    ]
    rng = random.Random(0)
    blocks = {0: texts, **{n: rng.sample(texts, 12) for n in range(1, 60)}}
    blocks[60] = [
        "ab" * 500,
        "ab" * 499 + "a",
        "b" + "ab" * 500,
        "ab" * 250 + "c" + "ab" * 250,
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        prefix_len = len(os.path.commonprefix([a, b]))
        return (
            a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    rows = [(block, text) for block in blocks for text in blocks[block]]
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame(rows, "block int, text string"), "block", "text"
    )

    assert_same_rows(
        pairs_df.select(
            "a.block", F.col("a.text").alias("a"), F.col("b.text").alias("b")
        ),
        [
            (block, *pair)
            for block in blocks
            for pair in itertools.combinations(sorted(blocks[block]), 2)
            if is_one_edit_apart(*pair)
        ],
    )


def test_one_edit_pairs_are_unchanged_when_large_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr("casario.operators.typos.KEYS_PER_BLOCK", 126)

    test_one_edit_pairs_among_all_short_texts(spark)


def test_one_edit_pairs_shuffle_similar_non_matching_texts_once(spark):
    # Synthetic names that differ only by a number. It appears twice, so they are at least two edits apart.
    non_matching_rows = [
        (1, f"maria aparecida da silva {n:03}-{n:03}") for n in range(1000)
    ]
    one_edit_rows = [
        (block, text) for block in (1, None) for text in ("ana souza", "ana sousa")
    ]
    df = spark.createDataFrame(
        non_matching_rows + one_edit_rows, "block int, text string"
    )
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()

    pairs = (
        find_one_edit_pairs(df, "block", "text")
        .select("a.block", "a.text", "b.text")
        .collect()
    )

    assert pairs == [(1, "ana sousa", "ana souza")]
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    attempts = map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    assert 1000 <= sum(attempt.shuffleWriteRecords() for attempt in attempts) < 1100

"""Cluster similar texts that share a bucket, without enumerating all pairs in the bucket.

Each member is first compared only with its bucket's hub, which resolves a cluster of duplicates
with one comparison per member. After that, a pair remains a candidate only if its texts are in
different components and both have enough shingles that also occur in another component. The
remaining members are partitioned into blocks of bounded weight. Each task compares two blocks using
an inverted index and emits one edge per component merge. No candidates are truncated, so the
components match those of an all-pairs comparison within every bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casario.functions.numbers import clamp
from casario.llm.arrays import expand_run_lengths, map_slices, to_numpy
from casario.llm.shingles import JaccardSimilarity
from casario.operators.components import connected_components
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

BLOCK_WEIGHT = 250_000
_SMALLEST_BLOCK_SHARE = 0.1

# Fixed weight added to each text's shingle weight, so that blocks of short texts stay bounded too.
_OVERHEAD_WEIGHT_PER_TEXT = 100


def find_connected_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the `component` of each `node` that is similar to another node in a shared bucket.

    `members` has columns node, weight (total shingle weight), bucket and size (bucket size).
    `texts` has columns node and text. Both are scanned several times, so materialize them first.
    """
    spokes = materialize(_assign_hubs(members))
    hub_pairs = spokes.select("node", "hub").distinct()
    hub_components = materialize(
        connected_components(_filter_similar_pairs(hub_pairs, texts, similarity)).drop(
            "size"
        )
    )

    labelled = spokes.join(hub_components, "node", "left").select(
        "bucket", "node", "weight", F.coalesce("component", "node").alias("component")
    )
    candidates = _prune_by_overlap(
        materialize(_filter_unresolved_buckets(labelled)), texts, similarity
    )
    blocks = _assign_blocks(materialize(candidates), block_weight)

    tiles = _replicate_to_tiles(blocks.join(texts, "node")).groupBy(
        "bucket", "low", "high"
    )
    edges = tiles.applyInArrow(
        lambda tile: _find_component_edges(similarity, tile), "a long, b long"
    )
    merged_components = connected_components(edges).drop("size")
    component_mapping = merged_components.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    relabelled = skew_safe_join(hub_components, component_mapping, "component")
    relabelled = relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.unionByName(merged_components).distinct()


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's `hub` to its members and drop the hub's own row.

    The hub is the member with the largest total size across its buckets. This tends to select the
    original in a cluster of near-duplicates, which is the most similar to all the others, and to
    select the same hub in all of their buckets.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    hubs = (
        members.withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).node.alias("hub"))
    )
    return skew_safe_join(members, hubs, "bucket", "inner").where(
        F.col("node") != F.col("hub")
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the (`node`, `hub`) pairs whose texts meet the similarity threshold."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return map_slices(similarity.compare_pairs, left, right)

    hub_texts = texts.select(
        F.col("node").alias("hub"), F.col("text").alias("hub_text")
    )
    text_pairs = skew_safe_join(pairs, hub_texts, "hub", "inner").join(texts, "node")
    return text_pairs.where(is_similar("text", "hub_text")).select("node", "hub")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's minimum weight as `lightest`."""
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_components().alias("open"), F.min("weight").alias("lightest")
    )
    return skew_safe_join(
        members, bucket_stats.where("open").drop("open"), "bucket", "inner"
    )


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition the members of each multi-component bucket into `blocks` blocks.

    The bucket's heaviest component does not need to be compared with itself, so it gets dedicated
    blocks. These are numbered after the `side_blocks` that hold all other components and are
    similar in size, which spreads a large cluster with a few outliers across many tasks.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(F.ceil("weight") + _OVERHEAD_WEIGHT_PER_TEXT).alias("load")
    )
    side_load = F.sum("load") - F.max("load")
    main_block_load = clamp(
        side_load, _SMALLEST_BLOCK_SHARE * block_weight, block_weight
    )
    layouts = (
        component_loads.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "component")).component.alias("heaviest"),
            F.ceil(side_load / block_weight).alias("side_blocks"),
            F.ceil(F.max("load") / main_block_load).alias("main_blocks"),
        )
        .where(F.col("side_blocks") > 0)
    )
    hash_partition = partial(F.pmod, F.xxhash64("node"))
    in_main_component = F.col("component") == F.col("heaviest")
    block = F.when(
        in_main_component, F.col("side_blocks") + hash_partition("main_blocks")
    )
    return skew_safe_join(members, layouts, "bucket", "inner").select(
        *members.columns,
        "side_blocks",
        (F.col("side_blocks") + F.col("main_blocks")).alias("blocks"),
        block.otherwise(hash_partition("side_blocks")).alias("block"),
    )


def _replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each member to every tile, a (`low`, `high`) block pair, that compares its block."""
    block = F.col("block")
    num_partners = F.when(block < F.col("side_blocks"), F.col("blocks")).otherwise(
        F.col("side_blocks")
    )
    return blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    ).select(
        "bucket",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        (block <= F.col("partner")).alias("asks"),
        (block >= F.col("partner")).alias("answers"),
        "component",
        "text",
    )


def _find_component_edges(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Return enough edges between components to connect each query text (`asks`) to its matches."""
    bags = similarity.bags(tile["text"].combine_chunks())
    total_weights = bags.totals()
    row_indices = bags.owners()
    postings = np.flatnonzero(to_numpy(tile["answers"])[row_indices])
    postings = postings[np.argsort(bags.shingles[postings])]
    sorted_shingles = bags.shingles[postings]

    components = to_numpy(tile["component"]).copy()
    edges = []
    for query_idx in np.flatnonzero(to_numpy(tile["asks"])):
        query_span = bags.span(query_idx)
        starts = np.searchsorted(sorted_shingles, bags.shingles[query_span])
        shingle_indices, offsets = expand_run_lengths(
            np.searchsorted(sorted_shingles, bags.shingles[query_span], side="right")
            - starts
        )
        hits = postings[starts[shingle_indices] + offsets]
        shared_weights = np.minimum(
            bags.weights[query_span][shingle_indices], bags.weights[hits]
        )
        overlaps = np.bincount(row_indices[hits], shared_weights, len(tile))
        matches = np.unique(
            components[
                similarity.is_met(overlaps, total_weights, total_weights[query_idx])
            ]
        )
        edges += [
            (components[query_idx], other)
            for other in matches
            if other != components[query_idx]
        ]
        components[np.isin(components, matches)] = components[query_idx]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def _prune_by_overlap(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any text in another component.

    Boilerplate shared by many documents fills buckets with otherwise dissimilar texts. A text's
    overlap with any other component is bounded by its shingles that occur in multiple components,
    and this upper bound can be computed in linear time.
    """
    nodes = members.select("node", "component").distinct().join(texts, "node")
    shingles = nodes.select(
        "node", "component", F.inline(_extract_shingles(similarity, F.col("text")))
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(_has_multiple_components().alias("spans"))
        .where("spans")
    )
    shared_by_node = skew_safe_join(
        shingles, shared_shingles, "shingle", "inner"
    ).groupBy("node")
    best_case_weight = F.greatest("lightest", "common")
    return (
        members.join(shared_by_node.agg(F.sum("weight").alias("common")), "node")
        .where(similarity.is_met(F.col("common"), F.col("weight"), best_case_weight))
        .select("bucket", "node", "weight", "component")
    )


def _extract_shingles(similarity: JaccardSimilarity, text: Column) -> Column:
    def shingle_slice(texts: pa.Array) -> pa.Array:
        bags = similarity.bags(texts)
        entries = [bags.shingles.view(np.int64), bags.weights]
        entries = pa.StructArray.from_arrays(entries, ["shingle", "weight"])
        return pa.ListArray.from_arrays(bags.offsets.astype(np.int32), entries)

    @F.arrow_udf("array<struct<shingle: long, weight: double>>")
    def list_shingles(texts: pa.Array) -> pa.Array:
        return map_slices(shingle_slice, texts)

    return list_shingles(text)

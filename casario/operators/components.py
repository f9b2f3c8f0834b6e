"""Connected components of ids that are linked, directly or transitively, by shared values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize


def build_star_edges(df: DataFrame, node_column: str, key_column: str) -> DataFrame:
    """Add `hub`, the smallest `node_column` value among rows with the same `key_column` value.

    Linking every node to its hub connects a group with one edge per member instead of one per
    pair. Rows whose key belongs to a single node form no edge and are dropped.
    """
    hubs = (
        df.groupBy(key_column)
        .agg(F.min(node_column).alias("hub"), F.max(node_column).alias("_last"))
        .where(F.col("hub") < F.col("_last"))
        .drop("_last")
    )
    return skew_safe_join(df, materialize(hubs), key_column, "inner")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node`, `component` (its smallest node) and `size` for each node linked to another.

    The graph is contracted iteratively: every node merges into its lowest-ranked neighbour, and
    the resulting self-loops are removed (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Fully contracted components drop out immediately, and the number
    of iterations is logarithmic in the longest path. Each iteration's edges are materialized in
    shared storage.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = _choose_representatives(edges, level=len(mappings))
        edges = materialize(
            _normalize_edges(
                _map_to_representatives(
                    _map_to_representatives(edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )
        mappings.append(representatives)

    # Later mappings are smaller, so composing in reverse keeps all but one of the joins small.
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        representatives = _map_to_representatives(mapping, "leader", representatives)
    representatives = materialize(representatives)
    component_stats = representatives.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(representatives, component_stats, "leader", "inner").drop(
        "leader"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops, returning columns `a` and `b` with a < b."""
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return ordered.where(F.col("a") < F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def rank(node_column: str) -> Column:
        # Ranking by id contracts the stars from `build_star_edges` immediately, but would shorten
        # a path of ascending ids by only one node per iteration, so later iterations rank by a
        # salted hash. Each ranking is used for two iterations, enough to contract any star.
        return (
            F.col(node_column)
            if level < 2
            else F.xxhash64(node_column, F.lit(level // 2))
        )

    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", rank("leader")).alias("leader"))
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    return (
        skew_safe_join(df, mapping, column)
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )

"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

Each tree level corresponds to a column, such as domain, language or source. A node splits its token
budget among its children by weight. A child's shortfall is redistributed to its siblings first, and
only their combined shortfall goes to the parent's siblings. Each leaf fills its budget with epochs
(seeded shuffles of its documents), the last of which is partial.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casario.llm.corpus import document_key, unpack_row, pack_row
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

# Position bits resolved per pass when searching for the cutoff of a leaf's last epoch.
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixing tree: a column and the relative weights of its values among siblings."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    """Weight for null and unlisted values. A weight of 0 excludes a value."""

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, label: Column) -> Column:
        """Look up the weight for a value of this level's column."""
        weights = {name: float(weight) for name, weight in self.weights.items()}
        return map_labels(label, weights, float(self.default))


@dataclass(frozen=True)
class MixConfig:
    """Tree levels, token budget and sampling settings for a data mix."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    """Token budget of the root. Defaults to `corpus_share` of all tokens in the corpus."""
    corpus_share: float = 1.0
    max_epochs: int = 1
    """Maximum number of times a document may be sampled."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("A recipe needs at least one level and one epoch")
        if min(self.corpus_share, self.total_tokens or 0) < 0:
            raise ValueError("A budget cannot be negative")


def map_labels(label: Column, mapping: Mapping, default: str | float) -> Column:
    """Look up `label` in a small mapping, returning `default` for null and unmapped labels."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, label), F.lit(default))


def word_count() -> Column:
    """Count the whitespace-separated words in `text`. Used as the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    documents_df: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents to the configured mix, returning one row per use with `epoch` and `n_tokens`.

    `tokens` gives each document's size, for example a column of tokenizer counts. It defaults to
    `word_count`, and null counts as 0. Each leaf contributes the prefix of its epochs closest to its
    budget, so it is off by at most half a document. If the budget exceeds the available tokens,
    every document is used `max_epochs` times. A null label forms its own node. Rows with the same
    id, text and leaf are included or excluded together. Sampling depends only on the seed and the
    rows, not on their order or partitioning. Empty input returns no rows.
    """
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    path = F.array(*(F.col(level.column).cast("string") for level in config.levels))
    rows_df = documents_df.select(
        pack_row(),
        path.alias("path"),
        F.xxhash64(document_key()).alias("draw"),
        token_count.alias("tokens"),
    )
    sizes_df = materialize(rows_df.drop("row"))
    leaves_df = materialize(
        sizes_df.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
        )
    )
    epochs_df = materialize(
        allocate_leaf_budgets(leaves_df, config).select(
            "path",
            F.expr("budget div tokens").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("tokens")).alias("wanted"),
        )
    )

    position = F.xxhash64(F.lit(config.seed), "full_epochs", "draw")
    last_epoch_df = skew_safe_join(
        sizes_df, epochs_df.where(F.col("wanted") > 0), "path", "inner"
    )
    cutoffs_df = _find_cutoff_positions(
        last_epoch_df.select("path", "tokens", "wanted", position.alias("position")),
        largest_leaf=leaves_df.agg(F.max("documents")).first()[0] or 1,
    )
    plan_df = materialize(epochs_df.drop("wanted").join(cutoffs_df, "path", "left"))

    in_prefix = (position < F.col("end")) | (
        (position == F.col("end")) & F.col("end_included")
    )
    num_epochs = F.col("full_epochs") + F.when(in_prefix, 1).otherwise(0)
    sampled_df = (
        skew_safe_join(rows_df, plan_df, "path", "inner")
        .where(num_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
    )
    return unpack_row(
        sampled_df, {"epoch": F.col("epoch"), "n_tokens": F.col("tokens")}
    )


def allocate_leaf_budgets(leaves_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate a token `budget` to each leaf, given its label `path` and available `tokens`.

    Leaves with no tokens, or with a weight of 0 anywhere on their path, are excluded.
    """

    def path_prefix(depth: int, name: str) -> Column:
        return F.slice("path", 1, depth).alias(name)

    def weight_at(depth: int) -> Column:
        return config.levels[depth - 1].weight_of(F.element_at("path", depth))

    total_budget = F.round(F.sum("tokens") * config.corpus_share)
    if config.total_tokens is not None:
        total_budget = F.lit(config.total_tokens)
    budgets_df = leaves_df.groupBy(path_prefix(0, "path")).agg(
        total_budget.cast("long").alias("budget")
    )

    depths = range(1, len(config.levels) + 1)
    eligible_df = leaves_df.where(F.least(F.col("tokens"), *map(weight_at, depths)) > 0)
    for depth in depths:
        children_df = (
            eligible_df.groupBy(path_prefix(depth, "path"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumns(
                {
                    "weight": weight_at(depth),
                    "supply": F.col("tokens") * config.max_epochs,
                }
            )
            .withColumn("parent", path_prefix(depth - 1, "parent"))
        )
        parents_df = budgets_df.select(F.col("path").alias("parent"), "budget")
        budgets_df = _split_parent_budget(children_df.join(parents_df, "parent"))
    return budgets_df.select("path", "tokens", "budget")


def _split_parent_budget(children_df: DataFrame) -> DataFrame:
    """Replace the parent's `budget` with each child's integer allocation, using water-filling.

    All children get the same rate of tokens per unit of weight, capped by their supply. With the
    children ordered by supply per weight, that rate is the maximum over all children of the budget
    left after exhausting the preceding ones, divided by the remaining weight. The window partitions
    contain tree nodes, not documents.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "path")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )

    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("supply").over(preceding_window), F.lit(0)
    )
    allocation = F.least("supply", F.max("rate").over(sibling_window) * F.col("weight"))
    return (
        children_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(desc_window)
        )
        .withColumn("share", allocation)
        .withColumn("through", F.round(F.sum("share").over(asc_window)).cast("long"))
        .withColumn(
            "budget", F.col("through") - F.lag("through", 1, 0).over(asc_window)
        )
    )


def _find_cutoff_positions(df: DataFrame, largest_leaf: int) -> DataFrame:
    """Find the `position` at which each leaf's cumulative token count exceeds `wanted`.

    Uses radix selection to avoid sorting whole leaves. Each pass sums tokens by the leading bits of
    the position and keeps only the range that contains the cutoff.
    """
    num_passes = (largest_leaf.bit_length() - 1) // _BITS_PER_PASS
    for prefix_bits in range(
        _BITS_PER_PASS, num_passes * _BITS_PER_PASS + 1, _BITS_PER_PASS
    ):
        df = df.withColumn("range", F.shiftright("position", 64 - prefix_bits))
        cutoff_ranges_df = materialize(_find_cutoff_range(df).drop("tokens"))
        df = materialize(
            skew_safe_join(
                df.drop("wanted"), cutoff_ranges_df, ["path", "range"], "inner"
            )
        )
    return _find_cutoff_range(df.withColumn("range", F.col("position"))).select(
        "path",
        F.col("range").alias("end"),
        (2 * F.col("wanted") >= F.col("tokens")).alias("end_included"),
    )


def _find_cutoff_range(df: DataFrame) -> DataFrame:
    """Return the `range` containing each leaf's cutoff, with `wanted` reduced by the preceding tokens."""
    ranges_df = df.groupBy("path", "wanted", "range").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("range")
    ) - F.col("tokens")
    remaining_df = ranges_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_df.where(
        (F.col("wanted") >= 0) & (F.col("wanted") < F.col("tokens"))
    )

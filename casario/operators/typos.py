"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

# A single edit affects one segment of a string and leaves the others intact.
NUM_TEXT_SEGMENTS = 3

# A block with more keys than this, about 20,000 full names, is distributed across many tasks.
KEYS_PER_BLOCK = 600_000


def find_one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find all pairs in a block whose texts differ by one insertion, deletion or substitution.

    `df` must be unique on `block_col` and `text_col`, and no text may be empty. Returns the two
    rows as structs `a` and `b`, with the lexicographically smaller text in `a`.

    Deleting the differing character makes two such texts equal, so single-deletion variants serve
    as the join key. This yields only near-duplicate candidates, however large the block.

    Deletions are generated only for segments whose prefix and suffix match another text. That
    takes about four keys per text instead of one per character, and prunes most texts entirely.
    """
    df = df.where(F.isnotnull(block_col))
    block_sizes_df = df.groupBy(block_col).agg(
        F.sum(F.length(text_col) + 2 * NUM_TEXT_SEGMENTS).alias("_keys")
    )
    large_blocks_df = materialize(
        block_sizes_df.where(F.col("_keys") > KEYS_PER_BLOCK).select(block_col)
    )
    collected_df = _collect_block_variants(
        skew_safe_join(df, large_blocks_df, block_col, "left_anti"), block_col, text_col
    )
    exploded_df = _explode_block_variants(
        skew_safe_join(df, large_blocks_df, block_col, "left_semi"), block_col, text_col
    )
    # Force a sort-merge join: Spark would estimate the variants' size from their source files and
    # broadcast far too many rows.
    variants_df = materialize(collected_df).union(exploded_df).hint("merge")

    a, b = F.col("a"), F.col("b")
    return (
        variants_df.toDF("a", "key")
        .join(variants_df.toDF("b", "key"), "key")
        .where((a[block_col] == b[block_col]) & (a[text_col] < b[text_col]))
        .where(F.levenshtein(a[text_col], b[text_col], threshold=1) == 1)
        .select(a, b)
        .distinct()
    )


def _collect_block_variants(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Pair each `row` with every `key` from `_deletion_keys` that it shares with another row.

    Each block is collected into one array and searched in place. A row is therefore shuffled once,
    and unmatched keys are never shuffled, stored or held for more than one block at a time.
    """
    members = F.col("members")

    def build_segments(row: Column, member_index: Column) -> Column:
        return _pieces(row[block_col], row[text_col], member_index.alias("member"))

    def build_deletion_variants(segment: Column) -> Column:
        row = members[segment["member"]]
        member_index = segment["member"].alias("member")
        keys = _deletion_keys(
            row[block_col], row[text_col], segment["first"], segment["last"]
        )
        return F.transform(keys, lambda key: F.struct(key.alias("key"), member_index))

    def attach_row(variant: Column) -> Column:
        return F.struct(
            members[variant["member"]].alias("row"), variant["key"].alias("key")
        )

    candidates = _filter_shared_keys(_flat_map(members, build_segments))
    variants = _filter_shared_keys(_flat_map(candidates, build_deletion_variants))
    # Fix the partition count: this stage is small in bytes but compute-heavy, so AQE would
    # otherwise coalesce its partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, block_col)
        .groupBy(block_col)
        .agg(F.collect_list(F.struct(*df.columns)).alias("members"))
        .select(F.inline(F.transform(variants, attach_row)))
    )


def _explode_block_variants(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Pair each `row` with every candidate `key` from `_deletion_keys`, for blocks of any size."""
    row = F.col("row")
    segments_df = df.select(F.struct(*df.columns).alias("row")).select(
        row, F.inline(_pieces(row[block_col], row[text_col]))
    )
    shared_keys_df = materialize(
        segments_df.groupBy("key").count().where("count > 1").drop("count")
    )
    candidates_df = materialize(
        skew_safe_join(segments_df, shared_keys_df, "key", "left_semi").drop("key")
    )
    keys = _deletion_keys(row[block_col], row[text_col], F.col("first"), F.col("last"))
    return candidates_df.select(row, F.explode(keys).alias("key"))


def _pieces(block: Column, text: Column, *extra_fields: Column) -> Column:
    """Build an array with one struct per segment of the text.

    Each holds a `key` that hashes the segment's prefix and suffix, the extra fields, and the
    segment's `first` and `last` position.
    """
    length = F.length(text)

    def build_segment(index: int, width: Column) -> Column:
        prefix = F.left(text, index * width)
        suffix = F.right(text, (NUM_TEXT_SEGMENTS - 1 - index) * width)
        return F.struct(
            F.xxhash64(block, F.lit(index), prefix, suffix).alias("key"),
            *extra_fields,
            (index * width + 1).alias("first"),
            (length if index == NUM_TEXT_SEGMENTS - 1 else (index + 1) * width).alias(
                "last"
            ),
        )

    # Segment width is based on the shorter text of a pair, which may be this one or the other.
    widths = F.sequence(
        ((length - 1) / NUM_TEXT_SEGMENTS).cast("int"),
        (length / NUM_TEXT_SEGMENTS).cast("int"),
    )
    return _flat_map(
        widths,
        lambda width: F.array(
            [build_segment(i, width) for i in range(NUM_TEXT_SEGMENTS)]
        ),
    )


def _deletion_keys(
    block: Column, text: Column, first_pos: Column, last_pos: Column
) -> Column:
    """Hash the text itself and each single-deletion variant from `first_pos` to `last_pos`.

    For a substitution, a variant matches a variant of the other text. For an insertion, it matches
    the other text itself.
    """

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            block, F.concat(F.left(text, position - 1), F.substr(text, position + 1))
        )

    # Position 0 deletes nothing.
    return F.array_distinct(
        F.transform(
            F.array_prepend(F.sequence(first_pos, last_pos), 0), hash_without_char
        )
    )


def _filter_shared_keys(entries: Column) -> Column:
    """Keep the entries whose `key` is shared with another `member`.

    `key` and `member` must be the first two fields of each entry.
    """

    def filter_adjacent_matches(sorted_entries: Column) -> Column:
        def matches_at(entry: Column, index: Column) -> Column:
            neighbor = F.get(sorted_entries, index)
            return (entry["key"] == neighbor["key"]) & (
                entry["member"] != neighbor["member"]
            )

        return F.filter(
            sorted_entries,
            lambda entry, i: matches_at(entry, i - 1) | matches_at(entry, i + 1),
        )

    # Binding the sorted array to a lambda argument sorts it once rather than at every reference.
    return _flat_map(F.array(F.sort_array(entries)), filter_adjacent_matches)


def _flat_map(values: Column, func: Callable[..., Column]) -> Column:
    return F.flatten(F.transform(values, func))

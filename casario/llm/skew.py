"""Join group aggregates back to their rows under heavy skew, e.g. a third of rows on one key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casario.operators.joins import skew_safe_join

ROWS_PER_SALT = 1_000
MAX_SALTS = 16_384

# Caps the broadcast size. Any group outside the n largest has less than 1/n of the rows.
MAX_SALTED_GROUPS = 4_096


def join_salted(
    df: DataFrame,
    groups_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups_df`, which must be unique by `on` and hold group row counts in `size`.

    Rows with a hot key are salted by a hash of `salt_columns`, and the matching group row is
    replicated for each salt. `groups_df` is read twice, so pass a materialised DataFrame.
    """
    required_salts = F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys_df = F.broadcast(
        groups_df.where(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), *on)
        .limit(MAX_SALTED_GROUPS)
        .select(*on, required_salts.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), n_salts)
    )
    replicated_df = groups_df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return skew_safe_join(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")

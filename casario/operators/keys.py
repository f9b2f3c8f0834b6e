"""Deduplicate tables to one row per key.

These use aggregations rather than window functions, so the rows of a hot key are combined
map-side and only one row per task is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casario.operators.joins import skew_safe_join


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so hash null indicators too: (null, 1) must differ from (1, null).
    return F.xxhash64(*columns, *map(F.isnull, columns))


def get_consistent_records(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and `columns` of each *known* id: a non-null id with no conflicting rows.

    Exact duplicates are collapsed. Ids with conflicting rows are dropped, since there is no way to
    tell which row is correct. Rows are compared on every column of `df` using a 64-bit hash, which
    keeps unneeded columns out of the shuffle. Only rows with the same id are compared, so the
    probability of missing a conflict is 2**-64 regardless of table size.
    """
    return (
        df.where(F.col(key).isNotNull())
        .select(key, *columns, row_hash(df.columns).alias("_fingerprint"))
        .groupBy(key)
        .agg(
            (F.min("_fingerprint") == F.max("_fingerprint")).alias("_agree"),
            *(F.first(name).alias(name) for name in columns),
        )
        .where("_agree")
        .drop("_agree")
    )


def known_projects(projects: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the raw project table with `get_consistent_records`."""
    return get_consistent_records(projects, "id_projeto", columns)


def known_municipalities(municipalities: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the raw municipality table with `get_consistent_records`."""
    return get_consistent_records(municipalities, "id_municipio", columns)


def join_municipalities(
    projects: DataFrame, municipalities: DataFrame, *columns: str
) -> DataFrame:
    """Left join `columns` from the known municipalities. Unmatched rows get nulls."""
    return skew_safe_join(
        projects, known_municipalities(municipalities, *columns), "id_municipio"
    )


def get_projects_with_state(
    projects: DataFrame, municipalities: DataFrame, *columns: str
) -> DataFrame:
    """Return known projects with `columns` and the state (`uf`) of their known municipality."""
    deduplicated = known_projects(projects, "id_municipio", *columns)
    return join_municipalities(deduplicated, municipalities, "uf").drop("id_municipio")


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each non-null key, as ordered by `order_by`."""
    value_columns = [name for name in df.columns if name != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"))
        .select(key, "_latest.*")
    )

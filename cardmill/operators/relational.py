"""Joins, unions, keyed updates and other small relational helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    max_by,
    struct,
    when,
)

_ROUTE = "_route"
_PATCH = "_patch"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may be skewed on any key, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive query execution splits the skewed
    partitions of ``df``, but only if neither shuffle is shared with an adjacent join or aggregation on the same
    key. Adding the key's hash to the join keys prevents that shuffle reuse.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    return (
        df.withColumn(_ROUTE, key_hash)
        .join(lookup_df.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    return (
        df.groupBy(*keys)
        .agg(max_by(struct("*"), version_col).alias("row"))
        .select("row.*")
    )


def mode_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, or the smallest on a tie. Keys with only nulls are omitted."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    return counts.groupBy(key).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(value_col)
    )


def update_rows(
    target_df: DataFrame,
    patch_df: DataFrame,
    key: str,
    assignments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update the rows that match ``patch_df`` and leave the rest unchanged, like SQL's UPDATE ... FROM.

    ``patch_df`` must have at most one row per key. Its non-key columns overwrite those of the same name, even
    with nulls. Alternatively, ``assignments`` compute the new values from the target row and ``patch_col(name)``.
    """
    value_cols = [name for name in patch_df.columns if name != key]
    assignments = assignments or {name: patch_col(name) for name in value_cols}
    joined = target_df.join(
        patch_df.select(key, struct(*value_cols).alias(_PATCH)), key, "left"
    )
    is_matched = col(_PATCH).isNotNull()
    updates = {
        name: when(is_matched, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updates).select(*target_df.columns)


def patch_col(name: str) -> Column:
    """Reference a column of the matching patch row in the assignments of ``update_rows``."""
    return col(_PATCH)[name]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so the optimizer does not duplicate them in downstream filters."""
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def explode_cases(cases: Iterable[tuple[Column, Mapping[str, Column]]]) -> Column:
    """Build a generator that emits one row of named values for each (condition, values) case that matches."""
    candidates = [
        when(condition, struct(*[value.alias(name) for name, value in values.items()]))
        for condition, values in cases
    ]
    return inline(array_compact(array(*candidates)))

"""Delete parent rows while enforcing foreign keys, with ON DELETE CASCADE and RESTRICT semantics."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from cardmill.functions.predicates import has_outcome
from cardmill.model.declarations import Table
from cardmill.model.tables import (
    ACCOUNTS,
    CARDS,
    TRANSACTIONS,
    get_referencing_tables,
    find_restricting_table,
)
from cardmill.operators.relational import lookup_join


class TableProvider(Protocol):
    """Any object that maps a declared table to its DataFrame, such as a dataset or a dictionary."""

    def __getitem__(self, table: Table) -> DataFrame: ...


def count_blocking_references(tables: TableProvider, parent: Table) -> DataFrame:
    """Count the referencing rows that block deleting each ``parent`` row. Keys with none may be omitted."""
    restricting_table = find_restricting_table(parent)
    if restricting_table is None:
        return tables[parent].select(
            parent.key, lit(0).cast("bigint").alias("blocking_rows")
        )
    if restricting_table is not TRANSACTIONS:
        return (
            tables[restricting_table]
            .groupBy(parent.key)
            .agg(count("*").alias("blocking_rows"))
        )
    # A transaction blocks deleting its own card, its account, and the card whose delete would cascade to that account.
    pair_counts = tables[restricting_table].groupBy("card_id", "account_id").count()
    account_cards = tables[ACCOUNTS].select("account_id", col("card_id").alias("owner"))
    blocked_ids = (
        array_distinct(array("card_id", "owner")) if parent is CARDS else array("owner")
    )
    reference_counts = lookup_join(pair_counts, account_cards, "account_id").select(
        explode(blocked_ids).alias("card_id"), "count"
    )
    return reference_counts.groupBy("card_id").agg(
        F.sum("count").alias("blocking_rows")
    )


def evaluate_deletes(
    tables: TableProvider, parent: Table, keys: DataFrame
) -> DataFrame:
    """Check whether each distinct ``record_id`` in ``keys`` can be deleted from ``parent``, using only stored tables.

    The ``outcome`` is NOT_FOUND, BLOCKED (with the count in ``blocking_rows``) or DELETED. ``removed`` maps each
    child table, including nested ones, to its number of cascade-deleted rows.
    """
    requested_ids = keys.select("record_id").distinct()
    nested_counts = (
        {parent.nested.name: array_size(parent.nested.name)} if parent.nested else {}
    )
    stored_rows = tables[parent].select(
        parent.key,
        lit(True).alias("is_stored"),
        *[size.alias(name) for name, size in nested_counts.items()]
    )
    joined = (
        requested_ids.withColumn(
            parent.key, col("record_id").try_cast(parent.fields[0].type)
        )
        .join(stored_rows, parent.key, "left")
        .join(count_blocking_references(tables, parent), parent.key, "left")
    )
    cascade_tables = [
        child
        for child, foreign_key in get_referencing_tables(parent)
        if foreign_key.cascades
    ]
    for child in cascade_tables:
        joined = joined.join(
            tables[child].groupBy(parent.key).agg(count("*").alias(child.name)),
            parent.key,
            "left",
        )

    blocking_count = when(col("is_stored"), zeroifnull("blocking_rows")).otherwise(0)
    outcome = (
        when(col("is_stored").isNull(), "NOT_FOUND")
        .when(blocking_count > 0, "BLOCKED")
        .otherwise("DELETED")
    )
    child_names = [*nested_counts, *[child.name for child in cascade_tables]]
    removed_counts = map_from_arrays(
        lit(child_names), array(*map(zeroifnull, child_names))
    ).cast("map<string,bigint>")
    return joined.select(
        lit(parent.name).alias("table_name"),
        "record_id",
        outcome.alias("outcome"),
        blocking_count.alias("blocking_rows"),
        when(outcome == "DELETED", removed_counts).alias("removed"),
    )


def cascade_deletes(
    tables: TableProvider, parent: Table, deleted_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the cascading child tables of ``parent``, by name, without the rows that reference ``deleted_keys``."""
    return {
        child.name: lookup_join(
            tables[child], deleted_keys.select(parent.key), parent.key, "left_anti"
        ).select(*child.columns)
        for child, foreign_key in get_referencing_tables(parent)
        if foreign_key.cascades
    }


def apply_deletes(
    tables: TableProvider, parent: Table, decisions: DataFrame
) -> dict[str, DataFrame]:
    """Return ``parent`` and its cascading children, by name, without the rows ``evaluate_deletes`` marked DELETED."""
    deleted = decisions.filter(
        (col("table_name") == parent.name) & has_outcome("DELETED")
    )
    keys = deleted.select(
        col("record_id").cast(parent.fields[0].type).alias(parent.key)
    )
    return {
        parent.name: tables[parent].join(keys, parent.key, "left_anti"),
        **cascade_deletes(tables, parent, keys),
    }

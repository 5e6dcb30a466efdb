"""Validate the change feed of direct inserts, updates and deletes, and replay it against stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    map_keys,
    struct,
    zeroifnull,
)

from cardmill.functions.predicates import is_operation
from cardmill.model.declarations import Table
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.feeds import ROW_CHANGES
from cardmill.model.tables import (
    ACCOUNTS,
    ADDRESSES,
    ASSETS,
    AUDIT_LOG,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    LIMITS,
    STATUS_HISTORY,
    TEMPLATES,
    WRITABLE_TABLES,
    find_restricting_table,
)
from cardmill.operators.relational import union_all
from cardmill.plans.effects import Effects, publish
from cardmill.plans.outcomes import CHANGE_OUTCOMES, get_unprocessed_events
from cardmill.processing.deletion import (
    apply_deletes,
    count_blocking_references,
    evaluate_deletes,
)
from cardmill.processing.limits import replay_limit_changes
from cardmill.processing.merging import (
    CHANGE_COLUMNS,
    WRITE_ORDER,
    get_applied_changes,
    validate_parent_keys,
    replay_changes,
    build_stored_images,
)
from cardmill.processing.payloads import (
    get_accepted_changes,
    filter_changes_by_table,
    build_inserted_rows,
    validate_changes,
    written_value,
)
from cardmill.processing.templates import replay_template_changes
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

REJECTED_CHANGES = "refused_changes"


def replay_table(source: Dataset, table: Table) -> DataFrame:
    """Replay a stored table's pending changes, skipping those merged by previous runs."""
    valid_changes = materialize(
        get_accepted_changes(get_unprocessed_events(source, ROW_CHANGES), table)
    )
    if table is LIMITS:
        return materialize(
            replay_limit_changes(valid_changes, source[LIMITS], source[CARDS])
        )
    if table is TEMPLATES:
        return materialize(
            replay_template_changes(valid_changes, source[TEMPLATES], source[DESIGNS])
        )
    blocking_refs = (
        source[child_table] if (child_table := find_restricting_table(table)) else None
    )
    return materialize(
        replay_changes(
            valid_changes,
            build_stored_images(source[table], table),
            table,
            blocking_refs,
        )
    )


def replay_with_fk_checks(
    source: Dataset, table: Table, valid_changes: DataFrame
) -> DataFrame:
    """Replay ``valid_changes`` against a stored table, also rejecting those that would violate a foreign key."""
    parents = {fk.parent: source.read(fk.parent) for fk in table.foreign_keys}
    fk_checked = materialize(validate_parent_keys(valid_changes, table, parents))
    blocking_refs = (
        count_blocking_references(source, table)
        if find_restricting_table(table)
        else None
    )
    replayed = replay_changes(
        get_applied_changes(fk_checked),
        build_stored_images(source[table], table),
        table,
        blocking_refs,
    )
    return materialize(
        union_all([replayed, fk_checked.filter(col("refusal").isNotNull())])
    )


def get_write_history(source: Dataset, table: Table, replayed: DataFrame) -> DataFrame:
    """Return the table's logged writes and pending ``replayed`` writes, with before and after images.

    The audit log also contains changes that were audited but not merged. Those entries are excluded until merged.
    """
    columns = ["record_id", "operation", "changed_by", "before", "after", *WRITE_ORDER]
    audit_defaults = {
        "changed_by": coalesce("changed_by", lit(SYSTEM_ACTOR)),
        "log_id": lit(None).cast("bigint"),
    }
    writes = [get_applied_changes(replayed).withColumns(audit_defaults)]
    if AUDIT_LOG.name in source:
        image_schema = replayed.schema["before"].dataType
        image_cols = {
            "before": from_json("old_values", image_schema),
            "after": from_json("new_values", image_schema),
        }
        audit_entries = filter_changes_by_table(source[AUDIT_LOG], table).withColumns(
            image_cols
        )
        writes.append(audit_entries.filter(col("change_id").isNull()))
        if CHANGE_OUTCOMES in source:
            writes.append(
                audit_entries.join(
                    get_applied_changes(source.read(CHANGE_OUTCOMES)),
                    "change_id",
                    "left_semi",
                )
            )
    return union_all(df.select(*columns) for df in writes)


def screen_row_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Validate each direct write against its table's schema, and store it as accepted or as rejected with its error.

    ``accepted_<table>`` stores the typed values in the ``row`` struct, and ``named_columns`` distinguishes explicit
    nulls from omitted columns. ``refused_changes`` keeps the raw payloads.
    """
    source = Dataset.open(spark, input_dir)
    validated = materialize(validate_changes(source[ROW_CHANGES]))
    is_accepted = col("fault").isNull()
    tables = {REJECTED_CHANGES: validated.filter(~is_accepted).drop("written")}
    for table in WRITABLE_TABLES:
        row_struct = struct(
            *[written_value(field).alias(field.name) for field in table.value_fields]
        )
        tables[f"accepted_{table.name}"] = filter_changes_by_table(
            validated.filter(is_accepted), table
        ).select(
            *CHANGE_COLUMNS,
            map_keys("written").alias("named_columns"),
            row_struct.alias("row"),
        )
    publish(source, output_dir, Effects(replaced=tables))
    return validated.select(
        "change_id",
        "table_name",
        "operation",
        "record_id",
        is_accepted.alias("accepted"),
        "fault",
    )


def insert_cards_with_defaults(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Convert each accepted card insert into a complete, typed row, with defaults for omitted columns."""
    inserts = Dataset.open(spark, input_dir)[ROW_CHANGES].filter(is_operation("INSERT"))
    new_cards = build_inserted_rows(get_accepted_changes(inserts, CARDS), CARDS)
    return new_cards.drop(
        "activated_at", "last_used_at", "cancelled_at", "cancellation_reason"
    )


def delete_with_cascade(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete customers, cards and templates, rejecting deletes that a foreign key restricts."""
    source = Dataset.open(spark, input_dir)
    deletes = source[ROW_CHANGES].filter(is_operation("DELETE"))
    parents = (CUSTOMERS, CARDS, TEMPLATES)
    decisions = materialize(
        union_all(
            evaluate_deletes(source, table, filter_changes_by_table(deletes, table))
            for table in parents
        )
    )
    publish(
        source,
        output_dir,
        *[
            Effects(replaced=apply_deletes(source, parent, decisions))
            for parent in parents
        ],
    )
    child_tables = {
        "addresses_deleted": ADDRESSES,
        "assets_deleted": ASSETS,
        "accounts_deleted": ACCOUNTS,
        "limits_deleted": LIMITS,
        "history_deleted": STATUS_HISTORY,
        "designs_deleted": DESIGNS,
    }
    delete_counts = {
        name: zeroifnull(col("removed")[table.name])
        for name, table in child_tables.items()
    }
    return decisions.withColumns(delete_counts).drop("removed")

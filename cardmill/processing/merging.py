"""Replay accepted direct writes against a stored table, per record and ordered by (changed_at, change_id).

Window functions suffice, so no fold is needed. A record exists if the last insert or permitted delete before a
change was an insert, whether or not it took effect, and each column holds the last value written to it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.predicates import is_operation
from cardmill.functions.rules import first_match
from cardmill.model.declarations import Table
from cardmill.model.feeds import CHANGE_ORDER, ROW_CHANGES
from cardmill.model.tables import TEMPLATES
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Timeline, nearest_non_null, total
from cardmill.processing.audit import row_image
from cardmill.processing.payloads import get_accepted_changes, is_written, written_value
from cardmill.session import materialize

CHANGE_COLUMNS = [name for name in ROW_CHANGES.columns if name != "payload"]
# Writes triggered by a request have no change ID, so log_id is the tiebreaker.
WRITE_ORDER = (*CHANGE_ORDER, "log_id")


def build_stored_images(stored: DataFrame, table: Table) -> DataFrame:
    """Return each row's key as ``record_id`` and its row image as the struct ``stored``."""
    return stored.select(
        col(table.key).alias("record_id"), row_image(table).alias("stored")
    )


def replay_changes(
    accepted: DataFrame,
    images: DataFrame,
    table: Table,
    referencing_rows: DataFrame | None = None,
) -> DataFrame:
    """Return each change from ``get_accepted_changes`` with either a ``refusal`` or ``before`` and ``after`` images.

    ``images`` is the initial state from ``build_stored_images``. An insert requires that the record does not exist,
    and an update or delete that it does. Keys in the ``table.key`` column of ``referencing_rows`` cannot be deleted.
    """
    timeline = Timeline.of(accepted, ["record_id"], CHANGE_ORDER).join(images)
    is_referenced = lit(False)
    if referencing_rows is not None:
        referenced_keys = referencing_rows.select(
            col(table.key).alias("record_id"), lit(True).alias("is_needed")
        ).distinct()
        timeline = timeline.join(referenced_keys)
        is_referenced = col("is_needed").isNotNull()

    exists_after = when(is_operation("INSERT"), True).when(
        is_operation("DELETE") & ~is_referenced, False
    )
    exists_before = coalesce("left_row", col("stored").isNotNull())
    rejection_reason = first_match(
        [
            (is_operation("INSERT"), when(exists_before, "ALREADY_PRESENT")),
            (~exists_before, "NOT_FOUND"),
            (is_operation("DELETE") & is_referenced, "STILL_IN_USE"),
        ]
    )
    return with_images(
        timeline.preceding(left_row=nearest_non_null(exists_after)).with_columns(
            refusal=rejection_reason
        ),
        table,
    )


def validate_parent_keys(
    accepted: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``refusal`` to changes that write a foreign key missing from ``parents``, which is keyed by table name."""
    joined, is_orphan = accepted, lit(False)
    for fk in table.foreign_keys:
        parent_keys = parents[fk.parent].select(
            fk.column, lit(True).alias(f"has_{fk.column}")
        )
        joined = lookup_join(
            joined.withColumn(fk.column, written_value(table.field(fk.column))),
            parent_keys,
            fk.column,
        )
        is_orphan |= col(fk.column).isNotNull() & col(f"has_{fk.column}").isNull()
    return joined.select(
        *accepted.columns, when(is_orphan, "UNKNOWN_PARENT").alias("refusal")
    )


def with_images(timeline: Timeline, table: Table) -> DataFrame:
    """Add ``before`` and ``after`` images to changes that have no ``refusal``, starting from the ``stored`` image."""
    is_applied = col("refusal").isNull()
    new_values = {}
    before = [f"record_id AS {table.key}"]
    after = [f"record_id AS {table.key}"]
    for field in table.value_fields:
        name, value, stored, unwrap = (
            field.name,
            written_value(field),
            f"stored.{field.name}",
            "",
        )
        if not field.required:
            # Wrap nullable values in a one-element array to distinguish an explicit null from an omitted column.
            value = when(is_written(field), array(value))
            stored = f"array({stored})"
            unwrap = "[0]"
        new_values[f"new_{name}"] = when(is_applied, value)
        before.append(f"coalesce(last_new_{name}, {stored}){unwrap} AS {name}")
        after.append(
            f"coalesce(new_{name}, last_new_{name}, {stored}){unwrap} AS {name}"
        )
    forward_filled = timeline.with_columns(**new_values).preceding(
        **{f"last_{name}": nearest_non_null(col(name)) for name in new_values}
    )
    return forward_filled.rows.select(
        *CHANGE_COLUMNS,
        "written",
        "refusal",
        when(
            is_applied & ~is_operation("INSERT"), expr(f"struct({', '.join(before)})")
        ).alias("before"),
        when(
            is_applied & ~is_operation("DELETE"), expr(f"struct({', '.join(after)})")
        ).alias("after"),
    )


def get_applied_changes(replayed: DataFrame) -> DataFrame:
    """Return the replayed changes that were applied, including no-ops."""
    return replayed.filter(col("refusal").isNull())


def get_first_deletes(replayed: DataFrame, table: Table) -> DataFrame:
    """Return the key of each deleted record, with the timestamp, change ID and author of its first delete."""
    deletes = get_applied_changes(replayed).filter(is_operation("DELETE"))
    first_delete = F.min(
        struct(*CHANGE_ORDER, "changed_by", "ip_address", "session_id")
    ).alias("first")
    return (
        deletes.groupBy(col("record_id").alias(table.key))
        .agg(first_delete)
        .select(table.key, "first.*")
    )


def merge_rows(stored: DataFrame, replayed: DataFrame, table: Table) -> DataFrame:
    """Merge replayed changes into the stored table. A record keeps its nested rows unless any change deleted it."""
    final_images = (
        get_applied_changes(replayed)
        .groupBy(col("record_id").alias(table.key))
        .agg(
            max_by("after", struct(*CHANGE_ORDER)).alias("final"),
            bool_or(is_operation("DELETE")).alias("was_deleted"),
        )
    )
    upserts = final_images.filter(col("final").isNotNull())
    columns = ["final.*"]
    if table.nested:
        upserts = upserts.join(
            stored.select(table.key, table.nested.name), table.key, "left"
        )
        columns.append(
            when(~col("was_deleted"), col(table.nested.name)).alias(table.nested.name)
        )
    return union_all(
        [stored.join(final_images, table.key, "left_anti"), upserts.select(*columns)]
    ).select(*table.columns)


def get_template_updates(changes: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the feed's accepted template updates, with a ``refusal`` for those that target an unknown template."""
    updates = get_accepted_changes(changes.filter(is_operation("UPDATE")), TEMPLATES)
    known_templates = templates.select(
        col("template_id").alias("record_id"), lit(True).alias("is_known")
    )
    rejection_reason = when(col("is_known").isNull(), "NOT_FOUND")
    return (
        lookup_join(updates, known_templates, "record_id")
        .withColumn("refusal", rejection_reason)
        .drop("is_known")
    )


def apply_template_updates(templates: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all templates with the updates from ``get_template_updates`` applied and counted in ``update_count``.

    ``updated_at`` is set to the time of the last update, regardless of its payload. Whether an update is rejected
    never depends on earlier updates, so a plain aggregation gives the last value written to each column.
    """
    sort_key = struct(*CHANGE_ORDER)
    last_writes = [
        max_by(array(written_value(field)), when(is_written(field), sort_key)).alias(
            f"new_{field.name}"
        )
        for field in TEMPLATES.value_fields
    ]
    update_summary = updates.groupBy(col("record_id").alias("template_id")).agg(
        count("*").alias("edits"), F.max("changed_at").alias("edited_at"), *last_writes
    )
    values = {
        field.name: coalesce(f"new_{field.name}", array(field.name))[0]
        for field in TEMPLATES.value_fields
    }
    values["updated_at"] = coalesce("edited_at", "updated_at")
    updated_templates = templates.join(
        update_summary, "template_id", "left"
    ).withColumns(values)
    return updated_templates.select(
        *TEMPLATES.columns, zeroifnull("edits").alias("update_count")
    )


def build_scd2_history(stored: DataFrame, writes: DataFrame, table: Table) -> DataFrame:
    """Build the SCD Type 2 history of a table, or a subset of its columns, with one row per record ``version``.

    ``writes`` holds the images and ``WRITE_ORDER`` columns of all writes, whether or not merged into ``stored``.
    A version starts with the original row before any write (``valid_from`` null), an insert, or an update that
    changes a value. It ends at the next version or a delete. Version numbers continue after a delete and reinsert.
    """
    initial_versions = writes.groupBy("record_id").agg(
        min_by("before", struct(*WRITE_ORDER)).alias("version")
    )
    unchanged = (
        build_stored_images(stored, table)
        .toDF("record_id", "version")
        .join(initial_versions, "record_id", "left_anti")
    )
    version_changes = (
        writes.filter(~equal_null("before", "after"))
        .withColumnRenamed("after", "version")
        .drop("before")
    )
    starts_version = col("version").isNotNull()
    timeline = (
        Timeline.of(
            materialize(
                union_all(
                    [
                        unchanged,
                        initial_versions.filter(starts_version),
                        version_changes,
                    ]
                )
            ),
            ["record_id"],
            WRITE_ORDER,
        )
        .preceding(earlier_versions=total(starts_version.cast("int")))
        .following(end=nearest_non_null(struct("changed_at", "operation")))
    )
    return timeline.rows.filter(starts_version).select(
        "record_id",
        (col("earlier_versions") + 1).cast("int").alias("version_number"),
        "version",
        "change_id",
        "changed_by",
        col("changed_at").alias("valid_from"),
        col("end.changed_at").alias("valid_to"),
        col("end.operation").alias("ended_by"),
    )

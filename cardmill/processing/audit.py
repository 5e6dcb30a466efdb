"""Change data capture: build audit log entries from the before and after images of written rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from cardmill.functions.json_text import row_to_json
from cardmill.functions.times import timestamp_literal
from cardmill.model.declarations import Table
from cardmill.model.defaults import SYSTEM_ACTOR
from cardmill.model.tables import AUDIT_LOG


def row_image(table: Table, **replaced: Column) -> Column:
    """Return a struct of all fields of ``table``, overriding those given in ``replaced``."""
    image = expr(f"struct({', '.join(table.field_names)})")
    for name, value in replaced.items():
        image = image.withField(name, value)
    return image


def null_image(image: Column) -> Column:
    """Return a null with the type of ``image``, for an insert's before image or a delete's after image."""
    return when(lit(False), image)


def build_diff_columns(table: Table) -> dict[str, Column]:
    """Derive the operation, changed columns and old and new JSON values from the ``before`` and ``after`` structs."""
    before, after = col("before"), col("after")
    changed_names = [
        expr(f"if(before.{name} <=> after.{name}, NULL, '{name}')")
        for name in sorted(table.field_names)
    ]
    return {
        "operation": when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE"),
        "changed_columns": when(
            before.isNotNull() & after.isNotNull(), concat_ws(",", *changed_names)
        ),
        "old_values": row_to_json(before),
        "new_values": row_to_json(after),
    }


def build_audit_entries(
    writes: DataFrame, table: Table, actor: str = SYSTEM_ACTOR
) -> DataFrame:
    """Build one audit log entry per write to ``table``, without assigning ids.

    ``writes`` must contain ``changed_at`` and the ``before`` and ``after`` images (null where absent). Other
    audit log columns are optional. A missing or null ``changed_by`` defaults to ``actor``.
    """
    changed_by = col("changed_by") if "changed_by" in writes.columns else lit(None)
    audit_columns = build_diff_columns(table) | {
        "schema_name": lit(table.namespace),
        "table_name": lit(table.name),
        "record_id": coalesce(f"after.{table.key}", f"before.{table.key}"),
        "changed_by": coalesce(changed_by, lit(actor)),
    }
    if status_column := table.status_column:
        audit_columns |= {
            "old_status": col(f"before.{status_column}"),
            "new_status": col(f"after.{status_column}"),
        }
    available = {*writes.columns, *audit_columns}
    cast_exprs = [
        f"CAST({f.name if f.name in available else 'NULL'} AS {f.type}) AS {f.name}"
        for f in AUDIT_LOG.value_fields
    ]
    return writes.withColumns(audit_columns).selectExpr(*cast_exprs)


def build_cascade_audit_entries(deleted: DataFrame, table: Table) -> DataFrame:
    """Build audit entries for cascade-deleted rows. Each row must carry the ``changed_at`` of its parent's delete."""
    image = row_image(table)
    return build_audit_entries(
        deleted.withColumns(
            {"before": image, "after": null_image(image), "step": lit(1)}
        ),
        table,
    )


def join_row_images(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Full outer join two DataFrames on the table key, returning each key with its ``before`` and ``after`` images."""
    before_images = before.select(table.key, row_image(table).alias("before"))
    after_images = after.select(table.key, row_image(table).alias("after"))
    return before_images.join(after_images, table.key, "full")


def audit_bulk_write(
    before: DataFrame,
    after: DataFrame,
    table: Table,
    changed_at: datetime,
    actor: str = SYSTEM_ACTOR,
) -> DataFrame:
    """Build audit entries for a bulk write from the affected rows before and after it.

    No-op updates are logged too, because the write itself is an auditable event.
    """
    return build_audit_entries(
        join_row_images(before, after, table).withColumn(
            "changed_at", timestamp_literal(changed_at)
        ),
        table,
        actor,
    )


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, table: Table
) -> DataFrame:
    """Return the net changes between two snapshots, one row per changed key, using null-safe comparison."""
    diff_columns = build_diff_columns(table)
    changed_rows = join_row_images(old_snapshot, new_snapshot, table).filter(
        ~col("before").eqNullSafe(col("after"))
    )
    return changed_rows.withColumns(diff_columns).select(table.key, *diff_columns)

"""Change data capture (CDC) jobs: audit logging, snapshot diffs and version history. Audited tables are unchanged."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardmill.functions.json_text import row_to_json
from cardmill.functions.times import timestamp_literal
from cardmill.model.declarations import Table
from cardmill.model.tables import (
    AUDIT_LOG,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    LIMITS,
    TEMPLATES,
)
from cardmill.operators.relational import union_all
from cardmill.plans.changes import get_write_history, replay_table
from cardmill.plans.effects import Effects, publish
from cardmill.plans.outcomes import exclude_seen_events
from cardmill.processing.audit import build_audit_entries, diff_snapshots
from cardmill.processing.merging import (
    get_applied_changes,
    merge_rows,
    build_scd2_history,
)
from cardmill.session import run_concurrently
from cardmill.sources.dataset import Dataset, Folders

AUDIT_COLUMNS = (
    "change_id",
    "log_id",
    "schema_name",
    "table_name",
    "operation",
    "record_id",
    "old_values",
    "new_values",
    "old_status",
    "new_status",
    "changed_columns",
    "changed_by",
    "changed_at",
)
VERSIONED_CUSTOMER_COLUMNS = ("kyc_status", "status", "credit_score")


def logging_effects(source: Dataset, replayed: DataFrame, table: Table) -> Effects:
    """Build effects that append an audit entry for each applied change that is not yet logged."""
    changes = get_applied_changes(replayed)
    if AUDIT_LOG.name in source:
        changes = exclude_seen_events(
            changes, source[AUDIT_LOG].select("change_id").distinct(), "change_id"
        )
    return Effects(added={AUDIT_LOG.name: build_audit_entries(changes, table)})


def _audit_table_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None, table: Table
) -> DataFrame:
    source = Dataset.open(spark, input_dir)
    published = publish(
        source, output_dir, logging_effects(source, replay_table(source, table), table)
    )
    return published.added[AUDIT_LOG.name].select(*AUDIT_COLUMNS)


def audit_cards(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each direct write to a card, with full before and after images."""
    return _audit_table_changes(spark, input_dir, output_dir, CARDS)


def audit_customers(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each direct write to a customer, with full before and after images."""
    return _audit_table_changes(spark, input_dir, output_dir, CUSTOMERS)


def audit_card_designs(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each direct write to a card design, including moderation decisions."""
    return _audit_table_changes(spark, input_dir, output_dir, DESIGNS)


def audit_limits_and_templates(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each direct write to a card's limits or to a design template."""
    source = Dataset.open(spark, input_dir)
    tables = (LIMITS, TEMPLATES)
    replays = run_concurrently(
        spark, [partial(replay_table, source, table) for table in tables]
    )
    published = publish(
        source, output_dir, *map(partial(logging_effects, source), replays, tables)
    )
    entries = published.added[AUDIT_LOG.name].select(
        *AUDIT_COLUMNS, "ip_address", "session_id"
    )
    return entries.drop("old_status", "new_status")


def customer_snapshot_diff(
    spark: SparkSession, input_dir: Folders, later_dir: str | None = None
) -> DataFrame:
    """Return the net changes between two snapshots of the customers table, excluding unchanged rows.

    The later snapshot is read from ``later_dir`` if set, or built by merging the change feed into the stored table.
    """
    source = Dataset.open(spark, input_dir)
    if later_dir:
        later_snapshot = Dataset.open(spark, later_dir)[CUSTOMERS]
    else:
        later_snapshot = merge_rows(
            source[CUSTOMERS], replay_table(source, CUSTOMERS), CUSTOMERS
        )
    return diff_snapshots(source[CUSTOMERS], later_snapshot, CUSTOMERS)


def _build_table_versions(source: Dataset, table: Table) -> DataFrame:
    return build_scd2_history(
        source[table],
        get_write_history(source, table, replay_table(source, table)),
        table,
    )


def customer_versions(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return the SCD Type 2 history of customer KYC status, status and credit score for point-in-time lookups."""
    versions = _build_table_versions(
        Dataset.open(spark, input_dir), CUSTOMERS.narrowed(*VERSIONED_CUSTOMER_COLUMNS)
    )
    return versions.select(
        "version.customer_id",
        "version_number",
        *[f"version.{name}" for name in VERSIONED_CUSTOMER_COLUMNS],
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def card_and_design_versions(
    spark: SparkSession,
    input_dir: Folders,
    card_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return all card and design versions and their authors, optionally filtered by ``card_id`` and ``as_of``."""
    source = Dataset.open(spark, input_dir)

    def build_history(table: Table, *extra_cols: str) -> DataFrame:
        output_cols = {name: col("version")[name] for name in ("card_id", *extra_cols)}
        output_cols |= {
            "status": col("version")[table.status_column],
            "row_values": row_to_json(col("version")),
        }
        return (
            _build_table_versions(source, table)
            .withColumns({"table_name": lit(table.name), **output_cols})
            .drop("version")
        )

    history_tasks = [
        partial(build_history, CARDS),
        partial(build_history, DESIGNS, "template_id", "is_current"),
    ]
    versions = union_all(run_concurrently(spark, history_tasks))
    if card_id is not None:
        versions = versions.filter(col("card_id") == card_id)
    if as_of is not None:
        is_out_of_range = (col("valid_from") > timestamp_literal(as_of)) | (
            col("valid_to") <= timestamp_literal(as_of)
        )
        versions = versions.filter(~is_out_of_range.eqNullSafe(True))
    return versions.select(
        "table_name",
        "record_id",
        "version_number",
        "card_id",
        "status",
        "template_id",
        "is_current",
        "row_values",
        "change_id",
        "changed_by",
        "valid_from",
        "valid_to",
        "ended_by",
    )

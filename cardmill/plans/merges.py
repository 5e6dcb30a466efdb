"""Merge row-level changes into the stored tables, in event order and exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, map_filter

from cardmill.functions.computed import full_name
from cardmill.functions.predicates import is_operation
from cardmill.model.declarations import Table
from cardmill.model.defaults import RUN_AT
from cardmill.model.feeds import ROW_CHANGES
from cardmill.model.tables import (
    AUDIT_LOG,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    LIMIT_NAMES,
    LIMITS,
    TEMPLATES,
)
from cardmill.operators.relational import lookup_join, union_all
from cardmill.plans.audit import logging_effects
from cardmill.plans.changes import (
    get_write_history,
    replay_table,
    replay_with_fk_checks,
)
from cardmill.plans.effects import Effects, publish
from cardmill.plans.outcomes import (
    CHANGE_OUTCOMES,
    change_outcomes,
    get_unprocessed_events,
)
from cardmill.processing.audit import audit_bulk_write, build_cascade_audit_entries
from cardmill.processing.deletion import cascade_deletes
from cardmill.processing.designs import build_retirement_updates
from cardmill.processing.limits import find_expired_limits, restore_limits
from cardmill.processing.merging import (
    get_applied_changes,
    get_first_deletes,
    merge_rows,
    replay_changes,
    build_stored_images,
)
from cardmill.processing.payloads import get_accepted_changes
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def _build_merge_effects(
    table: Table, merged: DataFrame, replayed: DataFrame
) -> Effects:
    """Build effects that replace ``table`` with ``merged`` and record each change's outcome to prevent reprocessing."""
    return Effects(
        replaced={table.name: merged},
        added={CHANGE_OUTCOMES: change_outcomes(replayed)},
    )


def merge_customer_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge and audit customer inserts, partial updates and deletes, and return the updated customers table."""
    source = Dataset.open(spark, input_dir)
    replayed = replay_table(source, CUSTOMERS)
    merge_effects = _build_merge_effects(
        CUSTOMERS, merge_rows(source[CUSTOMERS], replayed, CUSTOMERS), replayed
    )
    merged = publish(
        source, output_dir, merge_effects, logging_effects(source, replayed, CUSTOMERS)
    ).tables[CUSTOMERS]
    key, first_name, last_name, *other_columns = CUSTOMERS.field_names
    return merged.select(
        key, first_name, last_name, full_name().alias("full_name"), *other_columns
    )


def merge_card_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge and audit card changes, and return the updated cards table.

    Deleting a card cascades to its account, limits, history and designs, even if its id is reinserted later.
    A change that references an unknown customer or card type is rejected, as is a delete while the ledger references
    the card or its account.
    """
    source = Dataset.open(spark, input_dir)
    replayed = replay_with_fk_checks(
        source,
        CARDS,
        get_accepted_changes(get_unprocessed_events(source, ROW_CHANGES), CARDS),
    )
    deleted_cards = get_first_deletes(replayed, CARDS)
    cascade_audit_entries = build_cascade_audit_entries(
        lookup_join(source[DESIGNS], deleted_cards, "card_id", "inner"), DESIGNS
    )
    effects = [
        _build_merge_effects(
            CARDS, merge_rows(source[CARDS], replayed, CARDS), replayed
        ),
        logging_effects(source, replayed, CARDS),
        Effects(
            replaced=cascade_deletes(source, CARDS, deleted_cards),
            added={AUDIT_LOG.name: cascade_audit_entries},
        ),
    ]
    return publish(source, output_dir, *effects).tables[CARDS]


def merge_design_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge and audit card design changes, such as moderation decisions, and return the updated designs table.

    Making a design current retires the card's other designs at the same timestamp. A change that references an unknown
    card or template is rejected. A design cannot be reassigned to another card, so ``card_id`` is ignored in updates.
    """
    source = Dataset.open(spark, input_dir)
    writable_values = map_filter(
        "written", lambda name, _: is_operation("INSERT") | (name != "card_id")
    )
    accepted = get_accepted_changes(
        get_unprocessed_events(source, ROW_CHANGES), DESIGNS
    ).withColumn("written", writable_values)
    validated = replay_with_fk_checks(source, DESIGNS, accepted)
    changes = union_all(
        [
            get_applied_changes(validated).select(*accepted.columns),
            build_retirement_updates(source[DESIGNS], validated),
        ]
    )
    replayed = materialize(
        replay_changes(
            materialize(changes), build_stored_images(source[DESIGNS], DESIGNS), DESIGNS
        )
    )
    merge_effects = _build_merge_effects(
        DESIGNS, merge_rows(source[DESIGNS], replayed, DESIGNS), validated
    )
    return publish(
        source, output_dir, merge_effects, logging_effects(source, replayed, DESIGNS)
    ).tables[DESIGNS]


def merge_template_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge and audit design template inserts, updates and deletes, and return the updated table without assets.

    An update sets ``updated_at`` as in ``update_templates``. A template referenced by any design cannot be deleted,
    and each combination of name and version must be unique.
    """
    source = Dataset.open(spark, input_dir)
    replayed = replay_table(source, TEMPLATES)
    merge_effects = _build_merge_effects(
        TEMPLATES, merge_rows(source[TEMPLATES], replayed, TEMPLATES), replayed
    )
    published = publish(
        source, output_dir, merge_effects, logging_effects(source, replayed, TEMPLATES)
    )
    return published.tables[TEMPLATES].select(*TEMPLATES.field_names)


def merge_limit_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge limit overrides, rejecting any that make a card's limits inconsistent, and return the updated limits."""
    source = Dataset.open(spark, input_dir)
    replayed = replay_table(source, LIMITS)
    merge_effects = _build_merge_effects(
        LIMITS, merge_rows(source[LIMITS], replayed, LIMITS), replayed
    )
    change_counts = replayed.groupBy(col("record_id").alias("card_id")).agg(
        count_if(col("refusal").isNull()).alias("applied_count"),
        count("refusal").alias("refused_count"),
    )
    merged = publish(
        source, output_dir, merge_effects, logging_effects(source, replayed, LIMITS)
    ).tables[LIMITS]
    limits = merged.select(
        "card_id", *LIMIT_NAMES, "set_by", "is_temporary", "temporary_until"
    )
    return limits.join(change_counts, "card_id", "left").fillna(
        0, ["applied_count", "refused_count"]
    )


def revert_temporary_limits(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    as_of: datetime = RUN_AT,
) -> DataFrame:
    """Merge limit overrides, then restore the previous limits of each card whose temporary limits have expired."""
    source = Dataset.open(spark, input_dir)
    replayed = replay_table(source, LIMITS)
    merged = merge_rows(source[LIMITS], replayed, LIMITS)
    expired = materialize(
        find_expired_limits(merged, get_write_history(source, LIMITS, replayed), as_of)
    )
    limits_to_revert = materialize(merged.join(expired, "card_id", "left_semi"))
    revert_audit_entries = audit_bulk_write(
        limits_to_revert,
        restore_limits(limits_to_revert, expired, as_of),
        LIMITS,
        as_of,
    )
    merge_effects = _build_merge_effects(
        LIMITS, restore_limits(merged, expired, as_of), replayed
    )
    audit_effects = [
        logging_effects(source, replayed, LIMITS),
        Effects(added={AUDIT_LOG.name: revert_audit_entries}),
    ]
    publish(source, output_dir, merge_effects, *audit_effects)
    return expired

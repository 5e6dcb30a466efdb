"""A single audit log for cards, customers and designs, maintained from a stream of their direct writes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from cardmill.model.declarations import Table
from cardmill.model.feeds import CHANGE_ORDER, ROW_CHANGES
from cardmill.model.tables import AUDIT_LOG, AUDITED_TABLES, find_restricting_table
from cardmill.plans.audit import AUDIT_COLUMNS
from cardmill.plans.effects import Effects, stage
from cardmill.plans.outcomes import (
    change_outcomes,
    get_unprocessed_events,
    exclude_seen_events,
)
from cardmill.processing.audit import build_audit_entries
from cardmill.processing.merging import (
    get_applied_changes,
    replay_changes,
    build_stored_images,
)
from cardmill.processing.payloads import get_accepted_changes, filter_changes_by_table
from cardmill.session import materialize, run_concurrently
from cardmill.sources.dataset import Dataset, Folders
from cardmill.sources.publication import Publication
from cardmill.streaming.runner import build_publishing_writer, run_stream
from cardmill.streaming.state import StateTable

# The stream logs changes without merging them, so it stores their outcomes apart from those that track merge progress.
AUDITED_CHANGES = "audited_changes"
# The latest row image of each record that the stream has written. The image is null for a deleted record.
ROW_IMAGES = {
    table: StateTable(f"{table.name}_images", ("record_id",))
    for table in AUDITED_TABLES
}


def audit_writer(
    changes: DataFrame, output_dir: str, source: Dataset
) -> DataStreamWriter:
    """Build a writer that replays each micro-batch over the latest row images and appends its audit entries.

    ``source`` provides the initial state, and only rows stored there can block a delete by referencing the record.
    """
    referenced_keys = {
        t: materialize(source[find_restricting_table(t)].select(t.key).distinct())
        for t in AUDITED_TABLES
        if find_restricting_table(t)
    }

    def replay_table_changes(
        accepted: DataFrame, tables: Dataset, table: Table
    ) -> list[Effects]:
        state = ROW_IMAGES[table]
        table_changes = filter_changes_by_table(accepted, table)
        images = state.rows_for(
            table_changes, tables, initial=build_stored_images(source[table], table)
        )
        replayed = materialize(
            replay_changes(table_changes, images, table, referenced_keys.get(table))
        )
        applied = get_applied_changes(replayed)
        latest_images = applied.groupBy("record_id").agg(
            max_by("after", struct(*CHANGE_ORDER)).alias("stored")
        )
        logs = {
            AUDIT_LOG.name: build_audit_entries(applied, table),
            AUDITED_CHANGES: change_outcomes(replayed),
        }
        return [Effects(added=logs), state.upsert(tables, latest_images)]

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        tables = publication.base
        new_changes = get_unprocessed_events(source, ROW_CHANGES, batch_df)
        if AUDITED_CHANGES in tables:
            new_changes = exclude_seen_events(
                new_changes, tables.read(AUDITED_CHANGES), ROW_CHANGES.key
            )
        accepted = materialize(get_accepted_changes(new_changes, *AUDITED_TABLES))
        table_effects = run_concurrently(
            source.spark,
            [
                partial(replay_table_changes, accepted, tables, table)
                for table in AUDITED_TABLES
            ],
        )
        stage(publication, *[effect for effects in table_effects for effect in effects])

    return build_publishing_writer(changes, output_dir, write_batch)


def stream_audit(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a single audit log for cards, customers and designs as their changes arrive."""
    source = Dataset.open(spark, input_dir)
    published = run_stream(
        partial(audit_writer, source=source),
        source,
        ROW_CHANGES,
        "changed_at",
        output_dir,
        inbox,
    )
    return published[AUDIT_LOG].select(*AUDIT_COLUMNS)

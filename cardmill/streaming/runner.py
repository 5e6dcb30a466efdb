"""Run file-source streaming jobs and publish each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from cardmill.functions.times import timestamp_literal
from cardmill.model.declarations import Table
from cardmill.operators.relational import union_all
from cardmill.session import (
    resolve_output_dir,
    get_shuffle_partitions,
    temporary_settings,
    get_unset_settings,
)
from cardmill.sources.dataset import Dataset
from cardmill.sources.files import Folder
from cardmill.sources.publication import Publication

REPLAY_BATCHES = 3
# Spark cannot coalesce state store partitions and each has a fixed overhead, so small replays use fewer of them.
MIN_ROWS_PER_PARTITION = 5000

# Use RocksDB because state that never expires outgrows the heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_SLICES = "_replay/slices"
_INBOX = "_replay/inbox"


def read_inbox_stream(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream the Parquet files under ``inbox`` recursively, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(table.ddl)
        .option("recursiveFileLookup", True)
        .parquet(str(inbox))
    )


def get_last_batch_id(tables: Dataset) -> int:
    """Return the ID of the micro-batch that published ``tables``, or -1 if none has been published yet."""
    return tables.notes.get("micro_batch", -1)


def build_publishing_writer(
    stream: DataFrame,
    output_dir: str,
    stage_batch: Callable[[Publication, DataFrame], object],
    mode: str = "append",
    source: Dataset | None = None,
) -> DataStreamWriter:
    """Build a writer that stages each micro-batch with ``stage_batch`` and publishes its tables in a single commit.

    The batch ID is committed with the tables, so reprocessing a micro-batch after a restart is idempotent.
    If ``source`` is given, the output is initialized with all of its tables.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = Dataset.open(stream.sparkSession, output_dir)
        if batch_id <= get_last_batch_id(tables):
            # Already published, but the batch must still run so that Spark commits its operator state.
            batch_df.write.format("noop").mode("append").save()
            return
        publication = Publication(
            tables.on_top_of(source) if source else tables, output_dir
        )
        stage_batch(publication, batch_df)
        publication.commit(micro_batch=batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(publish_batch)
    return writer.option("checkpointLocation", f"{output_dir}/_progress")


def process_available_input(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Process all available input, then stop. The number of state partitions is fixed on a stream's first run."""
    settings = get_unset_settings(spark, STATE_STORE_SETTINGS)
    if num_partitions:
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    # A query copies the settings at startup, so they can be restored right away to avoid affecting other jobs.
    with temporary_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _write_time_slices(
    feeds: Sequence[DataFrame], event_times: DataFrame, folder: Folder
) -> None:
    """Write the feeds as consecutive time slices with roughly equal row counts, one subdirectory per slice."""
    quantiles, (time_col,) = [
        i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)
    ], event_times.columns
    boundaries = event_times.agg(percentile_approx(time_col, quantiles, 100)).first()[0]
    staging_dir = f"{_SLICES}-{uuid.uuid4().hex}"
    for feed_index, df in enumerate(feeds):
        if boundaries:
            partition_cols = {
                "slice": sum(
                    (col(time_col) > timestamp_literal(boundary)).cast("int")
                    for boundary in boundaries
                ),
                "feed": lit(feed_index),
            }
            df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
                f"{folder.path}/{staging_dir}", mode="append"
            )
        else:
            df.write.parquet(f"{folder.path}/{staging_dir}/slice=0/feed={feed_index}")
    folder.move(staging_dir, _SLICES)


def _replay(
    feeds: Sequence[DataFrame], time_col: str, folder: Folder, writer: DataStreamWriter
) -> None:
    """Move the feeds into the replay inbox of ``folder`` one time slice at a time, running ``writer`` after each."""
    event_times = union_all(df.select(time_col) for df in feeds)
    spark = event_times.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 2 + event_times.count() // MIN_ROWS_PER_PARTITION
    )
    if folder.has(_SLICES):
        # When resuming an interrupted replay, finish the in-progress slice first.
        process_available_input(spark, writer, num_partitions)
    else:
        _write_time_slices(feeds, event_times, folder)
    for slice_index in range(REPLAY_BATCHES):
        if folder.has(f"{_SLICES}/slice={slice_index}"):
            folder.move(
                f"{_SLICES}/slice={slice_index}", f"{_INBOX}/slice={slice_index}"
            )
            process_available_input(spark, writer, num_partitions)


def run_streams(
    build_writer: Callable[..., DataStreamWriter],
    source: Dataset,
    tables: Sequence[Table],
    time_col: str,
    output_dir: str | None,
    inboxes: Sequence[str],
) -> Dataset:
    """Run ``build_writer(*streams, output_dir)`` on one inbox per table, or replay ``tables`` by ``time_col``."""
    spark = source.spark
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    input_paths = inboxes or [
        f"{folder.path}/{_INBOX}/*/feed={feed_index}"
        for feed_index in range(len(tables))
    ]
    writer = build_writer(
        *[
            read_inbox_stream(spark, path, table)
            for path, table in zip(input_paths, tables)
        ],
        folder.path,
    )
    if inboxes:
        process_available_input(spark, writer)
    else:
        folder.make(_INBOX)
        _replay([source[table] for table in tables], time_col, folder, writer)
    published = Dataset.open(spark, folder.path)
    if get_last_batch_id(published) < 0:
        raise FileNotFoundError(
            f"No file has arrived in {input_paths[0]} yet, so the stream has no result"
        )
    return published


def run_stream(
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    source: Dataset,
    table: Table,
    time_col: str,
    output_dir: str | None,
    inbox: str | None,
) -> Dataset:
    """Run ``build_writer(stream, output_dir)`` on ``inbox`` if given; otherwise replay ``table`` by ``time_col``."""
    return run_streams(
        build_writer, source, [table], time_col, output_dir, [inbox] if inbox else []
    )

"""Per-key streaming state, stored as a table in the stream's output.

Spark's arbitrary stateful operators send all of a key's rows in a micro-batch, unsorted, to a single task. Storing
state in a table lets micro-batches use the same block-wise operators as batch jobs, so hot keys are split
regardless of micro-batch size. State is committed together with the corresponding output rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardmill.operators.relational import get_latest_records, union_all
from cardmill.plans.effects import Effects
from cardmill.sources.dataset import Dataset
from cardmill.streaming.runner import get_last_batch_id

# Compact a table, dropping superseded rows, whenever it would exceed this many parts.
MOST_PARTS = 32

_VERSION_COLUMN = "micro_batch"


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read table with one current row per key. Upserts append new versions that supersede older ones."""

    name: str
    keys: tuple[str, ...]

    def read(self, tables: Dataset) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_records(
            tables.read(self.name), self.keys, _VERSION_COLUMN
        ).drop(_VERSION_COLUMN)

    def rows_for(
        self, batch_df: DataFrame, tables: Dataset, initial: DataFrame
    ) -> DataFrame:
        """Return the latest row for each key in ``batch_df``, falling back to ``initial`` for keys not yet upserted."""
        versions = [initial.withColumn(_VERSION_COLUMN, lit(-1))]
        if self.name in tables:
            versions.append(tables.read(self.name))
        matched_df = union_all(versions).join(
            batch_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )
        return get_latest_records(matched_df, self.keys, _VERSION_COLUMN).drop(
            _VERSION_COLUMN
        )

    def upsert(self, tables: Dataset, updates_df: DataFrame) -> Effects:
        """Return the effects that upsert ``updates_df`` by key, compacting the table if needed."""
        versioned_df = updates_df.withColumn(
            _VERSION_COLUMN, lit(get_last_batch_id(tables) + 1).cast("bigint")
        )
        if self.name in tables and len(tables.listing(self.name).parts) >= MOST_PARTS:
            compacted_df = get_latest_records(
                union_all([tables.read(self.name), versioned_df]),
                self.keys,
                _VERSION_COLUMN,
            )
            return Effects(replaced={self.name: compacted_df})
        return Effects(added={self.name: versioned_df})

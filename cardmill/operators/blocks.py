"""Split the ordered rows of hot keys into consecutive blocks of roughly equal size.

A window or fold sends all rows of a key to one task. Operators built on this module process each block
separately instead, and pass a small summary from one block to the next. Split points are chosen by sampling,
as in Spark's range partitioning: they affect how work is distributed but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cardmill.session import get_shuffle_partitions

# Columns for the hot key id (null for other keys) and the row's zero-based block index within its key.
HOT_KEY, BLOCK = "_hot_key", "_block"

MIN_BLOCK_ROWS_SETTING = "spark.cardmill.minBlockRows"
MIN_BLOCK_ROWS = 50_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 40

_KEY = "_key"
_CUTS = "_cuts"
_POSITION = "_position"


@dataclass(frozen=True)
class Blocks:
    """Split points for the hot keys; ``cuts`` is None when there are no hot keys.

    There are at most about ``BLOCKS_PER_PARTITION`` split points per shuffle partition, regardless of data
    size. The split points, and any DataFrame with one row per block, are therefore safe to collect and broadcast.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Blocks":
        """Find the keys in ``df`` that exceed one block, and compute their split points when sorted by ``order``."""
        spark = df.sparkSession
        unsplit = cls(tuple(keys), tuple(order))
        row_count = df.count()
        max_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
        block_size = max(
            int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))),
            row_count // max_blocks,
        )
        if row_count <= block_size:
            return unsplit

        # Sample about ``stride`` rows per block, so the sample scales with the block count rather than the row count.
        stride = min(SAMPLES_PER_BLOCK, block_size)
        split_points = (
            df.select(struct(*keys).alias(_KEY), unsplit.position.alias(_POSITION))
            .sample(stride / block_size, seed=0)
            .withColumn(
                "rank", row_number().over(Window.partitionBy(_KEY).orderBy(_POSITION))
            )
            .filter(col("rank") % stride == 0)
            .groupBy(_KEY)
            .agg(sort_array(collect_list(_POSITION)).alias(_CUTS))
        )
        hot_keys = split_points.toArrow()
        if not hot_keys.num_rows:
            return unsplit
        hot_keys_with_id = hot_keys.append_column(
            HOT_KEY, pa.array(range(hot_keys.num_rows), pa.int32())
        )
        cuts = spark.createDataFrame(
            hot_keys_with_id, split_points.withColumn(HOT_KEY, lit(0)).schema
        )
        return cls(
            unsplit.keys,
            unsplit.order,
            cuts,
            pc.max(pc.list_value_length(hot_keys[_CUTS])).as_py(),
        )

    @property
    def any_split(self) -> bool:
        return self.cuts is not None

    @property
    def position(self) -> Column:
        """The sort columns as a single comparable struct."""
        return struct(*self.order)

    @property
    def grouping(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK] if self.any_split else list(self.keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``HOT_KEY`` and ``BLOCK`` without a shuffle, using binary search over each key's split points."""
        if not self.any_split:
            return df.withColumns({HOT_KEY: lit(None).cast("int"), BLOCK: lit(0)})
        assigned_df = self._with_cuts(df).withColumn(BLOCK, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_block = col(BLOCK) + (1 << bit)
            is_after_split = get(_CUTS, candidate_block - 1) < self.position
            assigned_df = assigned_df.withColumn(
                BLOCK, when(is_after_split, candidate_block).otherwise(col(BLOCK))
            )
        return assigned_df.drop(_KEY, _CUTS)

    def join(
        self, assigned_df: DataFrame, context_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join the output of ``assign`` to ``context_df``, which has one row per key, block by block.

        A hot key's context row is replicated for each of its blocks. This avoids join skew and uses the same
        partitioning as a window or fold over the blocks, so both share a single shuffle.
        """
        if self.any_split:
            block_indices = explode(sequence(lit(0), zeroifnull(array_size(_CUTS))))
            context_df = self._with_cuts(context_df).select(
                *context_df.columns, block_indices.alias(BLOCK)
            )
        return assigned_df.join(context_df, self.grouping, how)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_KEY, struct(*self.keys)).join(
            broadcast(self.cuts), _KEY, "left"
        )

"""Gapless sequence numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cardmill.session import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, sorted by ``order_by`` and starting at ``after + 1``.

    Rows are range-partitioned and sorted, and each partition is offset by the row counts of the preceding ones.
    Only those counts are collected to the driver. The numbering is deterministic if ``order_by`` is unique.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_index": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
    return sorted_df.select(
        (partition_offset + col("_index")).alias(output_col), *df.columns
    )

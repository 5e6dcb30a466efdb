"""Running totals, lag/lead values and as-of joins that handle skew by splitting hot keys into blocks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cardmill.operators.blocks import BLOCK, HOT_KEY, Blocks
from cardmill.operators.relational import union_all
from cardmill.session import materialize


@dataclass(frozen=True)
class Measure:
    """An aggregate with mergeable partial results: ``merge`` combines the in-block result with the carry-over."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column) -> Measure:
    """Return a measure for the sum of ``value``, or 0 for an empty window."""
    return Measure(
        value, F.sum, lambda in_block, carry: zeroifnull(in_block) + zeroifnull(carry)
    )


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum of ``value``, or null for an empty window."""
    return Measure(value, F.min, least)


def nearest_non_null(value: Column) -> Measure:
    """Return a measure for the non-null ``value`` closest to the current row, or null if there is none."""
    return Measure(
        value, lambda column: last(column, ignorenulls=True), coalesce, needs_order=True
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, for computing measures over preceding or following rows.

    Equivalent to a window partitioned by the keys, except that a hot key is distributed across many tasks. Calls
    can be chained, and later measures can reference earlier ones; the rows are shuffled only once.
    """

    placed: DataFrame
    blocks: Blocks

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, partitioned by ``keys`` and sorted by ``order_by``.

        Planning hot-key blocks and computing their carry-over takes extra passes over a few columns. If ``df`` is
        expensive, pass a cheaper, similarly distributed DataFrame as ``spread_like`` to compute ``df`` only once.
        """
        if spread_like is not None:
            return cls.in_blocks(df, Blocks.plan(spread_like, keys, order_by))
        blocks = Blocks.plan(df, keys, order_by)
        return cls(blocks.assign(df), blocks)

    @classmethod
    def in_blocks(cls, df: DataFrame, blocks: Blocks) -> "Timeline":
        """Build a timeline from an existing block plan, computing ``df`` only once."""
        return cls(
            materialize(blocks.assign(df)) if blocks.any_split else blocks.assign(df),
            blocks,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal block columns."""
        return self.placed.drop(HOT_KEY, BLOCK)

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns computed from row-level expressions."""
        return Timeline(self.placed.withColumns(columns), self.blocks)

    def join(self, lookup_df: DataFrame, how: str = "left") -> "Timeline":
        """Join ``lookup_df``, which has one row per key, without reshuffling the timeline."""
        return Timeline(self.blocks.join(self.placed, lookup_df, how), self.blocks)

    def preceding(self, **measures: Measure) -> "Timeline":
        """Add each measure, computed over the preceding rows with the same key."""
        return self._scan(measures, asc, max_by)

    def following(self, **measures: Measure) -> "Timeline":
        """Add each measure, computed over the following rows with the same key."""
        return self._scan(measures, desc, min_by)

    def _scan(
        self, measures: dict[str, Measure], direction: Callable, last_by: Callable
    ) -> "Timeline":
        """Compute each running measure per block and merge in the carry-over from earlier blocks in scan order."""

        def build_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def aggregate_block(measure: Measure) -> Column:
            if measure.needs_order:
                return last_by(
                    measure.value, when(measure.value.isNotNull(), self.blocks.position)
                )
            return measure.aggregate(measure.value)

        # HOT_KEY does not change the partitioning, but lets a later scan's filter be pushed down below this window.
        block_window = build_window([*self.blocks.grouping, HOT_KEY], self.blocks.order)
        in_block_cols = {
            name: measure.aggregate(measure.value).over(block_window)
            for name, measure in measures.items()
        }
        df, carry_cols = self.placed, dict.fromkeys(measures, lit(None))
        if self.blocks.any_split:
            carry_window = build_window([HOT_KEY], [BLOCK])
            carry_exprs = [
                m.aggregate(col(name)).over(carry_window).alias(name)
                for name, m in measures.items()
            ]
            carry_df = (
                df.filter(col(HOT_KEY).isNotNull())
                .groupBy(HOT_KEY, BLOCK)
                .agg(
                    *[
                        aggregate_block(measure).alias(name)
                        for name, measure in measures.items()
                    ]
                )
                .select(HOT_KEY, BLOCK, struct(*carry_exprs).alias("_carry"))
            )
            # Safe to broadcast: there is one row per hot-key block, and ``Blocks`` caps the number of those.
            df = df.join(broadcast(carry_df), [HOT_KEY, BLOCK], "left")
            carry_cols = {name: col("_carry")[name] for name in measures}
        merged_cols = {
            name: measure.merge(in_block_cols[name], carry_cols[name])
            for name, measure in measures.items()
        }
        return Timeline(df.withColumns(merged_cols).drop("_carry"), self.blocks)


def as_of_join(
    df: DataFrame,
    row_order: Sequence[str],
    events: DataFrame,
    event_order: Sequence[str],
    keys: Sequence[str],
    **values: Column,
) -> Timeline:
    """Join each row to the ``values`` of its key's latest event at or before the row's time, or nulls if none.

    ``row_order`` and ``event_order`` each name a time column and a tiebreaker. Rows and events are unioned and
    sorted rather than joined pairwise, so the cost stays linear in the number of rows and events per key.
    """
    (row_time, row_tiebreaker), (event_time, event_tiebreaker) = row_order, event_order
    tagged_rows = df.withColumns({"_time": col(row_time), "_is_row": lit(True)})
    tagged_events = events.select(
        *keys,
        col(event_time).alias("_time"),
        lit(False).alias("_is_row"),
        col(event_tiebreaker).alias("_tie"),
        struct(*[value.alias(name) for name, value in values.items()]).alias("_event"),
    )
    timeline = Timeline.of(
        union_all([tagged_rows, tagged_events]),
        keys,
        ["_time", "_is_row", "_tie", row_tiebreaker],
    )
    matched = timeline.preceding(_latest=nearest_non_null(col("_event"))).placed.filter(
        "_is_row"
    )
    return Timeline(
        matched.select(*df.columns, "_latest.*", HOT_KEY, BLOCK), timeline.blocks
    )


def compute_exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the ``median`` of each key's non-null values, averaging the middle two for an even count.

    Uses ranking because Spark's built-in exact median holds all of a key's distinct values in one task's memory.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    weight = col("count")
    timeline = Timeline.of(counts, [key], [value_col], spread_like=df)
    ranked = timeline.preceding(below=total(weight)).following(above=total(weight)).rows
    is_middle = F.abs(col("above") - col("below")) <= weight
    return ranked.filter(is_middle).groupBy(key).agg(avg(value_col).alias("median"))

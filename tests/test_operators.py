"""Test that the generic operators match their naive equivalents while distributing hot keys across tasks."""

import statistics
from typing import NamedTuple

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    last,
    lit,
    pmod,
    when,
    zeroifnull,
)

from cardmill.operators import fold as folding
from cardmill.operators.blocks import (
    BLOCK,
    BLOCKS_PER_PARTITION,
    HOT_KEY,
    MIN_BLOCK_ROWS_SETTING,
    Blocks,
)
from cardmill.operators.fold import StateMachine, fold_by_key
from cardmill.operators.numbering import add_row_numbers
from cardmill.operators.relational import mode_by_key, lookup_join, update_rows
from cardmill.operators.timeline import (
    Timeline,
    compute_exact_medians,
    nearest_non_null,
    min_measure,
    total,
)
from cardmill.session import temporary_settings
from tests.support.compare import assert_same_rows

ROW_COUNT = 30_000
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def events(spark):
    """Yield skewed events: key 0 and the null key each have a third of the rows. Null-key rows share a timestamp."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500 + 1)
    time = when(key.isNotNull(), pmod(F.hash(row_id), lit(1000))).otherwise(7)
    value = when(row_id % 7 < 2, pmod(F.hash(row_id, row_id), lit(90)) - 40)
    with temporary_settings(spark, {MIN_BLOCK_ROWS_SETTING: "500"}):
        yield spark.range(ROW_COUNT).withColumns(
            {"key": key, "time": time, "value": value}
        )


def test_hot_keys_are_split_into_bounded_number_of_small_blocks(events):
    blocks = Blocks.plan(events, ["key"], ORDER_COLUMNS)
    block_sizes = blocks.assign(events).groupBy("key", BLOCK).count().collect()
    assert max(row["count"] for row in block_sizes) < ROW_COUNT / 16
    assert {row.key for row in block_sizes if row[BLOCK] > 0} == {0, None}
    assert sum(row[BLOCK] > 0 for row in block_sizes) <= BLOCKS_PER_PARTITION * 8


def test_evenly_distributed_keys_are_not_split(events):
    assert not Blocks.plan(events.filter("key > 0"), ["key"], ORDER_COLUMNS).any_split


def test_timeline_matches_window_partitioned_by_key(events):
    value = col("value")
    sparse_value = when(col("id").isin(3000, 3002), col("id"))
    measures = {
        "sum": total(value),
        "min": min_measure(value),
        "near": nearest_non_null(value),
        "far": nearest_non_null(sparse_value),
    }
    timeline = Timeline.of(events, ["key"], ORDER_COLUMNS).preceding(**measures)
    timeline = timeline.following(
        **{f"next_{name}": measure for name, measure in measures.items()}
    )

    expected = events
    for prefix, direction in (("", asc), ("next_", desc)):
        window = (
            Window.partitionBy("key")
            .orderBy(*map(direction, ORDER_COLUMNS))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        expected = expected.withColumns(
            {
                f"{prefix}sum": zeroifnull(F.sum(value).over(window)),
                f"{prefix}min": F.min(value).over(window),
                f"{prefix}near": last(value, True).over(window),
                f"{prefix}far": last(sparse_value, True).over(window),
            }
        )
    assert_same_rows(timeline.rows, expected)


def test_medians_are_exact(events):
    groups = events.groupBy("key").agg(collect_list("value")).collect()
    expected = {key: statistics.median(values) for key, values in groups if values}
    assert dict(compute_exact_medians(events, "key", "value").collect()) == expected


def test_row_numbers_are_consecutive_in_sort_order(events):
    numbered = add_row_numbers(events, ORDER_COLUMNS, "number", after=41).orderBy(
        *ORDER_COLUMNS
    )
    assert [row.number for row in numbered.collect()] == list(range(42, ROW_COUNT + 42))
    assert add_row_numbers(events.filter("id < 0"), ORDER_COLUMNS, "number").isEmpty()


def build_state_machine(step, **kwargs):
    class Event(NamedTuple):
        value: int
        opening: int

    return StateMachine(
        lambda df: df.fillna(0, list(Event._fields)),
        Event,
        "state bigint",
        lambda event: (event.opening,),
        lambda state, event: 2 * ((step(state[0], event.value),),),
        **kwargs,
    )


def assert_fold_is_sequential(events, machine):
    context = events.sparkSession.createDataFrame(
        [(0, 2000), (1, 5)], "key bigint, opening int"
    )
    folded = (
        fold_by_key(
            events, context, Blocks.plan(events, ["key"], ORDER_COLUMNS), machine
        )
        .orderBy(*ORDER_COLUMNS)
        .collect()
    )
    states = {0: (2000,), 1: (5,)}
    for row in folded:
        states[row.key], expected = machine.step(states.get(row.key, (0,)), row)
        assert (row.state,) == expected
    assert len(folded) == ROW_COUNT


def test_fold_with_accurate_estimates_converges_in_two_passes(events, monkeypatch):
    calls, try_blocks = [], folding._try_blocks
    monkeypatch.setattr(
        folding, "_try_blocks", lambda *args: calls.append(1) or try_blocks(*args)
    )
    machine = build_state_machine(
        lambda balance, amount: balance - amount,
        estimate=lambda start, trial_start, trial_end: (
            start[0] + trial_end[0] - trial_start[0],
        ),
    )
    assert_fold_is_sequential(events, machine)
    assert len(calls) == 2


def test_fold_is_exact_when_state_cannot_be_estimated(events):
    with temporary_settings(
        events.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert_fold_is_sequential(
            events,
            build_state_machine(
                lambda digest, value: (digest * 31 + value) % 1_000_003
            ),
        )


def test_correction_pass_prunes_partitions_to_requested_blocks(events, capsys):
    blocks = Blocks.plan(events, ["key"], ORDER_COLUMNS)
    assigned_df = blocks.assign(events.withColumn("opening", lit(0)))
    pruned_df = folding._read_blocks(
        folding._write_hot_blocks(assigned_df, build_state_machine(max)),
        [(0, 1), (1, 2)],
    )
    pruned_df.explain("formatted")
    assert "PartitionFilters: [hot_block" in capsys.readouterr().out
    assert {(row[HOT_KEY], row[BLOCK]) for row in pruned_df.collect()} == {
        (0, 1),
        (1, 2),
    }


def test_downstream_filters_and_sorts_do_not_affect_fold_input(events):
    unskewed_df = events.filter("key > 0")
    context = events.sparkSession.createDataFrame([(1, 5)], "key long, opening int")
    machine = build_state_machine(
        lambda digest, value: (digest * 31 + value) % 1_000_003
    )
    folded = fold_by_key(
        unskewed_df, context, Blocks(("key",), tuple(ORDER_COLUMNS)), machine
    ).select("id", "state")
    expected = sorted(row for row in folded.collect() if row.id % 11 == 0)
    assert folded.filter("id % 11 = 0").orderBy("id").collect() == expected


def test_lookup_join_enables_aqe_skew_join_against_aggregate(events, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    counts = events.groupBy("key").count()
    with temporary_settings(events.sparkSession, skew_join_settings):
        for joined, is_skew_join in (
            (events.join(counts, "key", "left"), False),
            (lookup_join(events, counts, "key"), True),
        ):
            assert len(joined.collect()) == ROW_COUNT
            joined.explain()
            assert ("skew=true" in capsys.readouterr().out) == is_skew_join


def test_update_rows_can_set_null_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id int, name string, note string"
    )
    updates_df = spark.createDataFrame([(1, None), (3, "c")], "id int, name string")
    assert sorted(update_rows(target_df, updates_df, "id").collect()) == [
        (1, None, "x"),
        (2, "b", "y"),
    ]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, None), (1, None), (2, None)], "id int, name string"
    )
    assert mode_by_key(df, "id", "name").collect() == [(1, "a")]

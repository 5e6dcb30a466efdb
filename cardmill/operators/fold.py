"""Run a state machine over each key's events in order.

Some logic cannot be expressed with window functions, because a rejected event must not count towards later ones.
Instead, Spark partitions and sorts the events, and a small step function processes them one Arrow batch at a time.
Only the columns it reads leave the JVM.

Hot keys are split into blocks that run in parallel from estimated start states. The estimates are corrected
until each block's start state equals the previous block's end state. The result is then identical to that of
a single sequential pass; poor estimates affect only the run time.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardmill.operators.blocks import BLOCK, HOT_KEY, Blocks
from cardmill.session import materialize, materialize_as_parquet

_log = logging.getLogger(__name__)

State = tuple
BlockId = tuple[int, int]

# While estimates keep failing, only every Nth pass speculatively runs a block past the one with a known start state.
PROBE_INTERVAL = 4

_RESULTS = "_results"
_PLACE = "_place"
_FOLDER = "hot_block"


def _identity_estimate(opening: State, tried: State, reached: State) -> State:
    return opening


@dataclass(frozen=True)
class StateMachine:
    """A per-key state machine. States are flat tuples of numbers, strings and None.

    ``prepare`` derives, row by row, the columns listed in the named tuple ``event``, and ``results`` is the DDL
    schema of the added columns. ``start(event)`` returns the state before a key's first event. ``step(state, event)``
    returns the next state and the event's results. ``estimate(opening, tried, reached)`` predicts a block's end
    state for the start state ``opening``, given that an earlier run started in ``tried`` and ended in ``reached``.
    """

    prepare: Callable[[DataFrame], DataFrame]
    event: type
    results: str
    start: Callable[[tuple], State]
    step: Callable[[State, tuple], tuple[State, tuple]]
    estimate: Callable[[State, State, State], State] = _identity_estimate


def fold_by_key(
    df: DataFrame, context_df: DataFrame, blocks: Blocks, machine: StateMachine
) -> DataFrame:
    """Join ``df`` to ``context_df`` by key, run ``machine`` in ``blocks.order``, and append its result columns."""
    joined_df = blocks.join(blocks.assign(df).repartition(*blocks.grouping), context_df)
    sorted_df = machine.prepare(joined_df).sortWithinPartitions(
        *blocks.grouping, *blocks.order
    )
    # ``prepare`` only builds the query plan, so it does not need to be serialized to the executors.
    machine, openings = replace(machine, prepare=None), {}
    if blocks.any_split:
        sorted_df = materialize(sorted_df)
        openings = _resolve_start_states(_write_hot_blocks(sorted_df, machine), machine)

    result_schema = StructType.fromDDL(machine.results)
    result_type = to_arrow_type(result_schema)
    group_cols = [*blocks.keys, HOT_KEY, BLOCK]

    def fold_events(events: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, results, _ in _fold_batches(
            map(pa.RecordBatch.from_struct_array, events), group_cols, machine, openings
        ):
            yield pa.array(results, result_type)

    # Each result depends on the preceding rows. Marking the UDF as nondeterministic stops Spark from
    # pushing filters below it or eliminating the sort.
    fold_udf = arrow_udf(fold_events, result_schema).asNondeterministic()
    result_df = sorted_df.withColumn(
        _RESULTS,
        fold_udf(struct(*dict.fromkeys([*group_cols, *machine.event._fields]))),
    )
    return result_df.select("*", f"{_RESULTS}.*").drop(_RESULTS, HOT_KEY, BLOCK)


def _to_list(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _fold_batches(
    batches: Iterable[pa.RecordBatch],
    group_cols: list[str],
    machine: StateMachine,
    openings: Mapping[BlockId, State],
) -> Iterator[tuple[pa.RecordBatch, list[tuple], dict[BlockId, tuple[State, State]]]]:
    """Yield each sorted batch with its results and the (start, current) states of its blocks."""
    current_group = start_state = state = None
    for batch in batches:
        groups = zip(*(_to_list(batch[name]) for name in group_cols))
        events = map(
            machine.event._make,
            zip(*(_to_list(batch[name]) for name in machine.event._fields)),
        )
        results, block_states = [], {}
        for group, group_rows in groupby(groups):
            block = group[-2:]
            for _, event in zip(group_rows, events):
                if group != current_group:
                    current_group = group
                    start_state = state = (
                        openings[block] if block in openings else machine.start(event)
                    )
                state, result = machine.step(state, event)
                results.append(result)
            block_states[block] = (start_state, state)
        if results:
            yield batch, results, block_states


def _write_hot_blocks(sorted_df: DataFrame, machine: StateMachine) -> DataFrame:
    """Write the events of hot keys to Parquet, partitioned by block, with a column that records their sort order."""
    hot = sorted_df.where(col(HOT_KEY).isNotNull()).select(
        HOT_KEY, BLOCK, *machine.event._fields
    )
    layout_cols = {
        _PLACE: monotonically_increasing_id(),
        _FOLDER: concat_ws("_", HOT_KEY, BLOCK),
    }
    return materialize_as_parquet(hot.withColumns(layout_cols), filed_by=_FOLDER)


def _read_blocks(hot: DataFrame, block_ids: Collection[BlockId]) -> DataFrame:
    """Read the given blocks, or all blocks if ``block_ids`` is empty, each sorted within a single partition.

    Partition pruning skips the files of other blocks.
    """
    if block_ids:
        hot = hot.where(
            col(_FOLDER).isin([f"{key}_{block}" for key, block in block_ids])
        )
    return (
        hot.repartition(HOT_KEY, BLOCK)
        .sortWithinPartitions(HOT_KEY, BLOCK, _PLACE)
        .drop(_PLACE, _FOLDER)
    )


def _try_blocks(
    hot: DataFrame, machine: StateMachine, openings: Mapping[BlockId, State]
) -> Iterator[tuple[BlockId, State, State]]:
    """Run each block in ``openings`` from the given start state, and yield (block, start state, end state).

    If ``openings`` is empty, all blocks run from the machine's initial state. Only one small row per block is
    collected to the driver, and ``Blocks`` bounds the number of blocks.
    """

    def compute_end_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_states = {}
        for _, _, states in _fold_batches(batches, [HOT_KEY, BLOCK], machine, openings):
            block_states.update(states)
        runs = [json.dumps([block, *states]) for block, states in block_states.items()]
        yield pa.record_batch([pa.array(runs, pa.string())], names=["run"])

    for row in (
        _read_blocks(hot, openings)
        .mapInArrow(compute_end_states, "run string")
        .collect()
    ):
        yield tuple(map(tuple, json.loads(row.run)))


def _resolve_start_states(
    hot: DataFrame, machine: StateMachine
) -> dict[BlockId, State]:
    """Compute the exact start state of every hot key block.

    Each correction pass resolves at least the first unresolved block of every key, so the loop terminates. The first
    correction reruns all unresolved blocks. After that, a key that just resolved n blocks runs the next n**2, which
    limits the cost of poor estimates. The second correction runs at least the square root of the remaining block
    count, so good estimates converge in the third.
    """
    end_states: dict[BlockId, dict[State, State]] = defaultdict(dict)
    scheduled = {}
    resolved_counts = {}
    corrections = 0
    while True:
        for block, start_state, end_state in _try_blocks(hot, machine, scheduled):
            end_states[block][start_state] = end_state
        openings, scheduled = {}, {}
        for key, key_blocks in groupby(sorted(end_states), key=lambda block: block[0]):
            start_states = _propagate_block_states(
                list(key_blocks), end_states, machine
            )
            openings.update(start_states)
            if pending := [
                (block, state)
                for block, state in start_states
                if state not in end_states[block]
            ]:
                newly_resolved = start_states.index(pending[0]) - resolved_counts.get(
                    key, 0
                )
                resolved_counts[key] = start_states.index(pending[0])
                probe_count = (
                    isqrt(len(pending))
                    if corrections == 1
                    else int(corrections % PROBE_INTERVAL == 0)
                )
                scheduled.update(
                    pending[: newly_resolved**2 + probe_count]
                    if corrections
                    else pending
                )
        if not scheduled:
            return openings
        corrections += 1
        _log.info(
            "Correction %d reruns %d of the %d blocks of hot keys",
            corrections,
            len(scheduled),
            len(openings),
        )


def _propagate_block_states(
    key_blocks: list[BlockId],
    end_states: Mapping[BlockId, dict[State, State]],
    machine: StateMachine,
) -> list[tuple[BlockId, State]]:
    """Pair each block of a key with its start state, which is the previous block's end state.

    Uses the observed end state if a block has already run from that start state, and an estimate otherwise.
    """
    state = next(iter(end_states[key_blocks[0]]))
    start_states = []
    for block in key_blocks:
        start_states.append((block, state))
        observed = end_states[block]
        state = (
            observed[state]
            if state in observed
            else machine.estimate(state, *next(reversed(observed.items())))
        )
    return start_states

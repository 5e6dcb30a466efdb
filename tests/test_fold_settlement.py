"""Test start state resolution for a hot key's blocks, running the blocks in memory rather than on Spark."""

import math
import random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.operators import fold
from cardmill.processing.limits import LIMITS_MACHINE, LimitOverride
from cardmill.processing.payments import (
    ACCOUNT_MACHINE,
    HOLD,
    NO_LIMIT,
    NOT_SPEND,
    POSTING,
    Payment,
)

DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


def run_block(machine, state, events):
    for event in events:
        state, _ = machine.step(state, event)
    return state


def count_passes_to_converge(machine, blocks):
    """Assert that the resolved start states match a sequential run, and return the number of passes needed."""

    def fake_try_blocks(_, __, start_states):
        candidates = start_states or {
            (0, index): machine.start(events[0]) for index, events in enumerate(blocks)
        }
        return [
            (
                block_key,
                start_state,
                run_block(machine, start_state, blocks[block_key[1]]),
            )
            for block_key, start_state in candidates.items()
        ]

    with mock.patch.object(
        fold, "_try_blocks", side_effect=fake_try_blocks
    ) as mock_try_blocks:
        resolved_states = fold._resolve_start_states(None, machine)
    state = machine.start(blocks[0][0])
    for index, events in enumerate(blocks):
        assert resolved_states[0, index] == state
        state = run_block(machine, state, events)
    avg_runs_per_block = sum(
        len(call.args[2] or blocks) for call in mock_try_blocks.call_args_list
    ) / len(blocks)
    assert machine is not ACCOUNT_MACHINE or avg_runs_per_block <= 3.4
    return mock_try_blocks.call_count


def blocks_strategy(event_strategy):
    return st.lists(
        st.lists(event_strategy, min_size=1, max_size=4), min_size=1, max_size=20
    )


def override_strategy(operation, limit_strategy):
    return st.builds(
        LimitOverride,
        st.just(operation),
        st.just(True),
        st.just([5] * 5),
        st.tuples(*[limit_strategy] * 5),
    )


@DETERMINISTIC_SETTINGS
@given(
    blocks_strategy(
        override_strategy("UPDATE", st.none() | st.integers(4, 6))
        | override_strategy("INSERT", st.integers(5, 6))
        | override_strategy("DELETE", st.none())
    )
)
def test_limit_states_converge_within_one_pass_per_block(blocks):
    assert count_passes_to_converge(LIMITS_MACHINE, blocks) <= len(blocks)


@pytest.mark.parametrize(
    ("funds", "daily_limit", "postings", "refunds", "most_passes"),
    [
        pytest.param(10**12, NO_LIMIT, 0.2, 0.03, 2, id="ample funds"),
        pytest.param(
            10**12, 5_000_000, 0.2, 0.03, 4, id="daily limit reached every day"
        ),
        pytest.param(10**8, NO_LIMIT, 0, 0, 5, id="funds run out"),
        pytest.param(500_000, 500_000, 0.2, 0.03, 4, id="overdrawn by postings"),
        pytest.param(
            500_000, NO_LIMIT, 0, 0.2, 40, id="refunds keep it at the edge of its funds"
        ),
    ],
)
def test_forty_payment_blocks_converge_within_max_passes(
    funds, daily_limit, postings, refunds, most_passes
):
    rng = random.Random(1)
    block_size = 1000
    row_count = 40_000
    payment_types = [(POSTING, -1, NOT_SPEND), (POSTING, 1, 0), (HOLD, 1, 0)]
    sampled_types = rng.choices(
        payment_types, [refunds, postings, 1 - refunds - postings], k=row_count
    )
    payments = [
        Payment(
            operation,
            sign * math.ceil(rng.lognormvariate(8.5, 1.2)),
            spend_type,
            7 * n // row_count,
            False,
            daily_limit,
            credit_limit_cents=10**13,
            opening_available=funds,
            opening_pending=0,
            booked_cents=0,
        )
        for n, (operation, sign, spend_type) in enumerate(sampled_types)
    ]
    blocks = [
        payments[start : start + block_size]
        for start in range(0, row_count, block_size)
    ]
    assert count_passes_to_converge(ACCOUNT_MACHINE, blocks) <= most_passes

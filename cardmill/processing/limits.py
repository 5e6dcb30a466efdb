"""Apply overrides to card spending limits and revert expired temporary limits.

An override is rejected entirely if it would leave the limits inconsistent with each other. That depends
on which earlier overrides were rejected, so the replay requires a fold.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct, when

from cardmill.functions.amounts import cents
from cardmill.functions.rules import default_value
from cardmill.functions.times import timestamp_literal
from cardmill.model.declarations import TIMESTAMP
from cardmill.model.feeds import CHANGE_ORDER
from cardmill.model.tables import LIMIT_NAMES, LIMITS
from cardmill.operators.blocks import Blocks
from cardmill.operators.fold import StateMachine, fold_by_key
from cardmill.operators.relational import update_rows
from cardmill.operators.timeline import Timeline
from cardmill.processing.merging import WRITE_ORDER, build_stored_images, with_images
from cardmill.processing.payloads import written_value

# Limits used in a ceiling rule. The fold state holds these in cents, or is empty if the card has no limits row.
_COMPARED_LIMITS = tuple(
    name
    for name in LIMIT_NAMES
    if any(name in (rule.left, rule.right) for rule in LIMITS.ceilings)
)
_CEILING_RULES = tuple(
    (rule.name, _COMPARED_LIMITS.index(rule.left), _COMPARED_LIMITS.index(rule.right))
    for rule in LIMITS.ceilings
)
_RESTORED_COLUMNS = (*LIMIT_NAMES, "set_by")


class LimitOverride(NamedTuple):
    """Fold input event for a limit change. ``written_cents`` holds None for each limit the change does not set."""

    operation: str
    has_card: bool | None
    stored_cents: list[int] | None
    written_cents: list[int | None]


def _try_apply_override(limits: tuple, change: LimitOverride) -> tuple[tuple, tuple]:
    if change.operation == "INSERT":
        if limits or not change.has_card:
            return limits, ("ALREADY_PRESENT" if limits else "CARD_NOT_FOUND",)
        proposed = tuple(change.written_cents)
    elif not limits:
        return limits, ("NOT_FOUND",)
    elif change.operation == "DELETE":
        return (), (None,)
    else:
        proposed = tuple(
            old if new is None else new
            for old, new in zip(limits, change.written_cents)
        )
    violated_rule = next(
        (
            name
            for name, left, right in _CEILING_RULES
            if proposed[left] > proposed[right]
        ),
        None,
    )
    return (limits if violated_rule else proposed), (violated_rule,)


def _estimate_end_limits(opening: tuple, tried: tuple, reached: tuple) -> tuple:
    """Estimate a block's end state by overlaying ``opening`` with the limits changed from ``tried`` to ``reached``."""
    if not (opening and tried and reached):
        return opening if tried == reached else reached
    return tuple(
        current if before == after else after
        for current, before, after in zip(opening, tried, reached)
    )


def _prepare_override_events(changes: DataFrame) -> DataFrame:
    written_limits = map(written_value, LIMITS.pick(*_COMPARED_LIMITS))
    stored_limits = [col("stored")[name] for name in _COMPARED_LIMITS]
    return changes.withColumns(
        {
            "stored_cents": when(
                col("stored").isNotNull(), array(*map(cents, stored_limits))
            ),
            "written_cents": array(*map(cents, written_limits)),
        }
    )


LIMITS_MACHINE = StateMachine(
    prepare=_prepare_override_events,
    event=LimitOverride,
    results="refusal string",
    start=lambda change: tuple(change.stored_cents or ()),
    step=_try_apply_override,
    estimate=_estimate_end_limits,
)


def replay_limit_changes(
    accepted: DataFrame, limits: DataFrame, cards: DataFrame
) -> DataFrame:
    """Replay limit changes like ``replay_changes``. For inconsistent limits, ``refusal`` names the violated rule."""
    known_cards = cards.select(
        col("card_id").alias("record_id"), lit(True).alias("has_card")
    )
    context = build_stored_images(limits, LIMITS).join(known_cards, "record_id", "full")
    blocks = Blocks.plan(accepted, ["record_id"], CHANGE_ORDER)
    evaluated = fold_by_key(accepted, context, blocks, LIMITS_MACHINE)
    return with_images(Timeline.in_blocks(evaluated, blocks), LIMITS)


def find_expired_limits(
    limits: DataFrame, writes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the cards whose temporary limits have expired by ``as_of``, with the limits to restore.

    These are the card's latest permanent limits since its row was last inserted, falling back to the defaults. They
    are looked up in the ``before`` images of the ``writes`` that produced ``limits``.
    """
    restore_points = writes.filter(col("before").isNull() | ~col("before.is_temporary"))
    latest_image = max_by("before", struct(*WRITE_ORDER)).alias("permanent")
    permanent_limits = restore_points.groupBy(col("record_id").alias("card_id")).agg(
        latest_image
    )
    expired_limits = limits.filter(
        col("is_temporary") & (col("temporary_until") <= timestamp_literal(as_of))
    )
    return expired_limits.join(permanent_limits, "card_id", "left").select(
        "card_id",
        col("temporary_until").alias("expired_at"),
        when(col("permanent").isNull(), "DEFAULTS")
        .otherwise("PREVIOUS")
        .alias("restored_from"),
        *[
            coalesce(f"permanent.{f.name}", default_value(f)).alias(f.name)
            for f in LIMITS.pick(*_RESTORED_COLUMNS)
        ],
    )


def restore_limits(
    limits: DataFrame, expired_limits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the limits table with the rows in ``expired_limits`` restored and marked as permanent."""
    updates = expired_limits.select(
        "card_id",
        *_RESTORED_COLUMNS,
        lit(False).alias("is_temporary"),
        lit(None).cast(TIMESTAMP).alias("temporary_until"),
        lit("Temporary limits ran out").alias("reason"),
        timestamp_literal(as_of).alias("updated_at"),
    )
    return update_rows(limits, updates, "card_id")

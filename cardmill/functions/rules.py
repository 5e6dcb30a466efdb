"""Expressions that validate declared column constraints, report the first violation and apply defaults."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from cardmill.model.declarations import Field, GeneratedDefault, Table


class RejectionRule(NamedTuple):
    """A condition and reason for rejecting a row. A null condition is treated as false.

    ``code`` is the error code exposed to the platform's callers. Codes start at 51000 for each request type.
    """

    applies: Column
    reason: str
    code: int | None = None


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching (condition, value) case, or null if none match."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def first_rejection(*rules: RejectionRule) -> dict[str, Column]:
    """Return ``error_reason`` and ``error_code`` for the first matching rule. Both are null if none match."""
    return {
        "error_reason": first_match((rule.applies, rule.reason) for rule in rules),
        "error_code": first_match((rule.applies, rule.code) for rule in rules).cast(
            "int"
        ),
    }


def get_violation_conditions(field: Field) -> dict[str, str]:
    """Map each constraint declared on ``field`` to the SQL condition that detects a violation."""
    name, conditions = field.name, {}
    if field.required:
        conditions["REQUIRED"] = f"{name} IS NULL"
    if field.width is not None:
        conditions["TOO_WIDE"] = f"length({name}) > {field.width}"
    if field.allowed:
        conditions["NOT_ALLOWED"] = (
            f"{name} NOT IN ({', '.join(map(repr, field.allowed))})"
        )
    range_checks = [
        f"{name} {op} {bound}"
        for op, bound in (("<", field.low), (">", field.high))
        if bound is not None
    ]
    if range_checks:
        conditions["OUT_OF_RANGE"] = " OR ".join(range_checks)
    return conditions


def first_column_violation(fields: Iterable[Field]) -> Column:
    """Return a row's first column constraint violation as ``RULE:column``, or null if the row is valid."""
    cases = [
        f"WHEN {condition} THEN '{rule}:{f.name}'"
        for f in fields
        for rule, condition in get_violation_conditions(f).items()
    ]
    return expr(f"CASE {' '.join(cases)} END")


def broken_rule(table: Table) -> Column:
    """Return the first column or cross-column constraint of ``table`` that a row violates, or null if it is valid."""
    cross_column_checks = [
        when(col(rule.left) > col(rule.right), rule.name) for rule in table.ceilings
    ]
    return coalesce(first_column_violation(table.fields), *cross_column_checks)


def invalid_argument_rule(arguments: Iterable[Field]) -> RejectionRule:
    """Build a rule that rejects a request if any argument violates its column constraints."""
    return RejectionRule(
        first_column_violation(arguments).isNotNull(), "INVALID_ARGUMENT"
    )


def default_value(field: Field, now: Column | None = None) -> Column:
    """Return a column's default: a constant, ``now`` or null. Generated keys must be supplied by the caller."""
    if field.default is GeneratedDefault.NEW_KEY:
        raise ValueError(
            f"{field.name} needs a key that is derived from the cause of its row"
        )
    return (
        now
        if field.default is GeneratedDefault.NOW
        else lit(field.default).cast(field.type)
    )


def fill_argument_defaults(arguments: Iterable[Field]) -> dict[str, Column]:
    """Return expressions that replace nulls with the default, for each argument that declares one."""
    return {
        field.name: coalesce(field.name, default_value(field))
        for field in arguments
        if field.default is not None
    }


def build_insert_columns(
    table: Table, now: Column, *passthrough_columns: str, **values: Column
) -> list[Column]:
    """Build the columns of a row inserted at ``now`` from ``passthrough_columns``, ``values`` and field defaults."""
    provided = {name: col(name) for name in passthrough_columns} | values
    return [
        (
            provided[field.name].cast(field.type)
            if field.name in provided
            else default_value(field, now)
        ).alias(field.name)
        for field in table.fields
    ]

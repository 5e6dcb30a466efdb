"""Validate the JSON payloads of direct writes against the schemas of their target tables.

The schemas are encoded as one constant map, so a single pass parses each payload once and validates only the
columns it contains, regardless of the target table.
"""

import json
import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    btrim,
    col,
    concat,
    element_at,
    expr,
    from_json,
    length,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    regexp_replace,
    rlike,
    struct,
    transform,
    transform_values,
    when,
)

from cardmill.functions.json_text import parse_json_members
from cardmill.functions.keys import generate_key
from cardmill.functions.predicates import is_operation
from cardmill.functions.rules import first_match
from cardmill.model import codes
from cardmill.model.declarations import TIMESTAMP, Field, GeneratedDefault, Table
from cardmill.model.feeds import ROW_CHANGES
from cardmill.model.tables import WRITABLE_TABLES
from cardmill.operators.relational import evaluate_once

# Maps each change-level fault to the column-level problems that cause it, most severe first.
PROBLEMS_BY_FAULT = {
    "BAD_PAYLOAD": ("WRONG_FORM",),
    "REQUIRED": ("NULL_VALUE", "OMITTED"),
    "TOO_WIDE": ("TEXT_TOO_LONG", "NUMBER_TOO_WIDE"),
    "NOT_ALLOWED": ("NOT_ALLOWED",),
}

_WIDE_DECIMAL_TYPE = "decimal(38,18)"
_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERNS = {
    "date": rf"{_DATE_PATTERN}\z",
    TIMESTAMP: rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d\z",
}
_RULE_DDL = (
    "struct<kind string, pattern string, required boolean, width int, allowed array<string>, low int, high int, "
    f"unit {_WIDE_DECIMAL_TYPE}, least {_WIDE_DECIMAL_TYPE}, greatest {_WIDE_DECIMAL_TYPE}>"
)


def _get_numeric_bounds(type_name: str) -> dict[str, str]:
    """Return the step size, minimum and maximum of a numeric type, or an empty dict for other types."""
    if type_name in _INTEGER_BITS:
        bound = 2 ** (_INTEGER_BITS[type_name] - 1)
        return {"unit": "1", "least": str(-bound), "greatest": str(bound - 1)}
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name):
        step = Decimal(10) ** -int(decimal_match[2])
        max_value = (10 ** int(decimal_match[1]) - 1) * step
        return {"unit": str(step), "least": str(-max_value), "greatest": str(max_value)}
    return {}


def _build_field_rule(field: Field) -> dict:
    bounds = _get_numeric_bounds(field.type)
    return {
        "kind": (
            "NUMBER" if bounds else "BOOLEAN" if field.type == "boolean" else "STRING"
        ),
        "pattern": _DATETIME_PATTERNS.get(field.type),
        "required": field.required,
        "width": field.width,
        "allowed": field.allowed or None,
        "low": field.low,
        "high": field.high,
        **bounds,
    }


def _for_target_table(values_by_table: dict[str, object], ddl: str) -> Column:
    """Look up the constant for the change's target table. The result is null if the table is not writable."""
    return from_json(lit(json.dumps(values_by_table)), f"map<string,{ddl}>")[
        col("table_name")
    ]


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number.cast("string"), "[eE].*|[-.]", ""), lit("0"))


def _validate_value(json_type: Column, text: Column, rule: Column) -> Column:
    """Return the validation error for a payload value, or null if it is valid."""
    is_valid_datetime = (
        rlike(text, rule["pattern"]) & text.try_cast(TIMESTAMP).isNotNull()
    )
    # Skip exponents of five or more digits: no column can hold them, and the cast would take minutes to expand them.
    number = when(
        (json_type == "NUMBER") & ~text.rlike(r"[eE][+-]?0*[1-9]\d{4}"),
        text.try_cast(_WIDE_DECIMAL_TYPE),
    )
    fits_exactly = (
        number.between(rule["least"], rule["greatest"])
        & (number % rule["unit"] == 0)
        & (_significant_digits(number) == _significant_digits(text))
    )
    return first_match(
        [
            (json_type == "NULL", when(rule["required"], "NULL_VALUE")),
            (
                (json_type != rule["kind"])
                | (rule["pattern"].isNotNull() & ~is_valid_datetime),
                "WRONG_FORM",
            ),
            (length(text) > rule["width"], "TEXT_TOO_LONG"),
            (
                (json_type == "NUMBER") & ~fits_exactly.eqNullSafe(True),
                "NUMBER_TOO_WIDE",
            ),
            (
                (rule["low"] > number)
                | (rule["high"] < number)
                | ~array_contains(rule["allowed"], text),
                "NOT_ALLOWED",
            ),
        ]
    )


def _parse_cells(members: Column) -> Column:
    """Return (column_name, text, problem) for each schema column in a payload. Duplicate keys use the last value."""
    rules = _for_target_table(
        {
            table.name: {
                field.name: _build_field_rule(field) for field in table.value_fields
            }
            for table in WRITABLE_TABLES
        },
        f"map<string,{_RULE_DDL}>",
    )

    def get_last_member(name: Column) -> Column:
        return element_at(F.filter(members, lambda member: member["name"] == name), -1)

    def with_rule(member: Column) -> Column:
        return member.withField("rule", rules[member["name"]])

    def validate_member(member: Column) -> Column:
        return _build_cell(
            member["name"],
            member["text"],
            _validate_value(member["kind"], member["text"], member["rule"]),
        )

    present_columns = array_intersect(map_keys(rules), members["name"])
    return transform(
        transform(transform(present_columns, get_last_member), with_rule),
        validate_member,
    )


def _build_cell(name: Column, text: Column, problem: Column) -> Column:
    return struct(
        name.alias("column_name"), text.alias("text"), problem.alias("problem")
    )


def _missing_required_cells(cells: Column) -> Column:
    """Return an OMITTED cell for each required column that has no default and is missing from an insert."""
    required_columns = _for_target_table(
        {
            t.name: [f.name for f in t.value_fields if f.required and f.default is None]
            for t in WRITABLE_TABLES
        },
        "array<string>",
    )
    missing_columns = when(
        is_operation("INSERT"), array_except(required_columns, cells["column_name"])
    ).otherwise(array())
    return transform(
        missing_columns,
        lambda name: _build_cell(name, lit(None).cast("string"), lit("OMITTED")),
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and validate each one independently, adding three columns:

    - ``written`` maps each schema column in the payload to its value as text. An explicit null maps to null,
      and an omitted column has no entry. The primary key and unknown columns are ignored.
    - ``problems`` holds (column_name, text, problem) for each column-level validation error.
    - ``fault`` is the change's most severe error, or null if the change is accepted.

    The first two are null unless the change inserts or updates a writable table with a JSON object.
    """
    cells = col("cells")
    problems = col("problems")
    needs_payload = is_operation("INSERT", "UPDATE")
    deduplicated = changes.dropDuplicates(["change_id"])
    parsed = evaluate_once(
        deduplicated, members=when(needs_payload, parse_json_members(col("payload")))
    )
    validated = evaluate_once(parsed, cells=_parse_cells(col("members"))).withColumn(
        "problems",
        concat(
            F.filter(cells, lambda cell: cell["problem"].isNotNull()),
            _missing_required_cells(cells),
        ),
    )
    fault = first_match(
        [
            (
                ~col("table_name").isin(*[table.name for table in WRITABLE_TABLES]),
                "UNKNOWN_TABLE",
            ),
            (~is_operation(*codes.OPERATIONS), "UNKNOWN_OPERATION"),
            (needs_payload & cells.isNull(), "BAD_PAYLOAD"),
            *[
                (arrays_overlap(problems["problem"], lit(list(causes))), name)
                for name, causes in PROBLEMS_BY_FAULT.items()
            ],
        ]
    )
    written = map_from_arrays(cells["column_name"], cells["text"])
    return validated.select(
        *changes.columns, written.alias("written"), problems, fault.alias("fault")
    )


def filter_changes_by_table(changes: DataFrame, *tables: Table) -> DataFrame:
    """Return the changes that target one of ``tables``."""
    return changes.filter(col("table_name").isin(*[table.name for table in tables]))


def _fill_insert_defaults() -> Column:
    """Return ``written`` with defaults filled in for all omitted columns. Explicit nulls are preserved."""

    def serialize_default(default: object) -> object:
        return default.value if isinstance(default, GeneratedDefault) else default

    def resolve_value(name: Column, default: Column) -> Column:
        return (
            when(map_contains_key("written", name), col("written")[name])
            .when(
                default == GeneratedDefault.NOW.value, col("changed_at").cast("string")
            )
            .when(
                default == GeneratedDefault.NEW_KEY.value,
                generate_key(name, ROW_CHANGES),
            )
            .otherwise(default)
        )

    defaults = {
        table.name: {f.name: serialize_default(f.default) for f in table.value_fields}
        for table in WRITABLE_TABLES
    }
    return transform_values(
        _for_target_table(defaults, "map<string,string>"), resolve_value
    )


def get_accepted_changes(changes: DataFrame, *tables: Table) -> DataFrame:
    """Return the distinct changes to ``tables`` that pass ``validate_changes``, with ``written`` replacing the payload.

    An insert writes every column, so its ``written`` map also includes defaults for the omitted columns.
    """
    accepted = validate_changes(filter_changes_by_table(changes, *tables)).filter(
        col("fault").isNull()
    )
    written = when(is_operation("INSERT"), _fill_insert_defaults()).otherwise(
        col("written")
    )
    return accepted.withColumn("written", written).drop("payload", "problems", "fault")


def is_written(field: Field) -> Column:
    """Return whether an accepted change sets ``field``, even to null."""
    return expr(f"map_contains_key(written, '{field.name}')")


def written_value(field: Field) -> Column:
    """Return the value an accepted change writes to ``field``, cast to its declared type, or null if omitted."""
    value_sql = f"written['{field.name}']"
    if field.type in _INTEGER_BITS:
        # JSON may encode an integer as 12.0, which only parses as a decimal.
        value_sql = f"try_cast({value_sql} AS {_WIDE_DECIMAL_TYPE})"
    return expr(f"try_cast({value_sql} AS {field.type})")


def build_inserted_rows(accepted: DataFrame, table: Table) -> DataFrame:
    """Build a complete, typed row for each accepted insert into ``table``, with ``change_id`` as the first column."""
    inserts = filter_changes_by_table(accepted, table).filter(is_operation("INSERT"))
    values = [written_value(field).alias(field.name) for field in table.value_fields]
    return inserts.select("change_id", col("record_id").alias(table.key), *values)

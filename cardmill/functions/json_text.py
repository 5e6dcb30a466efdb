"""JSON parsing and serialization for string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_TOKEN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?!\s*:)"
_JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}
_END_SENTINEL = uuid.uuid4().hex


def _parse_json_strict(text: Column, ddl: str) -> Column:
    # from_json ignores anything after the first value. Wrapping the input in an array whose second element must be
    # an unguessable sentinel turns trailing text into a parse failure.
    sentinel = (
        f'{{"{_END_SENTINEL}":""}}' if ddl.startswith("map") else f'["{_END_SENTINEL}"]'
    )
    parsed = from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<{ddl}>",
        _STRICT_JSON_OPTIONS,
    )

    def is_complete(values: Column) -> Column:
        return (size(values) == 2) & get(values, 1).cast("string").contains(
            _END_SENTINEL
        )

    return get(get(F.filter(array(parsed), is_complete), 0), 0)


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, returning null for any other input."""
    return _parse_json_strict(text, "array<string>")


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into (name, kind, text) structs, keeping duplicate keys. Any other input yields null.

    ``kind`` is NULL, STRING, NUMBER, BOOLEAN or NESTED. Spark would round a long number to a double or reject it,
    so numbers are quoted before parsing to preserve their exact text. A pipe marker distinguishes them from
    strings: 1.5 is read as "1.5|" and "1.5" as "|1.5".
    """

    def parse_member(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        is_string = value.startswith("|")
        kind = (
            when(value.isNull(), "NULL")
            .when(is_string, "STRING")
            .when(value.endswith("|"), "NUMBER")
            .when(value.isin("true", "false"), "BOOLEAN")
            .otherwise("NESTED")
        )
        content = when(is_string, _strip_marker(value)).otherwise(
            substring_index(value, "|", 1)
        )
        return struct(
            _strip_marker(name).alias("name"), kind.alias("kind"), content.alias("text")
        )

    marked_text = regexp_replace(text, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$2|$1"')
    return transform(
        map_entries(_parse_json_strict(marked_text, "map<string,string>")), parse_member
    )


def _strip_marker(marked_text: Column) -> Column:
    return substr(marked_text, lit(2))


def list_contains(values: Column, value: Column) -> Column:
    """Check whether a parsed array has an element equal to ``value``. Never null: a null array is treated as empty."""
    return coalesce(array_contains(values, value), lit(False))


def row_to_json(row: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields and writing timestamps with microsecond precision."""
    return to_json(row, _JSON_WRITE_OPTIONS)

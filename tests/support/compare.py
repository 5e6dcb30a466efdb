"""Helpers for comparing results as multisets of rows."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from cardmill.model.declarations import TIMESTAMP, Table
from cardmill.sources.dataset import Dataset
from tests.support.rows import ALL_TABLES


def records(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def _hashable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple((name, _hashable(item)) for name, item in sorted(value.items()))
    return tuple(map(_hashable, value)) if isinstance(value, (list, tuple)) else value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict], ignore=()
) -> None:
    """Assert that the rows match in any order, comparing the columns of ``actual`` that are not in ``ignore``."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = [name for name in (actual[0] if actual else ()) if name not in ignore]
    actual_counts, expected_counts = (
        Counter(_hashable([row[name] for name in columns]) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not unexpected
    ), f"{len(unexpected)} rows differ in {columns}: got {unexpected[:2]}, expected {missing[:2]}"


def assert_same_tables(actual: Dataset, expected: Dataset, *table_names: str) -> None:
    for name in table_names:
        assert_same_rows(actual.read(name), expected.read(name))


def query_export(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in an export folder and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def parse_row_image(image_json: str | None, table: Table) -> dict | None:
    """Parse a JSON row image into a typed row. The image must not contain nulls or unknown columns."""
    if image_json is None:
        return None
    image = json.loads(image_json, parse_float=Decimal)
    assert None not in image.values()
    parsers = {"date": date.fromisoformat, TIMESTAMP: datetime.fromisoformat}
    typed_values = {
        name: parsers.get(table.field(name).type, lambda x: x)(value)
        for name, value in image.items()
    }
    return dict.fromkeys(table.field_names) | typed_values


def with_typed_images(entries: DataFrame | list[dict], table: Table) -> list[dict]:
    """Return the entries with their JSON row images replaced by typed ``before`` and ``after`` rows."""
    typed_entries = [dict(entry) for entry in records(entries)]
    for entry in typed_entries:
        entry["before"] = parse_row_image(entry.pop("old_values"), table)
        entry["after"] = parse_row_image(entry.pop("new_values"), table)
    return typed_entries

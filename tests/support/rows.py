"""Helpers to build test rows and write them to an export directory. All names, numbers and addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardmill.model.declarations import TIMESTAMP, Field, GeneratedDefault, Table
from cardmill.model.feeds import FEEDS
from cardmill.model.tables import AUXILIARY_TABLES, CORE_TABLES

ALL_TABLES = (*CORE_TABLES, *AUXILIARY_TABLES, *FEEDS)
DEFAULT_TIMESTAMP = datetime(2023, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
}


def _arrow_type(field: Field) -> pa.DataType:
    if field.type.startswith("decimal"):
        return pa.decimal128(
            *map(int, field.type.removeprefix("decimal(").rstrip(")").split(","))
        )
    return _ARROW_TYPES[field.type]


def arrow_schema(table: Table) -> pa.Schema:
    columns = [(field.name, _arrow_type(field)) for field in table.fields]
    if table.nested:
        columns.append(
            (table.nested.name, pa.list_(pa.struct(arrow_schema(table.nested))))
        )
    return pa.schema(columns)


def _placeholder_value(field: Field) -> object:
    if field.default is not None and not isinstance(field.default, GeneratedDefault):
        return field.default
    if not field.required:
        return None
    by_type = {
        "string": field.allowed[0] if field.allowed else "x",
        "date": date(1990, 1, 1),
        TIMESTAMP: DEFAULT_TIMESTAMP,
    }
    return by_type.get(field.type, 2030 if field.name == "expiry_year" else 1)


def row(table: Table, key: object, **values: object) -> dict:
    """Build a row of ``table``. Omitted columns get valid placeholders in a stored table and nulls in a feed."""
    assert values.keys() <= set(table.columns), values.keys() - set(table.columns)
    record = {
        field.name: None if table in FEEDS else _placeholder_value(field)
        for field in table.fields
    }
    record = dict.fromkeys(table.columns) | record | {table.key: key} | values
    for field in table.fields:
        if field.type.startswith("decimal") and record[field.name] is not None:
            record[field.name] = Decimal(str(record[field.name]))
    return record


def write_rows(path: Path, table: Table, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)
    return str(path.parent)


def write_feed(export_dir: Path, table: Table, rows: list[dict]) -> str:
    """Write a single table to the export directory and return the directory path."""
    return write_rows(export_dir / f"{table.name}.parquet", table, rows)


def write_export(export_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to the export directory and return its path. Tables not passed by name are written empty."""
    for table in ALL_TABLES:
        write_feed(export_dir, table, rows_by_table.pop(table.name, []))
    assert not rows_by_table, rows_by_table.keys()
    return str(export_dir)


def read_export(export_dir: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(f"{export_dir}/{table.name}.parquet").to_pylist()
        for table in ALL_TABLES
    }

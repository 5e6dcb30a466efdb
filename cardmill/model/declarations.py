"""Dataclasses and helpers for declaring table schemas and constraints."""

from dataclasses import dataclass, replace
from enum import Enum

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
TIMESTAMP = "timestamp_ntz"


class GeneratedDefault(Enum):
    """Default values that are generated at write time."""

    NOW = "the time of the write"
    NEW_KEY = "a new key"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. A null violates only ``required``; ``low`` and ``high`` are inclusive."""

    name: str
    type: str
    required: bool = False
    default: object = None
    width: int | None = None
    allowed: tuple[str, ...] = ()
    low: int | None = None
    high: int | None = None
    is_json_list: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that references the column of the same name in ``parent``.

    Behaves as ON DELETE CASCADE if ``cascades`` is true, and as ON DELETE RESTRICT otherwise.
    """

    column: str
    parent: str
    cascades: bool = False


@dataclass(frozen=True)
class UpperBoundConstraint:
    """A row-level check that column ``left`` does not exceed column ``right``."""

    name: str
    left: str
    right: str


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    ``nested`` is a child table stored as an array of structs in an additional column. A table with a
    ``month_column`` is partitioned on disk by the month of that column.
    """

    name: str
    fields: tuple[Field, ...]
    namespace: str | None = None
    nested: "Table | None" = None
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    ceilings: tuple[UpperBoundConstraint, ...] = ()
    status_column: str | None = None
    month_column: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The writable fields: all except the primary key."""
        return self.fields[1:]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The field names, followed by the nested table's column if there is one."""
        return self.field_names + ([self.nested.name] if self.nested else [])

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        columns = [f"{field.name} {field.type}" for field in self.fields]
        if self.nested:
            columns.append(f"{self.nested.name} array<struct<{self.nested.ddl}>>")
        return ", ".join(columns)

    def field(self, name: str) -> Field:
        return self.fields[self.field_names.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(self.field(name) for name in names)

    def narrowed(self, *names: str) -> "Table":
        """Return a projection of this table with only the primary key and the named fields."""
        return replace(self, fields=self.pick(self.key, *names), nested=None)


def key(name: str, **options) -> Field:
    """Declare a required, opaque string key."""
    return Field(name, "string", required=True, **options)


def text(name: str, width: int | None = None, **options) -> Field:
    """Declare a string column of at most ``width`` code points."""
    return Field(name, "string", width=width, **options)


def json_list(name: str, **options) -> Field:
    """Declare a string column that is expected to hold a JSON array of strings."""
    return Field(name, "string", is_json_list=True, **options)


def money(name: str, precision: int = 15, **options) -> Field:
    """Declare a monetary column as a decimal with a scale of 2."""
    return Field(name, f"decimal({precision},2)", **options)


def flag(name: str, default: bool) -> Field:
    """Declare a required boolean column with a default."""
    return Field(name, "boolean", required=True, default=default)


def timestamp(name: str, **options) -> Field:
    """Declare a timestamp column without a time zone. Values are in UTC."""
    return Field(name, TIMESTAMP, **options)


def audit_timestamp(name: str) -> Field:
    """Declare a required timestamp column that defaults to the write time."""
    return timestamp(name, required=True, default=GeneratedDefault.NOW)

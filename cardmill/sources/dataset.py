"""Reading a set of tables from one or more directories.

A directory is either an export, with one ``<table>.parquet`` per table, or a job's output, whose latest
manifest lists each table's Parquet directories. This lets the output of a job that modifies tables serve as the
input of the next.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardmill.model.declarations import Table
from cardmill.model.feeds import FEEDS
from cardmill.model.tables import AUDIT_LOG, AUXILIARY_TABLES, CORE_TABLES
from cardmill.session import TUNING_SETTINGS, apply_settings, get_unset_settings
from cardmill.sources.files import Folder

# One or more directories. Tables in later directories override those in earlier ones.
Folders = str | Sequence[str]

_MANIFEST_DIR = "_manifests"
DECLARED_TABLES = {
    table.name: table for table in (*CORE_TABLES, *AUXILIARY_TABLES, AUDIT_LOG, *FEEDS)
}


class Part(NamedTuple):
    """A Parquet file or directory of a table. ``month`` is set if all of its rows belong to that month."""

    path: str
    month: str | None = None


class Listing(NamedTuple):
    """A table's schema, as a DDL string, and the parts that contain its data."""

    schema: str
    parts: tuple[Part, ...] = ()


def month_label(day: date) -> str:
    """Return the month partition value (``YYYY-MM``) for ``day``."""
    return day.isoformat()[:7]


def manifest_path(version: int) -> str:
    """Return the manifest path for ``version``, relative to the dataset directory."""
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def get_latest_version(folder: Folder) -> int:
    """Return the latest manifest version in ``folder``, or 0 if it has no manifests."""
    names = folder.names(_MANIFEST_DIR)
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )


@dataclass(frozen=True)
class Dataset:
    """A consistent, immutable snapshot of a set of tables, unaffected by later commits.

    ``notes`` holds metadata committed with this version, such as the last batch applied.
    ``versions`` maps each directory to the version that was opened.
    """

    spark: SparkSession
    listings: dict[str, Listing] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    versions: dict[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folders: Folders) -> "Dataset":
        """Open the current snapshot of the tables in ``folders``. A missing directory is treated as empty.

        Every job starts here, so this also applies any ``TUNING_SETTINGS`` that are not already set on the session.
        """
        apply_settings(spark, get_unset_settings(spark, TUNING_SETTINGS))
        listings, notes, versions = {}, {}, {}
        for path in [folders] if isinstance(folders, (str, PathLike)) else folders:
            folder = Folder(spark, path)
            entries = folder.names()
            for name, table in DECLARED_TABLES.items():
                if f"{name}.parquet" in entries:
                    listings[name] = Listing(
                        table.ddl, (Part(f"{folder.path}/{name}.parquet"),)
                    )
            versions[folder.path] = version = get_latest_version(folder)
            if version:
                manifest = json.loads(folder.read_text(manifest_path(version)))
                notes.update(manifest["notes"])
                for name, (schema, parts) in manifest["tables"].items():
                    listings[name] = Listing(
                        schema, tuple(Part(*part) for part in parts)
                    )
        return cls(spark, listings, notes, versions)

    def __contains__(self, name: str) -> bool:
        return name in self.listings

    def __getitem__(self, table: Table) -> DataFrame:
        """Read the declared columns of a stored table or feed."""
        return self.read(table.name).selectExpr(*table.columns)

    def as_declared(self, table: Table) -> DataFrame:
        """Read a table and cast its columns to their declared types.

        Jobs widen running totals to avoid overflow errors. A value that overflows its declared type becomes null.
        """
        return self[table].withColumns(
            {c.name: col(c.name).try_cast(c.type) for c in table.fields}
        )

    def or_empty(self, table: Table) -> DataFrame:
        """Read a declared table, or return an empty DataFrame with its schema if it is missing."""
        return (
            self
            if table.name in self
            else Dataset(self.spark, {table.name: Listing(table.ddl)})
        )[table]

    def on_top_of(self, source: "Dataset") -> "Dataset":
        """Return a copy of this dataset that falls back to ``source`` for missing tables."""
        return replace(self, listings=source.listings | self.listings)

    def added_since(self, source: "Dataset", name: str) -> DataFrame:
        """Return the rows appended to a table since the ``source`` snapshot."""
        (schema, parts), source_parts = self.listing(name), set(
            source.listings.get(name, Listing("")).parts
        )
        return Dataset(
            self.spark,
            {name: Listing(schema, tuple(p for p in parts if p not in source_parts))},
        ).read(name)

    def listing(self, name: str) -> Listing:
        """Return a table's schema and parts. Raise ``FileNotFoundError`` if the table is missing."""
        if name not in self:
            raise FileNotFoundError(
                f"The input has no table {name}; it has {sorted(self.listings)}"
            )
        return self.listings[name]

    def read(self, name: str, months: Collection[date] | None = None) -> DataFrame:
        """Read all stored columns of a table. If ``months`` is given, prune the partitions of other months."""
        schema, parts = self.listing(name)
        if months is not None:
            selected_months = {None, *map(month_label, months)}
            parts = [part for part in parts if part.month in selected_months]
        if not parts:
            columns = StructType.fromDDL(schema)
            return self.spark.range(0).select(
                *[lit(None).cast(c.dataType).alias(c.name) for c in columns]
            )
        return self.spark.read.schema(schema).parquet(*[part.path for part in parts])

    def newest_parts(self, name: str) -> Iterator[DataFrame]:
        """Iterate over a table's parts as DataFrames, most recently added first."""
        schema, parts = self.listings.get(name, Listing(""))
        return (
            Dataset(self.spark, {name: Listing(schema, (part,))}).read(name)
            for part in reversed(parts)
        )

    def without(self, *names: str) -> "Dataset":
        """Return a copy of this dataset that excludes the tables in ``names``."""
        return replace(
            self,
            listings={
                name: listing
                for name, listing in self.listings.items()
                if name not in names
            },
        )

    def require_columns(self, table: Table) -> None:
        """Raise if the files lack a required column, which reading with the declared schema would fill with nulls."""
        paths = [part.path for part in self.listing(table.name).parts]
        stored_columns = (
            self.spark.read.parquet(paths[0]).columns if paths else table.columns
        )
        missing = [
            column.name
            for column in table.fields
            if column.required and column.name not in stored_columns
        ]
        if missing:
            raise ValueError(f"Table {table.name} lacks the required columns {missing}")

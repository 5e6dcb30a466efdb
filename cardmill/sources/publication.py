"""Atomic multi-table writes.

Data is always written to new Parquet directories, then committed with a single manifest file. Nothing is
overwritten or deleted. Unchanged tables and parts are referenced in place, so appending to the ledger never
copies it. Files left by an interrupted run are not referenced by any manifest.
Concurrency is optimistic: if two runs start from the same version, the second to commit fails and must be rerun.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cardmill.functions.times import day_of
from cardmill.session import resolve_output_dir
from cardmill.sources.dataset import (
    DECLARED_TABLES,
    Dataset,
    Listing,
    Part,
    manifest_path,
    month_label,
    get_latest_version,
)
from cardmill.sources.files import Folder

_log = logging.getLogger(__name__)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


class Publication:
    """Stages the next version of ``base`` in ``output_dir``. Different tables can be written concurrently."""

    def __init__(self, base: Dataset, output_dir: str | None):
        self.base = base
        self._folder = Folder(base.spark, resolve_output_dir(base.spark, output_dir))
        self._listings = dict(base.listings)
        self._version = (
            base.versions.get(self._folder.path, get_latest_version(self._folder)) + 1
        )

    @property
    def staged(self) -> Dataset:
        """A snapshot of the tables that includes all writes staged so far."""
        return Dataset(self.base.spark, dict(self._listings))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._list(
            name, df, kept=(), written=self._write(name, df, self._month_column(name))
        )

    def append(
        self, name: str, df: DataFrame, month_column: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating the table if needed, and return the written rows.

        An undeclared table is partitioned by month if ``month_column`` is given.
        """
        retained_parts = ()
        if name in self._listings:
            schema, retained_parts = self._listings[name]
            # All parts are read with one schema: keep the stored types and drop derived columns missing from df.
            if schema != _schema_ddl(df):
                df = df.to(
                    StructType(
                        [c for c in StructType.fromDDL(schema) if c.name in df.columns]
                    )
                )
        return self._list(
            name,
            df,
            retained_parts,
            written=self._write(name, df, month_column or self._month_column(name)),
        )

    def replace_months(
        self,
        name: str,
        df: DataFrame,
        month_column: str,
        months: Collection[date] | None,
    ) -> DataFrame:
        """Write ``df`` partitioned by month, replacing the partitions for ``months``, or the whole table if None."""
        retained_parts = ()
        if months is not None and name in self._listings:
            replaced_months = set(map(month_label, months))
            retained_parts = [
                part
                for part in self._listings[name].parts
                if part.month not in replaced_months
            ]
        return self._list(
            name, df, retained_parts, written=self._write(name, df, month_column)
        )

    def distribute(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``destination``, in a single pass.

        ``columns_by_table`` lists each table's columns. All tables are written under the first table's directory,
        and are partitioned by month if the first table is.
        """
        first_table = next(iter(columns_by_table))
        month_column = self._month_column(first_table)
        write_dir = self._save(
            first_table, df.withColumn("table", destination), month_column, ["table"]
        )
        for name, columns in columns_by_table.items():
            retained_parts = (
                self._listings[name].parts if name in self._listings else ()
            )
            self._list(
                name,
                df.select(*columns),
                retained_parts,
                self._find(f"{first_table}/table={name}", write_dir, month_column),
            )

    def commit(self, **notes: object) -> Dataset:
        """Atomically commit all staged writes, with ``notes`` as commit metadata."""
        manifest = json.dumps({"tables": self._listings, "notes": notes}, indent=1)
        self._folder.create_text(manifest_path(self._version), manifest)
        _log.info("Published version %d of %s", self._version, self._folder.path)
        return Dataset(
            self.base.spark,
            dict(self._listings),
            notes,
            {self._folder.path: self._version},
        )

    @staticmethod
    def _month_column(name: str) -> str | None:
        return DECLARED_TABLES[name].month_column if name in DECLARED_TABLES else None

    def _write(self, name: str, df: DataFrame, month_column: str | None) -> list[Part]:
        return self._find(name, self._save(name, df, month_column, []), month_column)

    def _save(
        self,
        name: str,
        df: DataFrame,
        month_column: str | None,
        partition_columns: list[str],
    ) -> str:
        """Write ``df`` to ``name/[partitions/][month=.../]write=<new id>`` and return the leaf directory name."""
        write_id = uuid.uuid4().hex
        root = f"{self._folder.path}/{name}"
        if month_column:
            df = df.withColumn(
                "month", day_of(month_column).cast("string").substr(1, 7)
            )
            partition_columns = [*partition_columns, "month"]
        if partition_columns:
            df.withColumn("write", lit(write_id)).write.partitionBy(
                *partition_columns, "write"
            ).parquet(root, mode="append")
        else:
            df.write.parquet(f"{root}/write={write_id}")
        return f"write={write_id}"

    def _find(self, root: str, write_dir: str, month_column: str | None) -> list[Part]:
        """Return the parts that a single write created under ``root``."""
        month_by_path = {f"{root}/{write_dir}": None}
        if month_column:
            month_dirs = [
                name for name in self._folder.names(root) if name.startswith("month=")
            ]
            month_by_path = {
                f"{root}/{month}/{write_dir}": month.removeprefix("month=")
                for month in month_dirs
            }
        return [
            Part(f"{self._folder.path}/{path}", month)
            for path, month in month_by_path.items()
            if self._folder.has(path)
        ]

    def _list(
        self, name: str, df: DataFrame, kept: Sequence[Part], written: Sequence[Part]
    ) -> DataFrame:
        schema = _schema_ddl(df)
        self._listings[name] = Listing(schema, (*kept, *written))
        return Dataset(self.base.spark, {name: Listing(schema, tuple(written))}).read(
            name
        )

"""Describe a job's table overwrites and appends, and publish them atomically."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.model.tables import AUDIT_LOG, STATUS_HISTORY
from cardmill.operators.numbering import add_row_numbers
from cardmill.operators.relational import union_all
from cardmill.session import run_concurrently
from cardmill.sources.dataset import DECLARED_TABLES, Dataset
from cardmill.sources.publication import Publication

# Log tables with gapless sequential IDs, and the sort keys used to assign IDs to new rows.
LOG_SORT_KEYS = {
    STATUS_HISTORY.name: ("changed_at", "request_id", "card_id"),
    AUDIT_LOG.name: ("changed_at", "change_id", "request_id", "step", "record_id"),
}


@dataclass(frozen=True)
class Effects:
    """Tables to overwrite and rows to append, keyed by table name."""

    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    added: Mapping[str, DataFrame] = field(default_factory=dict)


class Published(NamedTuple):
    """The published dataset and the rows appended to each table. Log rows include their assigned IDs."""

    tables: Dataset
    added: dict[str, DataFrame]


def publish(source: Dataset, output_dir: str | None, *effects: Effects) -> Published:
    """Apply ``effects`` to ``source`` and atomically commit all tables to ``output_dir``."""
    publication = Publication(source, output_dir)
    appended = stage(publication, *effects)
    return Published(publication.commit(), appended)


def stage(publication: Publication, *effects: Effects) -> dict[str, DataFrame]:
    """Write the tables in ``effects`` concurrently without committing, and return the rows appended to each."""
    overwrites = {
        name: df for effect in effects for name, df in effect.replaced.items()
    }
    table_names = list(
        dict.fromkeys(
            [*overwrites, *[name for effect in effects for name in effect.added]]
        )
    )

    def write_table(name: str) -> DataFrame | None:
        if name in overwrites:
            publication.replace(name, _select_declared_columns(name, overwrites[name]))
        appends = [effect.added[name] for effect in effects if name in effect.added]
        return _append(publication, name, union_all(appends)) if appends else None

    results = run_concurrently(
        publication.base.spark, [partial(write_table, name) for name in table_names]
    )
    return {name: df for name, df in zip(table_names, results) if df is not None}


def _append(publication: Publication, table_name: str, df: DataFrame) -> DataFrame:
    """Append ``df`` to a table and return the appended rows, first assigning sequential IDs for log tables."""
    if table_name not in LOG_SORT_KEYS:
        return publication.append(table_name, _select_declared_columns(table_name, df))
    key = DECLARED_TABLES[table_name].key
    # Parts are listed in ID order, so the newest non-empty part contains the maximum ID.
    max_ids = (
        part.agg(F.max(key)).first()[0]
        for part in publication.staged.newest_parts(table_name)
    )
    last_id = next((max_id for max_id in max_ids if max_id is not None), 0)
    numbered_df = add_row_numbers(
        df.drop(key), LOG_SORT_KEYS[table_name], key, after=last_id
    )
    publication.append(table_name, _select_declared_columns(table_name, numbered_df))
    return numbered_df


def _select_declared_columns(table_name: str, df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(*DECLARED_TABLES[table_name].columns)
        if table_name in DECLARED_TABLES
        else df
    )

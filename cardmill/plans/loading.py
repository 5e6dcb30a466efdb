"""Load an export into the core tables, quarantining rows that violate schema constraints."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cardmill.functions.computed import expires_at, full_name, last_four_digits
from cardmill.functions.json_text import parse_json_array
from cardmill.functions.rules import broken_rule
from cardmill.model.declarations import Table
from cardmill.model.tables import CARDS, CUSTOMERS, CORE_TABLES
from cardmill.operators.relational import lookup_join, union_all
from cardmill.session import run_concurrently
from cardmill.sources.dataset import DECLARED_TABLES, Dataset, Folders
from cardmill.sources.publication import Publication

ORPHANED = "ORPHANED"


def get_quarantine_name(table: Table) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"quarantined_{table.name}"


def get_derived_columns(table: Table) -> dict[str, Column]:
    """Return the columns added on load: computed columns, and each JSON list parsed as ``<column>_array``."""
    derived_columns = {
        f"{field.name}_array": parse_json_array(col(field.name))
        for field in table.fields
        if field.is_json_list
    }
    if table is CUSTOMERS:
        derived_columns["full_name"] = full_name()
    if table is CARDS:
        derived_columns |= {
            "last_four_digits": last_four_digits(),
            "expires_at": expires_at(),
        }
    return derived_columns


def validate_rows(df: DataFrame, table: Table, loaded: Dataset) -> DataFrame:
    """Add ``broken_rule``: each row's first rule violation, or else its first foreign key with no loaded parent."""
    violations = [broken_rule(table)]
    fk_columns = [fk.column for fk in table.foreign_keys]
    # With multiple foreign keys, look up parents for the distinct key combinations so full rows are shuffled only once.
    fk_matches = df.select(*fk_columns).distinct() if len(fk_columns) > 1 else df
    for fk in table.foreign_keys:
        parent_keys = loaded.read(fk.parent).select(
            fk.column, lit(True).alias(f"has_{fk.column}")
        )
        fk_matches = lookup_join(fk_matches, parent_keys, fk.column)
        violations.append(
            when(col(f"has_{fk.column}").isNull(), f"{ORPHANED}:{fk.column}")
        )
    df = lookup_join(df, fk_matches, fk_columns) if len(fk_columns) > 1 else fk_matches
    return df.select(*table.columns, coalesce(*violations).alias("broken_rule"))


def _load_table(source: Dataset, publication: Publication, table: Table) -> None:
    derived_columns = get_derived_columns(table)
    validated = validate_rows(source[table], table, publication.staged).withColumns(
        derived_columns
    )
    destination = when(col("broken_rule").isNull(), table.name).otherwise(
        get_quarantine_name(table)
    )
    columns_by_table = {
        table.name: [*table.columns, *derived_columns],
        get_quarantine_name(table): [*table.columns, "broken_rule"],
    }
    publication.distribute(validated, destination, columns_by_table)


def _count_load_outcomes(source: Dataset, loaded: Dataset, table: Table) -> DataFrame:
    rejection_type = when(
        col("broken_rule").startswith(ORPHANED), "rows_orphaned"
    ).otherwise("rows_invalid")
    outcomes = union_all(
        [
            source[table].select(lit("rows_read").alias("fate")),
            loaded.read(get_quarantine_name(table)).select(
                rejection_type.alias("fate")
            ),
            loaded[table].select(lit("rows_loaded").alias("fate")),
        ]
    )
    metrics = ("rows_read", "rows_invalid", "rows_orphaned", "rows_loaded")
    return outcomes.agg(
        lit(table.name).alias("table_name"),
        *[count_if(col("fate") == metric).alias(metric) for metric in metrics],
    )


def load_platform_tables(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the nine core tables in dependency order, quarantine invalid rows, and return row counts by outcome.

    Rejecting a parent row also rejects its child rows, which preserves referential integrity. The job fails
    before writing anything if an input is missing a required column.
    """
    source = Dataset.open(spark, input_dir)
    run_concurrently(
        spark, [partial(source.require_columns, table) for table in CORE_TABLES]
    )
    publication = Publication(Dataset(spark), output_dir)
    sorter = TopologicalSorter(
        {table.name: [fk.parent for fk in table.foreign_keys] for table in CORE_TABLES}
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        run_concurrently(
            spark,
            [
                partial(_load_table, source, publication, DECLARED_TABLES[name])
                for name in ready_tables
            ],
        )
        sorter.done(*ready_tables)
    loaded = publication.commit()
    return union_all(
        _count_load_outcomes(source, loaded, table) for table in CORE_TABLES
    )

"""Validate direct writes before they are merged."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, inline, lit, when

from cardmill.functions.predicates import is_operation
from cardmill.model.declarations import Table
from cardmill.model.feeds import ROW_CHANGES
from cardmill.model.tables import CORE_TABLES, WRITABLE_TABLES
from cardmill.operators.relational import explode_cases, union_all
from cardmill.processing.payloads import (
    PROBLEMS_BY_FAULT,
    get_accepted_changes,
    build_inserted_rows,
    validate_changes,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders


def find_payload_violations(changes: DataFrame, error_category: str) -> DataFrame:
    """Return one row per distinct change and column with a violation in ``error_category``, regardless of other errors."""
    violations = validate_changes(changes).select(
        "change_id", "table_name", "record_id", inline("problems")
    )
    return violations.filter(col("problem").isin(*PROBLEMS_BY_FAULT[error_category]))


def check_required_values(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find every required column that an incoming insert or update would leave null."""
    return find_payload_violations(
        Dataset.open(spark, input_dir)[ROW_CHANGES], "REQUIRED"
    ).drop("text")


def check_widths(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find incoming strings that are too long and numbers that would overflow or lose precision in their column type."""
    violations = find_payload_violations(
        Dataset.open(spark, input_dir)[ROW_CHANGES], "TOO_WIDE"
    )
    length = when(col("problem") == "TEXT_TOO_LONG", F.length("text"))
    return violations.withColumn("text_length", length).drop("text")


def extract_key_values(df: DataFrame, table: Table) -> DataFrame:
    """Extract each row's values for the primary and unique keys of ``table`` as strings, skipping nulls."""
    keys = [(table.key,), *table.unique]
    key_values = df.select(
        explode_cases(
            (
                col(key[0]).isNotNull(),
                {"key_name": lit(",".join(key)), "key_value": concat_ws(",", *key)},
            )
            for key in keys
        )
    )
    if table.nested and table.nested.name in df.columns:
        key_values = key_values.union(
            extract_key_values(df.select(inline(table.nested.name)), table.nested).drop(
                "table_name"
            )
        )
    return key_values.select(
        lit(table.name).alias("table_name"), "key_name", "key_value"
    )


def find_duplicate_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return duplicate keys in the union of two ``extract_key_values`` results, with the count from each input."""
    all_keys = stored.withColumn("is_stored", lit(True)).union(
        incoming.withColumn("is_stored", lit(False))
    )
    counts = all_keys.groupBy(*stored.columns).agg(
        count_if("is_stored").alias("stored_count"),
        count_if(~col("is_stored")).alias("incoming_count"),
    )
    return counts.filter(col("stored_count") + col("incoming_count") > 1)


def check_unique_keys(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find duplicate primary and unique key values across the stored rows and accepted inserts."""
    tables = Dataset.open(spark, input_dir)
    inserts = materialize(
        get_accepted_changes(
            tables[ROW_CHANGES].filter(is_operation("INSERT")), *WRITABLE_TABLES
        )
    )
    return find_duplicate_keys(
        union_all(extract_key_values(tables[table], table) for table in CORE_TABLES),
        union_all(
            extract_key_values(
                build_inserted_rows(inserts, t.narrowed(*chain(*t.unique))), t
            )
            for t in WRITABLE_TABLES
        ),
    )

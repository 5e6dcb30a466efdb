"""Validate stored tables against their declared constraints. Each check reads only the columns its rules reference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from cardmill.functions.rules import get_violation_conditions
from cardmill.model.declarations import MONEY, ForeignKey, Table
from cardmill.model.tables import CORE_TABLES
from cardmill.operators.relational import lookup_join, explode_cases, union_all
from cardmill.sources.dataset import DECLARED_TABLES, Dataset, Folders


def _record_id_columns(table: Table) -> list[Column]:
    return [
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("record_id"),
    ]


def _find_invalid_values(
    df: DataFrame, table: Table, rules: tuple[str, ...]
) -> list[DataFrame]:
    """Return a list with one DataFrame of violations, or an empty list if none of ``rules`` applies to ``table``."""
    checks = [
        (f.name, rule, cond)
        for f in table.fields
        for rule, cond in get_violation_conditions(f).items()
        if rule in rules
    ]
    if not checks:
        return []
    violations_sql = ", ".join(
        f"if({cond}, struct('{name}' AS column_name, '{rule}' AS rule, string({name}) AS bad_value), NULL)"
        for name, rule, cond in checks
    )
    # Filter first so predicate pushdown can skip Parquet row groups whose statistics rule out any violation.
    invalid_rows = df.filter(" OR ".join(cond for _, _, cond in checks))
    return [
        invalid_rows.selectExpr(
            "table_name",
            "record_id",
            "element",
            f"inline(array_compact(array({violations_sql})))",
        )
    ]


def find_column_violations(tables: Dataset, *rules: str) -> DataFrame:
    """Return one row per violation of the column ``rules``, using the rule names from ``get_violation_conditions``.

    Violations in nested rows are reported under the parent record, with the 1-based array index as ``element``.
    For top-level values, ``element`` is 0.
    """
    violations = []
    for table in CORE_TABLES:
        df = tables[table]
        violations += _find_invalid_values(
            df.select(*_record_id_columns(table), lit(0).alias("element"), "*"),
            table,
            rules,
        )
        if table.nested:
            exploded = df.select(
                *_record_id_columns(table), posexplode(table.nested.name)
            )
            nested_rows = exploded.select(
                "table_name", "record_id", (col("pos") + 1).alias("element"), "col.*"
            )
            violations += _find_invalid_values(nested_rows, table.nested, rules)
    return union_all(violations)


def check_allowed_values(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the stored codes that are not in their column's list of allowed values, across all tables."""
    return find_column_violations(Dataset.open(spark, input_dir), "NOT_ALLOWED").drop(
        "rule"
    )


def check_ranges(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the stored scores, expiry dates, installment counts and amounts outside their declared range."""
    violations = find_column_violations(Dataset.open(spark, input_dir), "OUT_OF_RANGE")
    return violations.withColumn("bad_value", col("bad_value").cast(MONEY)).drop(
        "element", "rule"
    )


def check_stored_columns(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find not-null, width, allowed-value and range violations in one pass over stored values, including nested ones."""
    return find_column_violations(
        Dataset.open(spark, input_dir),
        "REQUIRED",
        "TOO_WIDE",
        "NOT_ALLOWED",
        "OUT_OF_RANGE",
    )


def find_ceiling_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per record and cross-column rule of ``table`` where the left value exceeds the right."""
    cases = []
    for rule in table.ceilings:
        left = col(rule.left).cast(MONEY)
        right = col(rule.right).cast(MONEY)
        cases.append(
            (
                left > right,
                {"rule_name": lit(rule.name), "left_value": left, "right_value": right},
            )
        )
    return df.select(
        lit(table.name).alias("table_name"), table.key, explode_cases(cases)
    )


def check_cross_column_rules(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the limit profiles and accounts that violate a cross-column constraint."""
    tables = Dataset.open(spark, input_dir)
    return union_all(
        find_ceiling_violations(tables[table], table)
        for table in CORE_TABLES
        if table.ceilings
    )


def find_orphan_rows(
    df: DataFrame, table: Table, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the rows of ``table`` whose foreign key has no match in ``parent_df``."""
    return lookup_join(
        df, parent_df.select(foreign_key.column), foreign_key.column, "left_anti"
    ).select(
        *_record_id_columns(table),
        lit(foreign_key.column).alias("column_name"),
        lit(foreign_key.parent).alias("parent_table"),
        col(foreign_key.column).cast("string").alias("missing_key"),
    )


def check_orphans(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find stored rows that violate referential integrity. A parent row counts as a match even if it is invalid."""
    tables = Dataset.open(spark, input_dir)
    return union_all(
        find_orphan_rows(
            tables[table],
            table,
            foreign_key,
            tables[DECLARED_TABLES[foreign_key.parent]],
        )
        for table in CORE_TABLES
        for foreign_key in table.foreign_keys
    )

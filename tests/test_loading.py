"""Test that bulk loads keep valid rows and quarantine invalid or orphaned rows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardmill.model.tables import CORE_TABLES, TRANSACTIONS
from cardmill.plans.ledger import LoadRejectedError, screen_transactions
from cardmill.plans.loading import load_platform_tables
from cardmill.quality.constraints import check_orphans
from cardmill.sources.dataset import Dataset
from tests.support import model
from tests.support.compare import assert_same_rows, records
from tests.support.rows import write_export


def test_load_keeps_exactly_the_rows_that_satisfy_schema_constraints(
    spark, export, tmp_path
):
    loaded_rows, expected_counts = {}, []
    for table in CORE_TABLES:
        parent_keys = {
            fk.column: {row[fk.column] for row in loaded_rows[fk.parent]}
            for fk in table.foreign_keys
        }

        def classify_row(row, table=table, parent_keys=parent_keys):
            if model.is_invalid(row, table.fields) or any(
                row[rule.left] > row[rule.right] for rule in table.ceilings
            ):
                return "rows_invalid"
            return (
                "rows_loaded"
                if all(row[column] in keys for column, keys in parent_keys.items())
                else "rows_orphaned"
            )

        rows = export.tables[table.name]
        loaded_rows[table.name] = [
            row for row in rows if classify_row(row) == "rows_loaded"
        ]
        table_counts = Counter(map(classify_row, rows))
        table_counts["table_name"], table_counts["rows_read"] = table.name, len(rows)
        expected_counts.append(table_counts)
    assert_same_rows(
        load_platform_tables(spark, export.folder, tmp_path), expected_counts
    )

    output = Dataset.open(spark, tmp_path)
    for table in CORE_TABLES:
        assert_same_rows(output[table], loaded_rows[table.name])
    assert check_orphans(spark, tmp_path).isEmpty()
    assert {"last_four_digits", "expires_at"} <= set(output.read("cards").columns)
    assert all(
        row["full_name"].startswith(row["first_name"])
        for row in records(output.read("customers"))
    )
    for template in records(output.read("design_templates")):
        assert template["compatible_networks_array"] == model.parse_json(
            template["compatible_networks"], list
        )
    violated_rules = {
        row["broken_rule"] for row in records(output.read("quarantined_cards"))
    }
    assert {"OUT_OF_RANGE:expiry_month", "ORPHANED:customer_id"} <= violated_rules


def test_load_fails_on_missing_required_column_before_writing(spark, tmp_path):
    input_dir = write_export(tmp_path / "in")
    path = f"{input_dir}/card_designs.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["template_id", "monogram"]), path)
    with pytest.raises(
        ValueError, match=r"card_designs lacks the required columns \['template_id'\]"
    ):
        load_platform_tables(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_validation_writes_valid_and_rejected_rows_without_data_loss(
    spark, hostile, tmp_path
):
    screen_transactions(spark, hostile.folder, tmp_path)
    output = Dataset.open(spark, tmp_path)
    valid_rows = records(output[TRANSACTIONS])
    rejected_rows = records(output.read("rejected_transactions"))
    assert_same_rows(valid_rows + rejected_rows, hostile.tables["card_transactions"])
    assert rejected_rows and all(row["error_reason"] for row in rejected_rows)
    assert screen_transactions(spark, tmp_path, strict=True).count() == len(valid_rows)


def test_strict_validation_writes_nothing_if_any_row_is_invalid(
    spark, hostile, tmp_path
):
    with pytest.raises(LoadRejectedError):
        screen_transactions(spark, hostile.folder, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()

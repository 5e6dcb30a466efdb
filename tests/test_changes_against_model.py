"""Compare the row change jobs against a reference model that parses and applies changes sequentially."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from cardmill.model.feeds import ROW_CHANGES
from cardmill.model.tables import (
    AUDIT_LOG,
    AUDITED_TABLES,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    LIMITS,
    CORE_TABLES,
    TEMPLATES,
)
from cardmill.plans import audit, changes, merges
from cardmill.plans.designs import enforce_single_current_design, update_templates
from cardmill.quality.incoming import (
    check_required_values,
    check_unique_keys,
    check_widths,
)
from cardmill.risk.takeover import takeover_signals
from cardmill.sources.dataset import Dataset
from cardmill.streaming.changes import stream_audit
from tests.support import model
from tests.support.compare import assert_same_rows, records, with_typed_images
from tests.support.rows import write_feed

RUN_AT = datetime(2024, 2, 1)


def validate_row_changes(tables):
    return [
        model.screen(change)
        for change in model.deduplicate_and_sort(tables["row_changes"])
    ]


def applied_changes(tables, table, **replay_options):
    return [
        change
        for change in model.replay_changes(tables, table, **replay_options)[1]
        if change["is_applied"]
    ]


def expected_log(tables, table):
    status_col = "approval_status" if table is DESIGNS else "status"
    return [
        change
        | {
            "schema_name": table.namespace,
            "changed_columns": model.changed_columns(change["before"], change["after"]),
        }
        | {
            "old_status": (change["before"] or {}).get(status_col),
            "new_status": (change["after"] or {}).get(status_col),
        }
        | {
            "changed_by": (
                "system" if change["changed_by"] is None else change["changed_by"]
            )
        }
        for change in applied_changes(tables, table)
    ]


def assert_ids_follow_time(entries):
    sorted_entries = sorted(
        entries, key=lambda entry: (entry["changed_at"], entry["change_id"])
    )
    assert [entry["log_id"] for entry in sorted_entries] == list(
        range(1, len(entries) + 1)
    )


def test_row_change_validation(spark, export):
    assert_same_rows(
        changes.screen_row_changes(spark, export.folder),
        validate_row_changes(export.tables),
    )


def test_row_change_validation_with_corrupted_payloads(spark, hostile, tmp_path):
    # Deliberately corrupt each payload with a single-character insertion, deletion or substitution.
    rng, corrupted_changes = random.Random(0), []
    for change_id, change in enumerate(
        20 * [change for change in hostile.tables["row_changes"] if change["payload"]]
    ):
        payload = change["payload"]
        pos = rng.randrange(len(change["payload"]))
        payload = (
            payload[:pos]
            + rng.choice(["", *'{}[]",:\\|$-+.e05 \n'])
            + payload[pos + rng.randrange(2) :]
        )
        corrupted_changes.append(change | {"change_id": change_id, "payload": payload})
    result_df = changes.screen_row_changes(
        spark, write_feed(tmp_path, ROW_CHANGES, corrupted_changes)
    )
    assert_same_rows(result_df, map(model.screen, corrupted_changes))


@pytest.mark.parametrize(
    ("job", "reported"),
    [
        (check_required_values, ("NULL_VALUE", "OMITTED")),
        (check_widths, ("TEXT_TOO_LONG", "NUMBER_TOO_WIDE")),
    ],
)
def test_column_constraint_violations(spark, export, job, reported):
    expected = [
        change
        | {"column_name": name, "problem": violation}
        | {
            "text_length": (
                len(change["values"][name]) if violation == "TEXT_TOO_LONG" else None
            )
        }
        for change in validate_row_changes(export.tables)
        for name, violation in change["problems"].items()
        if violation in reported
    ]
    assert_same_rows(job(spark, export.folder), expected)


def test_unique_keys(spark, export):
    counts = defaultdict(Counter)
    for table in CORE_TABLES:
        inserts = [
            model.build_inserted_row(table, change)
            for change in model.accepted(export.tables, table, "INSERT")
        ]
        for count_col, rows in (
            ("stored_count", export.tables[table.name]),
            ("incoming_count", inserts),
        ):
            for row in rows:
                for key in [(table.key,), *table.unique]:
                    counts[
                        table.name,
                        ",".join(key),
                        ",".join(str(row[name]) for name in key),
                    ][count_col] += 1
                for child in (table.nested and row.get(table.nested.name)) or []:
                    if child and child[table.nested.key] is not None:
                        counts[table.name, table.nested.key, child[table.nested.key]][
                            count_col
                        ] += 1
    expected = {
        (*key, n["stored_count"], n["incoming_count"])
        for key, n in counts.items()
        if n.total() > 1
    }
    assert sorted(
        map(tuple, check_unique_keys(spark, export.folder).collect())
    ) == sorted(expected)


def test_card_inserts_apply_defaults(spark, export):
    inserts = model.accepted(export.tables, CARDS, "INSERT")
    expected = [change | model.build_inserted_row(CARDS, change) for change in inserts]
    assert_same_rows(changes.insert_cards_with_defaults(spark, export.folder), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (audit.audit_cards, CARDS),
        (audit.audit_customers, CUSTOMERS),
        (audit.audit_card_designs, DESIGNS),
    ],
)
def test_audit_log(spark, export, job, table):
    entries = with_typed_images(job(spark, export.folder), table)
    assert_same_rows(entries, expected_log(export.tables, table), ignore=["log_id"])
    assert_ids_follow_time(entries)


def test_streaming_audit_log(spark, export):
    entries = records(stream_audit(spark, export.folder))
    assert_ids_follow_time(entries)
    assert {entry["table_name"] for entry in entries} == {
        table.name for table in AUDITED_TABLES
    }
    for table in AUDITED_TABLES:
        table_entries = with_typed_images(
            [entry for entry in entries if entry["table_name"] == table.name], table
        )
        assert_same_rows(
            table_entries, expected_log(export.tables, table), ignore=["log_id"]
        )


def test_customer_merge_preserves_addresses_unless_deleted(spark, export, tmp_path):
    existing = model.index_by_key(export.tables["customers"])
    deleted_ids = {
        change["record_id"]
        for change in applied_changes(export.tables, CUSTOMERS)
        if not change["after"]
    }
    expected = [
        row
        | {"full_name": f"{row['first_name']} {row['last_name']}"}
        | {
            "addresses": (
                existing[key]["addresses"]
                if key in existing and key not in deleted_ids
                else None
            )
        }
        for key, row in model.replay_changes(export.tables, CUSTOMERS)[0].items()
    ]
    assert_same_rows(
        merges.merge_customer_changes(spark, export.folder, tmp_path), expected
    )
    assert_same_rows(Dataset.open(spark, tmp_path)[CUSTOMERS], expected)


def test_card_merge_cascades_deletes_to_child_tables(spark, export, tmp_path):
    applied = applied_changes(export.tables, CARDS, with_keys=True)
    deleted_ids = {change["record_id"] for change in applied if not change["after"]}
    merged_df = merges.merge_card_changes(spark, export.folder, tmp_path)
    assert_same_rows(
        merged_df,
        model.replay_changes(export.tables, CARDS, with_keys=True)[0].values(),
    )

    output = Dataset.open(spark, tmp_path)
    for name in ("card_accounts", "card_limits", "card_status_history", "card_designs"):
        assert_same_rows(
            output.read(name),
            [row for row in export.tables[name] if row["card_id"] not in deleted_ids],
        )
    design_deletes = [
        {"before": row, "after": None}
        for row in export.tables["card_designs"]
        if row["card_id"] in deleted_ids
    ]
    audit_df = (
        output[AUDIT_LOG]
        .filter("table_name = 'card_designs'")
        .select("old_values", "new_values")
    )
    assert_same_rows(with_typed_images(audit_df, DESIGNS), design_deletes)
    assert design_deletes and output[AUDIT_LOG].count() == len(applied) + len(
        design_deletes
    )


def test_design_merge_retires_superseded_designs_on_each_write(spark, export, tmp_path):
    rows, log = model.replay_changes(export.tables, DESIGNS, with_keys=True)
    assert_same_rows(
        merges.merge_design_changes(spark, export.folder, tmp_path), rows.values()
    )
    assert Dataset.open(spark, tmp_path)[AUDIT_LOG].count() == sum(
        c["is_applied"] + len(c["retired"]) for c in log
    )


def test_limit_and_template_changes_share_audit_log(spark, export):
    entries = sorted(
        records(audit.audit_limits_and_templates(spark, export.folder)),
        key=lambda entry: entry["log_id"],
    )
    assert_ids_follow_time(entries)
    for table, ignored_cols in (
        (TEMPLATES, ["log_id"]),
        (LIMITS, ["log_id", "before", "after"]),
    ):
        table_entries = with_typed_images(
            [entry for entry in entries if entry["table_name"] == table.name], table
        )
        assert_same_rows(
            table_entries, expected_log(export.tables, table), ignored_cols
        )
    latest_values = {}
    for entry in entries:
        record_key = entry["table_name"], entry["record_id"]
        assert latest_values.get(record_key, entry["old_values"]) == entry["old_values"]
        latest_values[record_key] = entry["new_values"]


def test_card_and_design_versions(spark, hostile, as_if_huge):
    versions = defaultdict(list)
    for table in (CARDS, DESIGNS):
        initial_load = [
            {"record_id": row[table.key], "before": None, "after": row}
            for row in hostile.tables[table.name]
        ]
        for change in (
            c
            for c in initial_load + expected_log(hostile.tables, table)
            if c["before"] != c["after"]
        ):
            history, row = versions[table.name, change["record_id"]], change["after"]
            if change["before"]:
                history[-1].update(
                    valid_to=change["changed_at"], ended_by=change["operation"]
                )
            if row:
                version = dict.fromkeys(
                    "template_id is_current change_id changed_by valid_to ended_by".split()
                )
                version |= (
                    row
                    | change
                    | {"table_name": table.name, "status": row[table.status_column]}
                )
                history.append(
                    version
                    | {
                        "version_number": len(history) + 1,
                        "valid_from": change.get("changed_at"),
                    }
                )
    expected = [version for history in versions.values() for version in history]
    as_of = datetime(2024, 1, 22)
    assert_same_rows(
        audit.card_and_design_versions(spark, hostile.folder),
        expected,
        ignore=["row_values"],
    )
    snapshot = [
        v
        for v in expected
        if (v["valid_from"] or datetime.min) <= as_of < (v["valid_to"] or datetime.max)
    ]
    result_df = audit.card_and_design_versions(spark, hostile.folder, "c0", as_of)
    assert_same_rows(
        result_df,
        [version for version in snapshot if version["card_id"] == "c0"],
        ignore=["row_values"],
    )


@pytest.mark.parametrize(
    ("merge", "readers"),
    [
        (merges.merge_customer_changes, [audit.customer_versions, takeover_signals]),
        (merges.merge_limit_changes, [merges.revert_temporary_limits]),
    ],
)
def test_merge_preserves_history(spark, hostile, tmp_path, merge, readers):
    merge(spark, hostile.folder, tmp_path)
    for reader in readers:
        expected = records(reader(spark, hostile.folder))
        assert expected
        assert_same_rows(reader(spark, tmp_path), expected)


def test_snapshot_diff(spark, export):
    old_rows = model.replay_changes(export.tables | {"row_changes": []}, CUSTOMERS)[0]
    new_rows = model.replay_changes(export.tables, CUSTOMERS)[0]
    expected = [
        {
            "customer_id": key,
            "operation": (
                "UPDATE"
                if key in old_rows and key in new_rows
                else "INSERT" if key in new_rows else "DELETE"
            ),
            "changed_columns": model.changed_columns(
                old_rows.get(key), new_rows.get(key)
            ),
            "before": old_rows.get(key),
            "after": new_rows.get(key),
        }
        for key in old_rows | new_rows
        if old_rows.get(key) != new_rows.get(key)
    ]
    assert_same_rows(
        with_typed_images(
            audit.customer_snapshot_diff(spark, export.folder), CUSTOMERS
        ),
        expected,
    )


def test_customer_versions(spark, export):
    def get_tracked_values(row):
        return row and {
            name: row[name]
            for name in ("customer_id", "kyc_status", "status", "credit_score")
        }

    transitions = [(None, row, None) for row in export.tables["customers"]]
    transitions += [
        (c["before"], c["after"], c["changed_at"])
        for c in applied_changes(export.tables, CUSTOMERS)
    ]
    versions = defaultdict(list)
    for before, after, changed_at in transitions:
        if get_tracked_values(before) != get_tracked_values(after):
            history = versions[(before or after)["customer_id"]]
            if before:
                history[-1].update(valid_to=changed_at, is_current=False)
            if after:
                scd_fields = {
                    "version_number": len(history) + 1,
                    "valid_from": changed_at,
                    "valid_to": None,
                    "is_current": True,
                }
                history.append(get_tracked_values(after) | scd_fields)
    expected = [version for history in versions.values() for version in history]
    assert_same_rows(audit.customer_versions(spark, export.folder), expected)


def test_limit_merge(spark, export):
    rows, log = model.replay_changes(export.tables, LIMITS)
    counts = Counter((change["record_id"], change["is_applied"]) for change in log)
    expected = [
        row | {"applied_count": counts[key, True], "refused_count": counts[key, False]}
        for key, row in rows.items()
    ]
    assert_same_rows(merges.merge_limit_changes(spark, export.folder), expected)


def test_reverts_expired_temporary_limits(spark, export, tmp_path):
    states = defaultdict(
        list, {row["card_id"]: [row] for row in export.tables["card_limits"]}
    )
    for change in applied_changes(export.tables, LIMITS):
        states[change["record_id"]] = (
            [*states[change["record_id"]], change["after"]] if change["after"] else []
        )
    defaults = {field.name: field.default for field in LIMITS.fields} | {
        "restored_from": "DEFAULTS"
    }
    expected = []
    for card_id, history in states.items():
        if (
            history
            and history[-1]["is_temporary"]
            and (history[-1]["temporary_until"] or datetime.max) <= RUN_AT
        ):
            permanent = [
                state | {"restored_from": "PREVIOUS"}
                for state in history
                if not state["is_temporary"]
            ]
            expected.append(
                [defaults, *permanent][-1]
                | {"card_id": card_id, "expired_at": history[-1]["temporary_until"]}
            )
    assert_same_rows(
        merges.revert_temporary_limits(spark, export.folder, tmp_path), expected
    )

    output_limits = model.index_by_key(records(Dataset.open(spark, tmp_path)[LIMITS]))
    assert output_limits.keys() == {
        card_id for card_id, history in states.items() if history
    }
    for row in expected:
        assert not output_limits[row["card_id"]]["is_temporary"]
        assert (
            output_limits[row["card_id"]]["daily_purchase_limit"]
            == row["daily_purchase_limit"]
        )


def test_template_updates(spark, export):
    rows, log = model.replay_changes(export.tables, TEMPLATES, "UPDATE")
    expected = {key: row | {"update_count": 0} for key, row in rows.items()}
    for change in log:
        if change["is_applied"]:
            template = expected[change["record_id"]]
            template.update(
                updated_at=change["changed_at"],
                update_count=template["update_count"] + 1,
            )
    assert_same_rows(update_templates(spark, export.folder), expected.values())


def test_template_merge(spark, export):
    rows = model.replay_changes(export.tables, TEMPLATES)[0]
    assert_same_rows(merges.merge_template_changes(spark, export.folder), rows.values())


def test_enforces_single_current_design_per_card(spark, export):
    designs = {
        key: design | {"retired": False}
        for key, design in model.index_by_key(export.tables["card_designs"]).items()
    }
    current = sorted(
        (d for d in designs.values() if d["is_current"]),
        key=lambda d: (d["assigned_at"], d["design_id"]),
    )
    updates = model.accepted(export.tables, DESIGNS, "UPDATE")
    promoted = [
        designs.get(change["record_id"])
        for change in updates
        if change["values"].get("is_current")
    ]
    latest_by_card = {}
    for design in filter(None, [*current, *promoted]):
        design.update(is_current=False, replaced_at=RUN_AT, retired=True)
        latest_by_card[design["card_id"]] = design
    for design in latest_by_card.values():
        design.update(is_current=True, replaced_at=None, retired=False)
    assert_same_rows(
        enforce_single_current_design(spark, export.folder), designs.values()
    )


def test_cascading_deletes(spark, export, tmp_path):
    tables = export.tables
    card_by_account = {
        account["account_id"]: account["card_id"] for account in tables["card_accounts"]
    }
    blocking_counts = {
        "customers": Counter(card["customer_id"] for card in tables["cards"]),
        "cards": Counter(
            c
            for t in tables["card_transactions"]
            for c in {t["card_id"], card_by_account.get(t["account_id"])}
        ),
        "design_templates": Counter(
            design["template_id"] for design in tables["card_designs"]
        ),
    }
    child_tables = {
        "accounts": "card_accounts",
        "limits": "card_limits",
        "history": "card_status_history",
    }
    child_tables["designs"] = "card_designs"
    delete_requests = {
        (c["table_name"], c["record_id"])
        for c in tables["row_changes"]
        if c["operation"] == "DELETE"
    }
    expected, deleted_ids = [], defaultdict(set)
    for name, key in (pair for pair in delete_requests if pair[0] in blocking_counts):
        existing = model.index_by_key(tables[name]).get(key)
        blocking_count = blocking_counts[name][key] if existing else 0
        outcome = (
            "NOT_FOUND" if not existing else "BLOCKED" if blocking_count else "DELETED"
        )
        counts = dict.fromkeys(["addresses", "assets", *child_tables], 0)
        if outcome == "DELETED":
            deleted_ids[name].add(key)
            counts |= {
                nested: len(existing.get(nested) or [])
                for nested in ("addresses", "assets")
            }
            if name == "cards":
                counts |= {
                    label: sum(r["card_id"] == key for r in tables[child])
                    for label, child in child_tables.items()
                }
        delete_result = {
            "table_name": name,
            "record_id": key,
            "outcome": outcome,
            "blocking_rows": blocking_count,
        }
        expected.append(
            delete_result
            | {f"{label}_deleted": count for label, count in counts.items()}
        )
    assert_same_rows(
        changes.delete_with_cascade(spark, export.folder, tmp_path), expected
    )

    output = Dataset.open(spark, tmp_path)
    for table in CORE_TABLES:
        parent, key_col = (
            ("cards", "card_id")
            if table.name in child_tables.values()
            else (table.name, table.key)
        )
        assert_same_rows(
            output[table],
            [
                row
                for row in tables[table.name]
                if row[key_col] not in deleted_ids[parent]
            ],
        )


def test_takeover_signals(spark, export):
    customer_by_card = {
        card["card_id"]: card["customer_id"] for card in export.tables["cards"]
    }
    online_requests = [
        request
        for request in model.deduplicate_and_sort(export.tables["transaction_requests"])
        if request["is_online"] and (request["amount"] or 0) > 0
        if request["transaction_type"] in ("PURCHASE", None)
        and request["status"] in ("AUTHORIZED", None)
    ]
    expected = []
    for change in expected_log(export.tables, CUSTOMERS):
        changed_cols = (change["changed_columns"] or "").split(",")
        requests_in_window = [
            request
            for request in online_requests
            if customer_by_card.get(request["card_id"]) == change["record_id"]
            if 0
            < (request["requested_at"] - change["changed_at"]).total_seconds()
            <= 48 * 3600
        ]
        if requests_in_window and {"email", "phone"} & set(changed_cols):
            metrics = {
                "customer_id": change["record_id"],
                "email_changed": "email" in changed_cols,
                "phone_changed": "phone" in changed_cols,
                "request_count": len(requests_in_window),
                "card_count": len(
                    {request["card_id"] for request in requests_in_window}
                ),
                "requested_amount": sum(
                    request["amount"] for request in requests_in_window
                ),
                "first_request_at": requests_in_window[0]["requested_at"],
            }
            expected.append(change | metrics)
    assert_same_rows(takeover_signals(spark, export.folder), expected)

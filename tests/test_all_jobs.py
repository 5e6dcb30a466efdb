"""Tests for invariants shared by all jobs and for the job entry points."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardmill.cli import build_parser, main
from cardmill.jobs import find_jobs, summary
from cardmill.model.feeds import FEEDS, PAYMENT_REQUESTS, SERVICE_REQUESTS
from cardmill.model.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CARDS,
    LIMITS,
    CORE_TABLES,
    TRANSACTIONS,
)
from cardmill.operators.blocks import MIN_BLOCK_ROWS_SETTING
from cardmill.plans.ledger import split_by_arrival_month
from cardmill.plans.payments import read_ledger_for_request_days
from cardmill.processing.lifecycle import evaluate_transitions
from cardmill.processing.screening import screen_ledger_rows
from cardmill.reports.spending import monthly_spend_summary
from cardmill.session import get_checkpoint_dir, temporary_settings
from cardmill.sources.dataset import Dataset
from cardmill.streaming.ledger import stream_daily_limit_usage
from tests.support.rows import write_export, write_feed

JOBS = find_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("reports", "quality", "risk")
]


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, empty_export, name):
    assert len(JOBS[name](spark, empty_export).collect()) == (
        9 if name == "load_platform_tables" else 0
    )


def test_nightly_pipeline_runs_end_to_end(spark, sample, tmp_path):
    feeds_dir = tmp_path / "feeds"
    for feed in FEEDS:
        write_feed(feeds_dir, feed, sample.tables[feed.name])
    tables_dir = tmp_path / "tables"
    JOBS["load_platform_tables"](spark, sample.folder, tables_dir)
    for name in (
        "delete_with_cascade",
        "revert_temporary_limits",
        "enforce_single_current_design",
        "stream_card_lifecycle",
        "update_templates",
        "merge_template_changes",
        "merge_customer_changes",
        "merge_card_changes",
        "merge_design_changes",
        "release_stale_holds",
        "run_request_batch",
        "expire_cards",
        "close_billing_cycle",
        "derive_credit_limits",
    ):
        JOBS[name](spark, [tables_dir, feeds_dir], tables_dir)

    assert (
        JOBS["check_orphans"](spark, tables_dir).isEmpty()
        and JOBS["check_one_current_design"](spark, tables_dir).isEmpty()
    )
    assert (
        not JOBS["customer_portfolio"](spark, tables_dir)
        .where("total_credit_limit > 0")
        .isEmpty()
    )
    for report in ("active_cards", "design_catalog"):
        assert (
            JOBS[report](spark, tables_dir).dtypes
            == JOBS[report](spark, sample.folder).dtypes
        )
    published = Dataset.open(spark, tables_dir)
    for table in (*CORE_TABLES, AUDIT_LOG):
        keys = published[table].select(table.key)
        assert 0 < keys.count() == keys.distinct().count()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, hostile, as_if_huge, capsys, name
):
    JOBS[name](spark, hostile.folder).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Python", "InArrow", "InPandas")
        if node in plan
    ]
    # Only scalar subqueries may use a single partition, as they collect just one partial aggregate per partition.
    assert plan.count("SinglePartition") <= plan.count("Subquery subquery")


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    monthly_spend_summary(spark, sample.folder).explain("formatted")
    scan = next(
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "card_transactions.parquet" in node
    )
    assert (
        "In(status, [DISPUTED,POSTED,REVERSED])" in scan and "merchant_name" not in scan
    )


def test_time_range_filters_are_pushed_down_to_ledger_scan(spark, sample, capsys):
    tables = Dataset.open(spark, sample.folder)
    read_ledger_for_request_days(tables, tables[PAYMENT_REQUESTS]).explain("formatted")
    split_by_arrival_month(tables[TRANSACTIONS])[0].explain("formatted")
    plans = capsys.readouterr().out
    assert "GreaterThanOrEqual(authorized_at,2024-01-15" in plans
    assert (
        "GreaterThanOrEqual(created_at," in plans
        and "LessThanOrEqual(created_at," in plans
    )


def test_screening_shuffles_ledger_once_and_transitions_avoid_python_udfs(
    spark, hostile, as_if_huge, capsys
):
    tables = Dataset.open(spark, hostile.folder)
    screen_ledger_rows(
        tables[TRANSACTIONS], tables[CARDS], tables[ACCOUNTS], tables[LIMITS]
    ).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in node and "merchant_name" in node for node in nodes) == 1
    with temporary_settings(spark, {MIN_BLOCK_ROWS_SETTING: "50000"}):
        evaluate_transitions(tables[SERVICE_REQUESTS], tables[CARDS]).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Arrow" not in plan and "Python" not in plan


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in readme or not summary(job)
    ] == []


def test_cli_passes_typed_options(spark, hostile, tmp_path):
    dir_args = [
        "--output-dir",
        str(tmp_path / "out"),
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(
        [
            "close_billing_cycle",
            hostile.folder,
            "--closing-date",
            "2024-01-20",
            "--days-to-pay",
            "5",
            *dir_args,
        ]
    )
    assert {
        row.due_date for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {date(2024, 1, 25)}
    assert "billing_statements" in Dataset.open(spark, tmp_path / "out")
    assert all(name in build_parser().format_help() for name in JOBS)


def test_jobs_preserve_session_config(spark, empty_export):
    Dataset.open(spark, empty_export)
    with temporary_settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9"}
    ):
        original_conf = spark.conf.getAll
        stream_daily_limit_usage(spark, empty_export)
        assert spark.conf.getAll == original_conf


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table card_transactions"):
        monthly_spend_summary(spark, tmp_path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

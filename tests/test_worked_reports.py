"""Report and risk signal edge cases with hand-computed expected results. All customer and card data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardmill.model import tables as t
from cardmill.plans.settlement import post_repayments
from cardmill.reports.cards import computed_columns, month_end_card_base
from cardmill.reports.catalogs import print_queue, product_catalog
from cardmill.reports.cohorts import issue_cohorts
from cardmill.reports.customers import (
    credit_exposure_rollup,
    overdue_accounts,
    product_eligibility,
)
from cardmill.reports.payments import decline_report
from cardmill.reports.spending import (
    daily_spend,
    installment_schedule,
    spending_dashboard,
)
from cardmill.risk.controls import limit_breaches, spend_against_card_controls
from cardmill.risk.patterns import common_point_of_compromise
from tests.support.rows import row, write_export
from tests.test_boundaries import SECONDS_PER_DAY, at, entry, move
from tests.test_worked_examples import CREDIT, PREPAID, card, columns

HOUR, MIDNIGHT, TICK = 3600, 43200, 0.000001


def test_compromise_lookback_window_is_24_to_840_hours_before_fraud_block(
    spark, tmp_path
):
    offsets = {
        "a": 24 * HOUR,
        "b": 840 * HOUR,
        "c": 100 * HOUR,
        "late": 24 * HOUR - TICK,
        "early": 840 * HOUR + TICK,
    }
    ledger = [
        entry(card_id, -offset, card_id=card_id) for card_id, offset in offsets.items()
    ]
    ledger += [
        entry("again", -99 * HOUR, card_id="c"),
        *[entry(n, card_id=n, merchant_id="safe") for n in "vwxyz"],
    ]
    history = [
        move(history_id, 0, "BLOCKED_FRAUD", card_id)
        for history_id, card_id in enumerate(offsets)
    ]
    input_dir = write_export(
        tmp_path, card_transactions=ledger, card_status_history=history
    )
    assert columns(common_point_of_compromise(spark, input_dir), "*") == [
        ("shop", 3, 5, at(-840 * HOUR), at(-24 * HOUR), pytest.approx(2)),
    ]


def test_one_cent_over_limit_is_a_breach(spark, tmp_path):
    cash = [
        (0, 1000, "CASH_WITHDRAWAL"),
        (1, 500, "CASH_ADVANCE"),
        (2, "0.01", "CASH_ADVANCE"),
        (3, 1, "CASH_ADVANCE"),
    ]
    ledger = [
        entry(offset, offset, amount=amount, transaction_type=txn_type)
        for offset, amount, txn_type in cash
    ] + [
        entry("next day", MIDNIGHT, amount=1500, transaction_type="CASH_WITHDRAWAL"),
        entry("tap", 4, amount=300, is_contactless=True),
        entry("large tap", 5, amount=301, is_contactless=True),
    ]
    input_dir = write_export(
        tmp_path, card_transactions=ledger, card_limits=[row(t.LIMITS, "card")]
    )
    result_df = limit_breaches(spark, input_dir)
    assert columns(
        result_df, "limit_name", "observed_amount", "first_breach_at", by=["limit_name"]
    ) == [
        ("contactless_limit", 301, at(5)),
        ("daily_withdrawal_limit", Decimal("1501.01"), at(2)),
    ]


def test_card_controls_apply_from_exact_effective_timestamp(spark, tmp_path):
    february_start = 15 * SECONDS_PER_DAY + MIDNIGHT
    ledger = [
        entry("a", -TICK),
        entry("fine"),
        entry("b", is_international=True),
        entry("last", february_start - TICK),
        entry("c", february_start),
        entry("declined", february_start, status="DECLINED"),
    ]
    cards = [card(expiry_year=2024, expiry_month=2)]
    history = [move(1, 0, "ACTIVE")]
    input_dir = write_export(
        tmp_path, cards=cards, card_transactions=ledger, card_status_history=history
    )
    result_df = spend_against_card_controls(spark, input_dir)
    assert columns(
        result_df, "transaction_id", "not_active", "international_off", "past_expiry"
    ) == [
        ("a", True, False, False),
        ("b", False, True, False),
        ("c", False, False, True),
    ]


def test_daily_spend_splits_at_midnight_and_sums_signed_amounts(spark, tmp_path):
    ledger = [
        entry("a"),
        entry("b", MIDNIGHT - TICK, amount=-3, status="AUTHORIZED"),
        entry("c", MIDNIGHT),
        entry("d", status="DISPUTED"),
    ]
    result_df = daily_spend(spark, write_export(tmp_path, card_transactions=ledger))
    assert columns(
        result_df, "spend_date", "transaction_count", "daily_amount", by=["spend_date"]
    ) == [
        (date(2024, 1, 16), 2, 7),
        (date(2024, 1, 17), 1, 10),
    ]


def test_first_installment_includes_rounding_remainder(spark, tmp_path):
    ledger = [entry(count, amount="9.02", installments=count) for count in (1, 3, 25)]
    result_df = installment_schedule(
        spark, write_export(tmp_path, card_transactions=ledger)
    )
    assert columns(
        result_df,
        "due_month",
        "installment_amount",
        "remaining_amount",
        by=["installment_number"],
    ) == [
        (date(2024, 2, 1), Decimal("3.02"), 6),
        (date(2024, 3, 1), 3, 3),
        (date(2024, 4, 1), 3, 0),
    ]


def test_category_rank_breaks_ties_by_code_and_missing_month_counts_as_zero(
    spark, tmp_path
):
    grocery = {"merchant_category_code": "5411"}
    ledger = [
        entry("a", **grocery),
        entry("b"),
        entry("december", -30 * SECONDS_PER_DAY, amount=4),
        entry("c", -60 * SECONDS_PER_DAY, **grocery),
    ]
    result_df = spending_dashboard(
        spark, write_export(tmp_path, cards=[card()], card_transactions=ledger)
    )
    january_df = result_df.filter("spend_month = date'2024-01-01'")
    assert columns(
        january_df,
        "merchant_category_code",
        "month_share",
        "previous_amount",
        by=["category_rank"],
    ) == [
        ("5411", 0.5, 0),
        ("NONE", 0.5, 4),
    ]


def test_decline_rate_is_relative_to_all_attempts_per_channel(spark, tmp_path):
    online = {"is_online": True, "is_contactless": True}
    ledger = [
        entry("a", status="DECLINED", **online),
        entry("b", status="DECLINED", **online),
        entry("c", **online),
        entry("d", **online),
        entry("refund", transaction_type="REFUND", **online),
        entry("tap", is_contactless=True),
    ]
    assert columns(
        decline_report(spark, write_export(tmp_path, card_transactions=ledger)), "*"
    ) == [
        (date(2024, 1, 1), "UNKNOWN", "ONLINE", "UNSTATED", 2, 1, 4, 0.5),
    ]


def test_computed_columns_are_null_where_they_cannot_be_derived(spark, tmp_path):
    cards = [
        card("a", masked_pan="4000 **** **** 0002", expiry_year=9999, expiry_month=12),
        card("b", masked_pan="07", expiry_year=1752, customer_id="nobody"),
    ]
    customers = [row(t.CUSTOMERS, "ana", first_name="Ana ", last_name="sá")]
    assert columns(
        computed_columns(
            spark, write_export(tmp_path, cards=cards, customers=customers)
        ),
        "*",
    ) == [
        ("a", "ana", "0002", datetime(9999, 12, 1), "Ana  sá"),
        ("b", "nobody", "07", None, None),
    ]


def test_month_end_status_is_forward_filled_and_same_month_reentry_is_not_counted(
    spark, tmp_path
):
    year_start = -15 * SECONDS_PER_DAY - MIDNIGHT
    transitions = [
        (-90 * SECONDS_PER_DAY, "ACTIVE"),
        (-30 * SECONDS_PER_DAY, "BLOCKED_TEMPORARY"),
        (year_start - TICK, "ACTIVE"),
        (year_start, "LOST"),
    ]
    history = [
        move(history_id, *transition)
        for history_id, transition in enumerate(transitions)
    ]
    result_df = month_end_card_base(
        spark, write_export(tmp_path, card_status_history=history)
    )
    assert columns(result_df, "report_month", "status", "entered_count") == [
        (date(2023, 10, 1), "ACTIVE", 1),
        (date(2023, 11, 1), "ACTIVE", 0),
        (date(2023, 12, 1), "ACTIVE", 0),
        (date(2024, 1, 1), "LOST", 1),
    ]


def test_exposure_subtotals_count_distinct_customers(spark, tmp_path):
    owners = {"a": "499", "b": "500", "c": "500"}
    input_dir = write_export(
        tmp_path,
        card_types=[CREDIT],
        customers=[
            row(t.CUSTOMERS, str(score), credit_score=score) for score in (499, 500)
        ],
        cards=[
            card(card_id, customer_id=customer_id)
            for card_id, customer_id in owners.items()
        ],
        card_accounts=[
            row(t.ACCOUNTS, card_id, credit_limit=100 * (card_id != "a"), balance=50)
            for card_id in owners
        ],
    )
    report_cols = [
        "rollup_level",
        "score_band",
        "account_count",
        "customer_count",
        "utilization",
    ]
    assert columns(
        credit_exposure_rollup(spark, input_dir), *report_cols, by=report_cols
    ) == [
        (0, "LOW", 1, 1, None),
        (0, "MID", 2, 1, 0.5),
        (1, "ALL", 3, 2, 0.75),
        (2, "ALL", 3, 2, 0.75),
    ]


def test_only_payments_on_or_after_statement_date_reduce_overdue_amount(
    spark, tmp_path
):
    today = date(2024, 1, 15)
    statement_ts = datetime(2023, 12, 1)
    cases = {
        "a": (0, None),
        "b": (30, statement_ts),
        "c": (31, statement_ts - timedelta(seconds=TICK)),
    }
    billing_fields = {
        "minimum_payment": 50,
        "last_statement_date": statement_ts.date(),
        "last_payment_amount": 20,
    }
    accounts = [
        row(
            t.ACCOUNTS,
            key,
            due_date=today - timedelta(days_overdue),
            last_payment_date=paid_at,
            **billing_fields
        )
        for key, (days_overdue, paid_at) in cases.items()
    ]
    input_dir = write_export(
        tmp_path,
        card_types=[CREDIT],
        cards=[card(key) for key in cases],
        card_accounts=accounts,
    )
    assert columns(
        overdue_accounts(spark, input_dir), "overdue_amount", "age_band"
    ) == [(30, "1-30"), (50, "31-60")]


def test_print_queue_reports_first_failed_check_per_design(spark, tmp_path):
    valid_asset = row(
        t.ASSETS, "layer", is_print_ready=True, dpi=300, color_profile="CMYK"
    )
    templates = [
        row(t.TEMPLATES, "b", compatible_networks="VISA", assets=[valid_asset]),
        row(t.TEMPLATES, "c", assets=[]),
        row(
            t.TEMPLATES,
            "d",
            assets=[
                valid_asset,
                valid_asset | {"dpi": 299},
                valid_asset | {"color_profile": None},
            ],
        ),
        row(t.TEMPLATES, "e", assets=[valid_asset], is_active=False),
    ]
    designs = [
        row(t.DESIGNS, key, card_id="card", template_id=key, approval_status="APPROVED")
        for key in "abcde"
    ]
    tables = {
        "cards": [card()],
        "card_types": [CREDIT],
        "design_templates": templates,
        "card_designs": designs,
    }
    assert columns(
        print_queue(spark, write_export(tmp_path, **tables)), "unfit_layers", "verdict"
    ) == [
        (0, "NO_TEMPLATE"),
        (0, "INCOMPATIBLE"),
        (0, "NO_ASSETS"),
        (2, "ASSETS_UNFIT"),
        (0, "READY"),
    ]


def test_benefits_preserve_order_and_duplicates(spark, tmp_path):
    payloads = ['["b", "\\u00e9", "b"]', "[]", '{"a": 1}']
    types = [
        row(t.CARD_TYPES, type_id, benefits=payload)
        for type_id, payload in enumerate(payloads, 1)
    ]
    input_dir = write_export(
        tmp_path, card_types=types, cards=[card("a"), card("b", status="LOST")]
    )
    assert columns(
        product_catalog(spark, input_dir), "benefits", "card_count", "active_card_count"
    ) == [
        (["b", "é", "b"], 2, 1),
        ([], 0, 0),
        (None, 0, 0),
    ]


def test_eligibility_minimums_are_inclusive_and_closed_cards_are_ignored(
    spark, tmp_path
):
    minimums = [(600, 3000), (601, None), (None, "3000.01"), (None, None)]
    types = [
        row(t.CARD_TYPES, type_id, minimum_credit_score=score, minimum_income=income)
        for type_id, (score, income) in enumerate(minimums, 1)
    ]
    customers = [
        row(
            t.CUSTOMERS,
            "ana",
            kyc_status="APPROVED",
            credit_score=600,
            income_range="3K_5K",
        ),
        row(t.CUSTOMERS, "unscored", kyc_status="APPROVED"),
    ]
    cards = [
        card("closed", status="CANCELLED"),
        card("lost", card_type_id=4, status="LOST"),
    ]
    result_df = product_eligibility(
        spark,
        write_export(tmp_path, card_types=types, customers=customers, cards=cards),
    )
    assert columns(result_df, "customer_id", "card_type_id") == [
        ("ana", 1),
        ("unscored", 4),
    ]


def test_cohort_spend_uses_latest_corrected_exchange_rate(spark, tmp_path):
    issue_fields = {"issued_at": datetime(2023, 12, 1)}
    usd_fields = {"billing_currency": "USD"}
    cards = [
        card(activated_at=datetime(2024, 1, 1), **issue_fields),
        card("idle", **issue_fields),
    ]
    quotes = [(15, 9), (15, "5.0005"), (16, 0), (17, 7)]
    rates = [
        row(
            t.EXCHANGE_RATES,
            rate_id,
            rate_date=date(2024, 1, day),
            currency="USD",
            brl_per_unit=rate,
        )
        for rate_id, (day, rate) in enumerate(quotes)
    ]
    ledger = [
        entry("unquoted", -30 * SECONDS_PER_DAY, **usd_fields),
        entry("quoted", **usd_fields),
        entry("home"),
    ]
    result_df = issue_cohorts(
        spark,
        write_export(
            tmp_path, cards=cards, exchange_rates=rates, card_transactions=ledger
        ),
    )
    assert columns(result_df, *result_df.columns[3:], by=["report_month"]) == [
        (2, 0, 1, 0, 0, 1),
        (2, 1, 1, 1, Decimal("60.01"), 0),
    ]


def test_available_balance_is_capped_at_credit_limit_after_overpayment(spark, tmp_path):
    repayments = [
        row(
            t.REPAYMENTS,
            n,
            card_id=card_id,
            amount=amount,
            status="SETTLED",
            paid_at=at(-n),
        )
        for n, (card_id, amount) in enumerate(
            [("card", 30), ("card", 20), ("card", 0), ("unknown", 5)]
        )
    ]
    accounts = [
        row(t.ACCOUNTS, "card", credit_limit=100, balance=40, available_balance=60)
    ]
    tables = {
        "cards": [card()],
        "card_types": [CREDIT],
        "card_accounts": accounts,
        "account_repayments": repayments,
    }
    result_df = post_repayments(spark, write_export(tmp_path, **tables))
    assert columns(result_df, "outcome", "balance", "available_balance") == [
        ("BOOKED", -10, 100),
        ("BOOKED", 20, 80),
        ("AMOUNT_NOT_POSITIVE", None, None),
        ("ACCOUNT_NOT_FOUND", None, None),
    ]

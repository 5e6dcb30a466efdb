"""Statements, billing cycles and credit limits."""

from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    months_between,
    when,
)

from cardmill.functions.amounts import cast_to_total, sum_where
from cardmill.functions.computed import min_monthly_income, score_band
from cardmill.functions.keys import deterministic_uuid
from cardmill.functions.predicates import (
    has_status,
    has_type,
    is_in_good_standing,
    is_purchase,
)
from cardmill.functions.rules import first_match, build_insert_columns
from cardmill.functions.times import day_of, timestamp_literal, month_of
from cardmill.model import codes
from cardmill.model.declarations import MONEY
from cardmill.model.tables import TRANSACTIONS
from cardmill.operators.relational import (
    lookup_join,
    patch_col,
    explode_cases,
    update_rows,
)
from cardmill.processing.exchange import to_home_currency
from cardmill.session import materialize

FEE_TYPES = ("FEE", "INTEREST")

# Maximum exposure across a customer's credit cards, as a multiple of monthly income, by score band.
INCOME_MULTIPLES = {
    "UNKNOWN": Decimal("0.5"),
    "LOW": Decimal("1"),
    "MID": Decimal("2"),
    "HIGH": Decimal("4"),
}
# Income assumed for the lowest bracket (whose lower bound is 0) and for an unknown bracket.
MIN_INCOME = 500
LIMIT_STEP = 50


@dataclass(frozen=True)
class BillingTerms:
    """Interest and payment terms. ``monthly_rate`` accrues daily, based on a 30-day month."""

    monthly_rate: Decimal = Decimal("0.12")
    minimum_share: Decimal = Decimal("0.15")
    least_minimum: Decimal = Decimal("25.00")
    days_to_pay: int = 20


def get_credit_accounts(
    accounts: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Return credit card accounts of any status, enriched with the card's owner, status, issue time and product."""
    products = card_types.filter(col("product_class") == "CREDIT").select(
        "card_type_id", "tier", "annual_fee"
    )
    credit_cards = cards.select(
        "card_id", "customer_id", "card_type_id", "status", "issued_at"
    )
    return accounts.join(credit_cards.join(products, "card_type_id"), "card_id")


def paid_since_statement() -> Column:
    """Return the last payment amount if it was paid on or after the last statement date, otherwise 0."""
    is_since_statement = day_of("last_payment_date") >= col("last_statement_date")
    return coalesce(when(is_since_statement, col("last_payment_amount")), lit(0)).cast(
        MONEY
    )


def statement_lines(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the posted and disputed transactions of known cards as statement line items."""
    lines = transactions.filter(has_status(*codes.BILLED_STATUSES)).select(
        "card_id",
        "billing_currency",
        month_of("authorized_at").alias("statement_month"),
        "transaction_id",
        "authorized_at",
        "transaction_type",
        "merchant_name",
        "status",
        "amount",
    )
    return lookup_join(lines, cards.select("card_id"), "card_id", "left_semi")


def statement_totals(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate statement totals by card, currency and month, adding a running total and a billing address.

    Uses the customer's first billing address, falling back to their first primary address.
    """
    group_keys = [
        "card_id",
        "billing_currency",
        month_of("authorized_at").alias("statement_month"),
    ]
    totals = (
        transactions.filter(has_status(*codes.BILLED_STATUSES))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("line_count"),
            sum_where(is_purchase()).alias("purchase_amount"),
            sum_where(has_type(*codes.CASH_TYPES)).alias("cash_amount"),
            sum_where(has_type(*FEE_TYPES)).alias("fee_amount"),
            sum_where(~has_type(*codes.SPEND_TYPES, *FEE_TYPES)).alias("other_amount"),
            F.sum("amount").alias("total_amount"),
        )
    )

    def get_first_address(flag_field: str) -> Column:
        return get(F.filter("addresses", lambda address: address[flag_field]), 0)

    address = coalesce(get_first_address("is_billing"), get_first_address("is_primary"))
    billing_addresses = customers.select(
        "customer_id",
        address["address_id"].alias("billing_address_id"),
        address["zip_code"].alias("billing_zip_code"),
    )
    cardholders = lookup_join(
        cards.select("card_id", "customer_id"), billing_addresses, "customer_id"
    )
    # After aggregation each card has one row per month and currency, so window partitions stay small.
    running_window = Window.partitionBy("card_id", "billing_currency").orderBy(
        "statement_month"
    )
    return totals.join(cardholders, "card_id").select(
        *totals.columns[: len(group_keys)],
        "customer_id",
        *totals.columns[len(group_keys) :],
        cast_to_total(F.sum("total_amount").over(running_window)).alias(
            "running_total"
        ),
        "billing_address_id",
        "billing_zip_code",
    )


def _aggregate_cycle_activity(
    cycles: DataFrame, transactions: DataFrame, closing_date: date
) -> DataFrame:
    """Sum each account's charges and credits for its cycle. A transaction is billed once both posted and ingested."""
    billed_on = greatest("authorized_at", "posted_at", "created_at").cast("date")
    is_credit = has_type(*codes.RETURN_TYPES, "BALANCE_LOAD")
    daily_totals = (
        transactions.filter(
            has_status(*codes.BILLED_STATUSES) & (billed_on <= closing_date)
        )
        .groupBy("card_id", billed_on.alias("billed_on"))
        .agg(
            sum_where(~is_credit).alias("charges"),
            F.sum(when(is_credit, F.abs("amount"))).alias("credits"),
        )
    )
    cycle_activity = daily_totals.join(
        cycles.select("card_id", "cycle_start"), "card_id"
    ).filter("billed_on >= cycle_start")
    return cycle_activity.groupBy("card_id").agg(
        F.sum("charges").alias("charges"), F.sum("credits").alias("credits")
    )


def aggregate_daily_payments(accounts: DataFrame, repayments: DataFrame) -> DataFrame:
    """Sum booked repayments by account and day, falling back to the account's last payment if its day has none."""
    booked = repayments.filter(
        has_status("SETTLED") & (col("amount") > 0) & col("booked_at").isNotNull()
    )
    daily_totals = booked.groupBy("card_id", day_of("paid_at").alias("paid_on")).agg(
        F.sum("amount").alias("amount")
    )
    last_payments = accounts.select(
        "card_id", day_of("last_payment_date").alias("paid_on"), "last_payment_amount"
    ).dropna()
    joined = daily_totals.join(last_payments, ["card_id", "paid_on"], "full")
    return joined.select(
        "card_id", "paid_on", coalesce("amount", "last_payment_amount").alias("amount")
    )


def _days_late(day: Column) -> Column:
    return greatest(datediff(day, greatest("due_date", "last_statement_date")), lit(0))


def _aggregate_cycle_payments(
    cycles: DataFrame, payments: DataFrame, closing_date: date
) -> DataFrame:
    """Sum each account's cycle payments as ``paid``, and the amounts applied to its last statement times days late."""
    cycle_terms = cycles.select(
        "card_id", "cycle_start", "statement_balance", "due_date", "last_statement_date"
    )
    cycle_payments = payments.join(cycle_terms, "card_id").filter(
        col("paid_on").between(col("cycle_start"), closing_date)
    )
    # Each account has one row per day, so window partitions stay small.
    previously_paid = cast_to_total(
        F.sum("amount").over(Window.partitionBy("card_id").orderBy("paid_on"))
        - col("amount")
    )
    applied_amount = cast_to_total(
        greatest(least("amount", col("statement_balance") - previously_paid), lit(0))
    )
    return (
        cycle_payments.withColumn(
            "late", cast_to_total(applied_amount * _days_late(col("paid_on")))
        )
        .groupBy("card_id")
        .agg(F.sum("amount").alias("paid"), F.sum("late").alias("paid_times_days_late"))
    )


def close_cycles(
    credit_accounts: DataFrame,
    transactions: DataFrame,
    payments: DataFrame,
    closing_date: date,
    terms: BillingTerms,
) -> DataFrame:
    """Build a statement for each account from ``get_credit_accounts`` that has none on or after ``closing_date``.

    The cycle starts the day after the last statement, or on the issue date, and includes the payments from
    ``aggregate_daily_payments`` dated within it. The previous statement balance accrues interest from its due date
    until paid. An open card is charged the annual fee if its issue anniversary falls in the cycle. The minimum
    payment is interest and fee plus a share of the principal, capped at the amount owed.
    """
    cycles = credit_accounts.withColumn(
        "cycle_start", coalesce(date_add("last_statement_date", 1), day_of("issued_at"))
    )
    cycles = materialize(
        cycles.filter(col("cycle_start") <= closing_date).select(
            "card_id",
            "account_id",
            "currency",
            "status",
            "issued_at",
            "annual_fee",
            "cycle_start",
            "statement_balance",
            "due_date",
            "last_statement_date",
        )
    )
    cycle_end, zero = lit(closing_date), lit(0)

    def years_since_issue(day: Column) -> Column:
        return greatest(floor(months_between(day, day_of("issued_at")) / 12), zero)

    unpaid_balance = cast_to_total(
        greatest(col("statement_balance") - cast_to_total(col("paid")), zero)
    )
    overdue_balance_days = cast_to_total(
        unpaid_balance * _days_late(cycle_end)
    ) + cast_to_total(col("paid_times_days_late"))
    has_anniversary = years_since_issue(cycle_end) > years_since_issue(
        date_sub("cycle_start", 1)
    )
    amount_columns = {
        "previous_balance": col("statement_balance"),
        "paid_amount": col("paid"),
        "new_charges": col("charges"),
        "new_credits": col("credits"),
        "interest": F.round(overdue_balance_days * lit(terms.monthly_rate) / 30, 2),
        "annual_fee": when(
            has_anniversary & ~has_status(*codes.CLOSED_STATUSES), col("annual_fee")
        ),
    }
    with_payments = cycles.join(
        _aggregate_cycle_payments(cycles, payments, closing_date), "card_id", "left"
    )
    statements = with_payments.join(
        _aggregate_cycle_activity(cycles, transactions, closing_date), "card_id", "left"
    ).select(
        "card_id",
        "account_id",
        "currency",
        "cycle_start",
        cycle_end.alias("statement_date"),
        *[cast_to_total(value).alias(name) for name, value in amount_columns.items()],
    )
    finance_charges = col("interest") + col("annual_fee")
    principal = (
        col("previous_balance")
        - col("paid_amount")
        + col("new_charges")
        - col("new_credits")
    )
    uncapped_minimum = greatest(
        finance_charges + F.round(principal * lit(terms.minimum_share), 2),
        lit(terms.least_minimum),
    )
    return statements.withColumns(
        {
            "statement_balance": cast_to_total(principal + finance_charges),
            "minimum_payment": cast_to_total(
                greatest(least(uncapped_minimum, principal + finance_charges), zero)
            ),
            "due_date": date_add(cycle_end, terms.days_to_pay),
        }
    )


def _closing_time(closing_date: date) -> Column:
    return timestamp_literal(datetime.combine(closing_date, time.max))


def build_cycle_charges(statements: DataFrame, closing_date: date) -> DataFrame:
    """Build posted ledger rows for the interest and annual fees in ``statements``."""
    charges = explode_cases(
        (
            col(column) > 0,
            {"transaction_type": lit(transaction_type), "amount": col(column)},
        )
        for transaction_type, column in (
            ("INTEREST", "interest"),
            ("FEE", "annual_fee"),
        )
    )
    closed_at = _closing_time(closing_date)
    insert_columns = build_insert_columns(
        TRANSACTIONS,
        closed_at,
        "card_id",
        "account_id",
        "transaction_type",
        "amount",
        transaction_id=deterministic_uuid(
            lit(f"cycle/{closing_date}"), col("transaction_type"), col("account_id")
        ),
        billing_currency=col("currency"),
        status=lit("POSTED"),
        posted_at=closed_at,
    )
    return statements.select("card_id", "account_id", "currency", charges).select(
        *insert_columns
    )


def bill_accounts(
    accounts: DataFrame, statements: DataFrame, closing_date: date
) -> DataFrame:
    """Return all accounts, applying the new statement values, interest and fees to those in ``statements``."""
    finance_charges = patch_col("interest") + patch_col("annual_fee")
    return update_rows(
        accounts,
        statements,
        "card_id",
        {
            "balance": cast_to_total(col("balance") + finance_charges),
            "available_balance": cast_to_total(
                col("available_balance") - finance_charges
            ),
            "statement_balance": patch_col("statement_balance"),
            "minimum_payment": patch_col("minimum_payment"),
            "due_date": patch_col("due_date"),
            "last_statement_date": patch_col("statement_date"),
            "updated_at": _closing_time(closing_date),
        },
    )


def propose_credit_limits(
    credit_accounts: DataFrame, customers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Propose a credit limit for each account from ``get_credit_accounts``, with a reason code in ``basis``.

    A customer's allowance is the lower bound of their income bracket times their score band's multiple. Current
    exposure, converted using ``rates`` (currency, rate), is subtracted, and the remainder is allocated across usable
    cards, weighted by tier. A limit is never lowered below the account's used amount, and an unusable card's limit
    is never raised. Incomes are in the home currency, so foreign currency accounts keep their limit.
    """
    zero = lit(0)
    is_home_currency = col("currency") == codes.HOME_CURRENCY
    tier_weight = greatest(array_position(lit(list(codes.TIERS)), col("tier")), lit(1))
    accounts = lookup_join(
        credit_accounts, rates.select("currency", "rate"), "currency"
    ).withColumns(
        {
            "used_amount": cast_to_total(
                greatest(col("balance") + col("pending_amount"), zero)
            ),
            "weight": when(
                is_home_currency & ~has_status(*codes.UNUSABLE_STATUSES), tier_weight
            ),
        }
    )
    accounts = materialize(
        accounts.select(
            "card_id",
            "account_id",
            "customer_id",
            "currency",
            "rate",
            "credit_limit",
            "used_amount",
            "weight",
        )
    )
    exposure = cast_to_total(
        F.sum(to_home_currency(col("used_amount"), col("currency")))
    )
    exposures = accounts.groupBy("customer_id").agg(
        exposure.alias("customer_exposure"), F.sum("weight").alias("all_weights")
    )
    income = greatest(min_monthly_income(), lit(MIN_INCOME))
    income_multiple = first_match(
        (score_band() == band, lit(value)) for band, value in INCOME_MULTIPLES.items()
    )
    credit_profiles = exposures.join(customers, "customer_id", "left").select(
        *exposures.columns,
        score_band().alias("score_band"),
        is_in_good_standing().eqNullSafe(True).alias("is_eligible"),
        cast_to_total(when(is_in_good_standing(), income * income_multiple)).alias(
            "customer_allowance"
        ),
    )
    headroom = greatest(col("customer_allowance") - col("customer_exposure"), zero)
    allocation = (
        floor(headroom * col("weight") / (col("all_weights") * LIMIT_STEP)) * LIMIT_STEP
    )
    new_limit = (
        when(~is_home_currency, col("credit_limit"))
        .when(col("weight").isNull(), least("used_amount", "credit_limit"))
        .otherwise(col("used_amount") + cast_to_total(allocation))
    )
    basis = first_match(
        [
            (~is_home_currency, "OTHER_CURRENCY"),
            (col("weight").isNull(), "CARD_CLOSED"),
            (~col("is_eligible"), "CUSTOMER_NOT_ELIGIBLE"),
            (headroom == 0, "ALLOWANCE_USED_UP"),
        ]
    )
    return lookup_join(accounts, credit_profiles, "customer_id").select(
        "card_id",
        "account_id",
        "customer_id",
        "currency",
        "score_band",
        "customer_allowance",
        "customer_exposure",
        "used_amount",
        cast_to_total(col("credit_limit")).alias("previous_limit"),
        cast_to_total(new_limit).alias("credit_limit"),
        basis.otherwise("INCOME_AND_SCORE").alias("basis"),
    )


def apply_credit_limits(
    accounts: DataFrame, proposals: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all accounts, updating the credit limit and available balance where the proposed limit differs."""
    changed_limits = proposals.filter(col("credit_limit") != col("previous_limit"))
    return update_rows(
        accounts,
        changed_limits,
        "card_id",
        {
            "credit_limit": patch_col("credit_limit"),
            "available_balance": cast_to_total(
                patch_col("credit_limit") - patch_col("used_amount")
            ),
            "updated_at": timestamp_literal(as_of),
        },
    )

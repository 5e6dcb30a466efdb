"""Reports on customer portfolios, credit exposure and product eligibility."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    when,
    zeroifnull,
)

from cardmill.functions.amounts import cast_to_total, sum_where
from cardmill.functions.computed import full_name, min_monthly_income, score_band
from cardmill.functions.predicates import has_status, is_in_good_standing
from cardmill.functions.rules import first_match
from cardmill.model import codes
from cardmill.model.defaults import EXPORT_DATE
from cardmill.model.tables import ACCOUNTS, CARD_TYPES, CARDS, CUSTOMERS
from cardmill.operators.relational import lookup_join
from cardmill.processing.billing import get_credit_accounts, paid_since_statement
from cardmill.sources.dataset import Dataset, Folders

# Aging bands for overdue accounts, mapped to their maximum days past due (inclusive).
AGE_BANDS = {"1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGE_BAND = "91+"

_UNKNOWN_INCOME = -1


def summarize_portfolios(
    customers: DataFrame, cards: DataFrame, card_types: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return card counts and balances for every customer. Sums include cards of any status and ignore currency."""
    is_class = {name: col("product_class") == name for name in codes.PRODUCT_CLASSES}
    metrics = {
        "total_cards": count("*"),
        **{
            f"active_{name.lower()}_cards": count_if(
                has_status("ACTIVE") & is_class[name]
            )
            for name in is_class
        },
        "total_credit_limit": sum_where(is_class["CREDIT"], "credit_limit"),
        "total_credit_utilized": sum_where(is_class["CREDIT"], "balance"),
        "total_credit_available": sum_where(is_class["CREDIT"], "available_balance"),
        "total_prepaid_balance": sum_where(is_class["PREPAID"], "balance"),
    }
    portfolios = (
        cards.join(card_types, "card_type_id", "left")
        .join(accounts, "card_id", "left")
        .groupBy("customer_id")
        .agg(
            *[expr.alias(name) for name, expr in metrics.items()],
            F.max("last_used_at").alias("last_card_used_at"),
        )
    )
    return customers.join(portfolios, "customer_id", "left").select(
        "customer_id",
        full_name().alias("full_name"),
        "email",
        "kyc_status",
        col("status").alias("customer_status"),
        "credit_score",
        "income_range",
        *[zeroifnull(name).alias(name) for name in metrics],
        "last_card_used_at",
        "onboarded_at",
        "last_login_at",
    )


def customer_portfolio(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report each customer's card counts, credit exposure and KYC status for relationship and risk teams."""
    tables = Dataset.open(spark, input_dir)
    return summarize_portfolios(
        tables[CUSTOMERS], tables[CARDS], tables[CARD_TYPES], tables[ACCOUNTS]
    )


def find_eligible_products(
    customers: DataFrame, card_types: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the active products that each customer in good standing qualifies for and has no open card for.

    Products are exploded to one row per qualifying income floor so the match is an equi-join. A customer with an
    unknown credit score or income only qualifies for products that do not set that minimum.
    """
    min_income = col("minimum_income")
    min_score = col("minimum_credit_score")
    qualifying_incomes = F.filter(
        lit([_UNKNOWN_INCOME, *codes.MIN_INCOME_BY_RANGE.values()]),
        lambda income: min_income.isNull()
        | ((income != _UNKNOWN_INCOME) & (income >= min_income)),
    )
    offers = card_types.filter("is_active").withColumn(
        "income", explode(qualifying_incomes)
    )
    prospects = customers.filter(is_in_good_standing()).select(
        "customer_id",
        "credit_score",
        coalesce(min_monthly_income(), lit(_UNKNOWN_INCOME)).alias("income"),
    )
    held_products = (
        cards.filter(~has_status(*codes.CLOSED_STATUSES))
        .select("customer_id", "card_type_id")
        .distinct()
    )
    return (
        lookup_join(prospects, offers, "income", "inner")
        .filter(min_score.isNull() | (col("credit_score") >= min_score))
        .join(held_products, held_products.columns, "left_anti")
        .select(
            "customer_id", "card_type_id", "type_name", "product_class", "annual_fee"
        )
    )


def product_eligibility(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the additional card products that each customer is eligible for."""
    tables = Dataset.open(spark, input_dir)
    return find_eligible_products(tables[CUSTOMERS], tables[CARD_TYPES], tables[CARDS])


def age_overdue_accounts(credit_accounts: DataFrame, today: date) -> DataFrame:
    """Return past-due accounts from ``get_credit_accounts`` with an unmet minimum payment, and their aging bands."""
    days_overdue = datediff(lit(today), "due_date")
    overdue_amount = col("minimum_payment") - paid_since_statement()
    age_band = first_match(
        (days_overdue <= max_days, name) for name, max_days in AGE_BANDS.items()
    ).otherwise(OLDEST_AGE_BAND)
    return credit_accounts.filter(
        (col("due_date") < today) & (overdue_amount > 0)
    ).select(
        "card_id",
        "customer_id",
        "currency",
        "due_date",
        "statement_balance",
        paid_since_statement().alias("paid_amount"),
        overdue_amount.alias("overdue_amount"),
        days_overdue.alias("days_overdue"),
        age_band.alias("age_band"),
    )


def overdue_accounts(
    spark: SparkSession, input_dir: Folders, today: date = EXPORT_DATE
) -> DataFrame:
    """List the credit accounts that missed their minimum payment, aged by days past due."""
    tables = Dataset.open(spark, input_dir)
    return age_overdue_accounts(
        get_credit_accounts(tables[ACCOUNTS], tables[CARDS], tables[CARD_TYPES]), today
    )


def roll_up_exposure(credit_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate credit limits, utilization and holds by currency, tier and score band.

    ``rollup_level`` is 0 for detail rows, 1 for tier subtotals and 2 for currency totals. Amounts are never summed
    across currencies, and rolled-up dimensions are set to ALL.
    """
    sum_columns = {
        "total_limit": "credit_limit",
        "total_balance": "balance",
        "total_pending": "pending_amount",
    }
    per_customer = credit_accounts.groupBy("customer_id", "currency", "tier").agg(
        count("*").alias("accounts"),
        count_if(col("available_balance") < 0).alias("overdrawn"),
        *[F.sum(column).alias(column) for column in sum_columns.values()],
    )
    scored = per_customer.join(
        customers.select("customer_id", "credit_score"), "customer_id", "left"
    )
    keys = ["currency", "tier", "score_band"]
    rollup = (
        scored.withColumn("score_band", score_band())
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            (grouping("tier") + grouping("score_band"))
            .cast("int")
            .alias("rollup_level"),
            F.sum("accounts").alias("account_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("overdrawn").alias("overdrawn_count"),
            *[
                cast_to_total(F.sum(column)).alias(name)
                for name, column in sum_columns.items()
            ],
        )
    )
    utilization = when(
        col("total_limit") > 0, col("total_balance").cast("double") / col("total_limit")
    )
    return rollup.fillna("ALL", keys).select(
        "rollup_level",
        *keys,
        "account_count",
        "customer_count",
        "overdrawn_count",
        *sum_columns,
        utilization.alias("utilization"),
    )


def credit_exposure_rollup(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Roll up credit limits, utilization and holds by currency, product tier and score band for risk teams."""
    tables = Dataset.open(spark, input_dir)
    return roll_up_exposure(
        get_credit_accounts(tables[ACCOUNTS], tables[CARDS], tables[CARD_TYPES]),
        tables[CUSTOMERS],
    )

"""Seed data for the product catalog of a new installation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.rules import build_insert_columns
from cardmill.functions.times import timestamp_literal
from cardmill.model.tables import CARD_TYPES

# Name, product class, network, tier and annual fee of the standard products.
STARTER_PRODUCTS = (
    ("DEBIT_STANDARD", "DEBIT", "MASTERCARD", "STANDARD", "0.00"),
    ("CREDIT_STANDARD", "CREDIT", "VISA", "STANDARD", "149.90"),
    ("CREDIT_GOLD", "CREDIT", "MASTERCARD", "GOLD", "299.90"),
    ("CREDIT_PLATINUM", "CREDIT", "VISA", "PLATINUM", "599.90"),
    ("CREDIT_BLACK", "CREDIT", "MASTERCARD", "BLACK", "0.00"),
    ("PREPAID_GIFT", "PREPAID", "ELO", "STANDARD", "0.00"),
    ("PREPAID_TRAVEL", "PREPAID", "VISA", "STANDARD", "19.90"),
    ("PREPAID_CORPORATE", "PREPAID", "MASTERCARD", "STANDARD", "0.00"),
)


def build_starter_catalog(spark: SparkSession, created_at: datetime) -> DataFrame:
    """Return the standard products as ``card_types`` rows, with sequential IDs starting at 1."""
    columns = [
        "card_type_id",
        "type_name",
        "product_class",
        "network",
        "tier",
        "annual_fee",
    ]
    products = [
        (card_type_id, *product)
        for card_type_id, product in enumerate(STARTER_PRODUCTS, start=1)
    ]
    return spark.createDataFrame(products, columns).select(
        *build_insert_columns(CARD_TYPES, timestamp_literal(created_at), *columns)
    )

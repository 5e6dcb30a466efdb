"""Filter predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cardmill.model import codes


def has_status(*statuses: str) -> Column:
    """Check whether ``status`` exactly matches one of ``statuses``."""
    return col("status").isin(*statuses)


def has_type(*types: str) -> Column:
    """Check whether ``transaction_type`` exactly matches one of ``types``."""
    return col("transaction_type").isin(*types)


def has_outcome(*outcomes: str) -> Column:
    """Check whether ``outcome`` is one of ``outcomes``."""
    return col("outcome").isin(*outcomes)


def is_operation(*operations: str) -> Column:
    """Check whether a change record's ``operation`` exactly matches one of ``operations``."""
    return col("operation").isin(*operations)


def is_purchase() -> Column:
    """Match transactions of type PURCHASE."""
    return has_type("PURCHASE")


def is_merchant_purchase() -> Column:
    """Match purchases with a non-null ``merchant_id``."""
    return is_purchase() & col("merchant_id").isNotNull()


def is_active_charge() -> Column:
    """Match authorized or billed merchant purchases with a positive amount."""
    return (
        is_merchant_purchase()
        & has_status("AUTHORIZED", *codes.BILLED_STATUSES)
        & (col("amount") > 0)
    )


def is_spend() -> Column:
    """Match purchases, cash withdrawals and cash advances."""
    return has_type(*codes.SPEND_TYPES)


def is_in_good_standing() -> Column:
    """Match active customers with approved KYC."""
    return (col("kyc_status") == "APPROVED") & has_status("ACTIVE")


def is_active_design() -> Column:
    """Match card designs that are both current and approved."""
    return col("is_current") & (col("approval_status") == "APPROVED")


def is_valid_transition(previous: Column, new: Column) -> Column:
    """Check whether the card state machine allows the status transition. Never null."""
    cases = [
        when(previous == status, new.isin(*targets))
        for status, targets in codes.VALID_TRANSITIONS.items()
    ]
    return coalesce(*cases, lit(False))

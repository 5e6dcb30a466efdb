"""Code lists for the card platform. Comparisons are case- and whitespace-sensitive."""

GENDERS = ("M", "F", "X")
KYC_STATUSES = ("PENDING", "IN_REVIEW", "APPROVED", "REJECTED")
CUSTOMER_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED", "BLOCKED")
ADDRESS_TYPES = ("RESIDENTIAL", "BILLING", "COMMERCIAL", "OTHER")

# Lower bound of each monthly income bracket.
MIN_INCOME_BY_RANGE = {
    "BELOW_1K": 0,
    "1K_3K": 1000,
    "3K_5K": 3000,
    "5K_10K": 5000,
    "10K_20K": 10000,
    "ABOVE_20K": 20000,
}
# Inclusive (min, max) bounds of each credit score band.
SCORE_BANDS = {"LOW": (0, 499), "MID": (500, 749), "HIGH": (750, 1000)}

PRODUCT_CLASSES = ("CREDIT", "DEBIT", "PREPAID")
NETWORKS = ("VISA", "MASTERCARD", "ELO", "AMEX", "HIPERCARD")
TIERS = ("STANDARD", "GOLD", "PLATINUM", "BLACK", "INFINITE")

CARD_FORMATS = ("PHYSICAL", "VIRTUAL", "BOTH")
CARD_STATUSES = (
    "PENDING_ACTIVATION",
    "ACTIVE",
    "BLOCKED_TEMPORARY",
    "BLOCKED_FRAUD",
    "EXPIRED",
    "CANCELLED",
    "LOST",
    "STOLEN",
)
# Allowed card status transitions. EXPIRED and CANCELLED are terminal.
VALID_TRANSITIONS = {
    "PENDING_ACTIVATION": ("ACTIVE",),
    "ACTIVE": (
        "BLOCKED_TEMPORARY",
        "BLOCKED_FRAUD",
        "CANCELLED",
        "LOST",
        "STOLEN",
        "EXPIRED",
    ),
    "BLOCKED_TEMPORARY": ("ACTIVE", "BLOCKED_FRAUD", "CANCELLED"),
    "BLOCKED_FRAUD": ("CANCELLED",),
    "LOST": ("CANCELLED",),
    "STOLEN": ("CANCELLED",),
}
CLOSED_STATUSES = ("CANCELLED", "EXPIRED")
# Statuses in which a card is permanently unusable.
UNUSABLE_STATUSES = (*CLOSED_STATUSES, "BLOCKED_FRAUD", "LOST", "STOLEN")
# Transitions to these statuses set the card's cancellation timestamp and reason.
CANCELLING_STATUSES = ("CANCELLED", "LOST", "STOLEN")
# Placeholder for the previous status in the history record of a newly issued card.
NO_STATUS = "N/A"

INITIATORS = ("CUSTOMER", "SYSTEM", "RISK_ANALYST", "FRAUD_ENGINE", "SUPPORT")
CHANNELS = ("APP", "WEB", "IVR", "BRANCH", "API", "BATCH")
LIMIT_SETTERS = ("SYSTEM", "CUSTOMER", "RISK_ANALYST")

TRANSACTION_TYPES = (
    "PURCHASE",
    "REFUND",
    "CASH_WITHDRAWAL",
    "BALANCE_LOAD",
    "FEE",
    "REVERSAL",
    "CHARGEBACK",
    "INTEREST",
    "CASH_ADVANCE",
)
TRANSACTION_STATUSES = (
    "AUTHORIZED",
    "POSTED",
    "REVERSED",
    "DECLINED",
    "CANCELLED",
    "DISPUTED",
)
CASH_TYPES = ("CASH_WITHDRAWAL", "CASH_ADVANCE")
# Transaction types subject to limit and available funds checks.
SPEND_TYPES = ("PURCHASE", *CASH_TYPES)
# Transaction types that credit a purchase back.
RETURN_TYPES = ("REFUND", "REVERSAL", "CHARGEBACK")
# Transaction statuses that count against a card's limits.
COUNTED_STATUSES = ("AUTHORIZED", "POSTED")
# Transaction statuses that appear on a statement.
BILLED_STATUSES = ("POSTED", "DISPUTED")
# Statuses of transactions that settled, even if later reversed, and are no longer authorization holds.
SETTLED_STATUSES = ("POSTED", "REVERSED", "DISPUTED")
HOME_CURRENCY = "BRL"

REPAYMENT_METHODS = ("TRANSFER", "BANK_SLIP", "DIRECT_DEBIT", "CASH")
REPAYMENT_STATUSES = ("SETTLED", "RETURNED")

TEMPLATE_CATEGORIES = (
    "CLASSIC",
    "NATURE",
    "SPORTS",
    "ART",
    "GRADIENT",
    "PATTERN",
    "CUSTOM",
    "LIMITED_EDITION",
)
ASSET_TYPES = (
    "BACKGROUND",
    "LOGO",
    "ICON",
    "OVERLAY",
    "TEXTURE",
    "SIGNATURE_STRIP",
    "CHIP_AREA",
    "HOLOGRAM",
)
FILE_FORMATS = ("PNG", "SVG", "JPEG", "WEBP", "PDF")
COLOR_PROFILES = ("sRGB", "CMYK", "P3")
APPROVAL_STATUSES = ("PENDING", "APPROVED", "REJECTED", "CANCELLED")

OPERATIONS = ("INSERT", "UPDATE", "DELETE")

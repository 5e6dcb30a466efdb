"""Reports on issued cards and their status history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    when,
)

from cardmill.functions.computed import expires_at, full_name, last_four_digits
from cardmill.functions.predicates import has_status, is_active_design
from cardmill.functions.times import (
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
    month_of,
)
from cardmill.model.defaults import EXPORT_DATE, RUN_AT
from cardmill.model.tables import (
    ACCOUNTS,
    CARD_TYPES,
    CARDS,
    CUSTOMERS,
    DESIGNS,
    HISTORY_ORDER,
    STATUS_HISTORY,
    TEMPLATES,
)
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import (
    Timeline,
    compute_exact_medians,
    nearest_non_null,
)
from cardmill.session import materialize
from cardmill.sources.dataset import Dataset, Folders

FIRST_REPORT_MONTH = date(2019, 1, 1)


def get_product_classes(cards: DataFrame, card_types: DataFrame) -> DataFrame:
    """Return the ``product_class`` of each card that has a matching card type."""
    return cards.join(card_types, "card_type_id").select("card_id", "product_class")


def list_active_cards(
    cards: DataFrame,
    card_types: DataFrame,
    accounts: DataFrame,
    designs: DataFrame,
    templates: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return active cards that have a product and an account and whose expiry month starts after ``as_of``.

    Each card has one row per current, approved design, or a single row with null design columns if it has none.
    The card's own ``design_id`` can be stale and is not used.
    """
    usable_cards = cards.withColumn("expires_at", expires_at()).filter(
        has_status("ACTIVE") & (col("expires_at") > timestamp_literal(as_of))
    )
    details = (
        usable_cards.join(card_types, "card_type_id")
        .join(accounts, "card_id")
        .select(
            "card_id",
            "customer_id",
            "masked_pan",
            "card_holder_name",
            last_four_digits().alias("last_four_digits"),
            "expiry_month",
            "expiry_year",
            "expires_at",
            "card_format",
            "is_contactless",
            "is_online_enabled",
            "is_international",
            "status",
            "activated_at",
            "last_used_at",
            col("type_name").alias("card_type_name"),
            "product_class",
            "network",
            "tier",
            "currency",
            "credit_limit",
            "available_balance",
            "balance",
            "pending_amount",
            "due_date",
        )
    )
    # Spark cannot split a skewed key on the nullable side of an outer join. Adding a null design row for cards
    # without an active design allows an inner join, where skew join optimization does apply.
    active_designs = designs.filter(is_active_design()).select("card_id", "template_id")
    cards_without_design = usable_cards.select("card_id").join(
        active_designs.select("card_id").distinct(), "card_id", "left_anti"
    )
    template_lookup = templates.select(
        "template_id",
        col("display_name").alias("template_name"),
        col("thumbnail_url").alias("design_thumbnail_url"),
        col("primary_color").alias("design_primary_color"),
    )
    card_designs = union_all(
        [
            active_designs.join(template_lookup, "template_id", "left"),
            cards_without_design,
        ]
    )
    return lookup_join(card_designs, details, "card_id", "inner").select(
        *details.columns, *template_lookup.columns[1:]
    )


def active_cards(
    spark: SparkSession, input_dir: Folders, as_of: datetime = RUN_AT
) -> DataFrame:
    """List the usable cards with their product, balances and design, for the app and customer service."""
    tables = Dataset.open(spark, input_dir)
    return list_active_cards(
        tables[CARDS],
        tables[CARD_TYPES],
        tables.as_declared(ACCOUNTS),
        tables[DESIGNS],
        tables[TEMPLATES],
        as_of,
    )


def computed_columns(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return each card's derived columns: last four digits, expiry timestamp and the customer's full name."""
    tables = Dataset.open(spark, input_dir)
    customer_names = tables[CUSTOMERS].select(
        "customer_id", full_name().alias("full_name")
    )
    return lookup_join(tables[CARDS], customer_names, "customer_id").select(
        "card_id",
        "customer_id",
        last_four_digits().alias("last_four_digits"),
        expires_at().alias("expires_at"),
        "full_name",
    )


def count_month_end_cards(
    history: DataFrame,
    cards: DataFrame,
    card_types: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Count cards by month end, product class and status, including how many entered that status in the month.

    Statuses come only from the history, which is reduced to each card's last transition per month. Cards with the
    same status interval are aggregated before the intervals are exploded into months, so the cost does not scale
    with cards times months.
    """
    start_month = lit(first_month.replace(day=1))
    end_month = lit(last_month.replace(day=1))
    # History before the report period only determines the opening status, so collapse it into a single month.
    month = greatest(month_of("changed_at"), add_months(start_month, -1))
    month_end_statuses = (
        history.filter(month <= end_month)
        .groupBy("card_id", month.alias("since"))
        .agg(max_by("new_status", struct(*HISTORY_ORDER)).alias("status"))
    )
    card_window = Window.partitionBy("card_id").orderBy("since")
    intervals = (
        month_end_statuses.withColumn(
            "until",
            coalesce(add_months(lead("since").over(card_window), -1), end_month),
        )
        .withColumn(
            "is_entry", ~lag("status").over(card_window).eqNullSafe(col("status"))
        )
        .join(get_product_classes(cards, card_types), "card_id", "left")
        .fillna({"product_class": "UNKNOWN"})
        .groupBy("product_class", "status", "since", "until", "is_entry")
        .count()
    )
    offset = explode(sequence(lit(0), months_between("until", "since").cast("int")))
    monthly_counts = intervals.withColumn("offset", offset).withColumn(
        "report_month", add_months("since", col("offset"))
    )
    entered_count = when(
        col("is_entry") & (col("offset") == 0), col("count")
    ).otherwise(0)
    return (
        monthly_counts.filter(col("report_month") >= start_month)
        .groupBy("report_month", "product_class", "status")
        .agg(
            F.sum("count").alias("card_count"),
            F.sum(entered_count).alias("entered_count"),
        )
    )


def month_end_card_base(
    spark: SparkSession,
    input_dir: Folders,
    first_month: date = FIRST_REPORT_MONTH,
    last_month: date = EXPORT_DATE,
) -> DataFrame:
    """Count cards by product class and status as of each month end."""
    tables = Dataset.open(spark, input_dir)
    return count_month_end_cards(
        tables[STATUS_HISTORY],
        tables[CARDS],
        tables[CARD_TYPES],
        first_month,
        last_month,
    )


def report_status_changes(history: DataFrame) -> DataFrame:
    """Count transitions by month, status pair, initiator and channel, with the median hours to the next transition.

    ``missing_operator_count`` counts staff-initiated transitions with a null ``operator_id``.
    """
    dimensions = [
        "previous_status",
        "new_status",
        "initiated_by",
        coalesce("channel", lit("NONE")).alias("channel"),
    ]
    is_missing_operator = (
        col("initiated_by").isin("RISK_ANALYST", "SUPPORT")
        & col("operator_id").isNull()
    )
    timeline = Timeline.of(history, ["card_id"], HISTORY_ORDER).following(
        ended_at=nearest_non_null(col("changed_at"))
    )
    transitions = materialize(
        timeline.rows.select(
            struct(month_of("changed_at").alias("change_month"), *dimensions).alias(
                "group"
            ),
            "card_id",
            is_missing_operator.alias("is_anonymous"),
            micros_between(col("changed_at"), col("ended_at")).alias("duration"),
        )
    )
    counts = transitions.groupBy("group").agg(
        count("*").alias("move_count"),
        count_distinct("card_id").alias("card_count"),
        count_if("is_anonymous").alias("missing_operator_count"),
        count("duration").alias("ended_count"),
    )
    return counts.join(
        compute_exact_medians(transitions, "group", "duration"), "group", "left"
    ).select(
        "group.*",
        *counts.columns[1:],
        (col("median") / MICROS_PER_HOUR).alias("median_hours")
    )


def status_change_report(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report status transitions by month, initiator and channel for compliance, with the median time in each status."""
    return report_status_changes(Dataset.open(spark, input_dir)[STATUS_HISTORY])

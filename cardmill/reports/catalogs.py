"""Product catalog, design template catalog and print queue reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from cardmill.functions.computed import count_elements
from cardmill.functions.json_text import list_contains, parse_json_array
from cardmill.functions.predicates import has_status, is_active_design
from cardmill.functions.rules import first_match
from cardmill.model import codes
from cardmill.model.tables import CARD_TYPES, CARDS, DESIGNS, TEMPLATES
from cardmill.operators.relational import lookup_join
from cardmill.sources.dataset import Dataset, Folders

PRINT_DPI = 300


def describe_products(card_types: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each product with its card counts and parsed ``benefits`` (null if not a valid JSON array)."""
    counts = cards.groupBy("card_type_id").agg(
        count("*").alias("card_count"),
        count_if(has_status("ACTIVE")).alias("active_card_count"),
    )
    return card_types.join(counts, "card_type_id", "left").select(
        "card_type_id",
        "type_name",
        "product_class",
        "network",
        "tier",
        "annual_fee",
        "minimum_income",
        "minimum_credit_score",
        "is_active",
        parse_json_array(col("benefits")).alias("benefits"),
        *[zeroifnull(name).alias(name) for name in ("card_count", "active_card_count")],
    )


def product_catalog(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return the product catalog with parsed benefits and the number of cards issued per product."""
    tables = Dataset.open(spark, input_dir)
    return describe_products(tables[CARD_TYPES], tables[CARDS])


def describe_templates(templates: DataFrame, designs: DataFrame) -> DataFrame:
    """Return each active template with the print readiness of its assets and the number of cards using it.

    ``asset_count`` and ``ready_asset_count`` are the true counts. ``total_assets`` and ``print_ready_assets`` are
    kept for backward compatibility with consumers of the platform's catalog: they are the same counts multiplied
    by the template's number of design rows, if it has any.
    """
    usage = designs.groupBy("template_id").agg(
        count("*").alias("design_rows"),
        count_distinct(when(is_active_design(), col("card_id"))).alias("users"),
    )
    asset_count = count_elements(
        "assets", lambda asset: asset["asset_id"].isNotNull()
    ).cast("bigint")
    ready_count = count_elements("assets", lambda asset: asset["is_print_ready"]).cast(
        "bigint"
    )
    not_ready_count = count_elements("assets", lambda asset: ~asset["is_print_ready"])
    fanout_factor = coalesce("design_rows", lit(1))
    return (
        templates.filter("is_active")
        .join(usage, "template_id", "left")
        .select(
            "template_id",
            "template_name",
            "display_name",
            "version",
            "description",
            "category",
            "tags",
            "primary_color",
            "secondary_color",
            "base_image_url",
            "thumbnail_url",
            "is_dark_theme",
            "is_default",
            "compatible_product_classes",
            "compatible_networks",
            "download_count",
            (asset_count * fanout_factor).alias("total_assets"),
            (ready_count * fanout_factor).alias("print_ready_assets"),
            when(not_ready_count > 0, False)
            .when(ready_count > 0, True)
            .alias("is_fully_print_ready"),
            zeroifnull("users").alias("cards_currently_using"),
            "created_at",
            "updated_at",
            asset_count.alias("asset_count"),
            ready_count.alias("ready_asset_count"),
        )
    )


def design_catalog(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return the catalog of active design templates with asset readiness and usage."""
    tables = Dataset.open(spark, input_dir)
    return describe_templates(tables.as_declared(TEMPLATES), tables[DESIGNS])


def _is_printable(asset: Column) -> Column:
    return (
        asset["is_print_ready"]
        & (asset["dpi"] >= PRINT_DPI)
        & (asset["color_profile"] == "CMYK")
    )


def build_print_queue(
    designs: DataFrame, cards: DataFrame, card_types: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return active designs on non-closed physical cards, with ``verdict`` set to READY or the first failed check."""
    physical_cards = cards.filter(
        col("card_format").isin("PHYSICAL", "BOTH")
        & ~has_status(*codes.CLOSED_STATUSES)
    )
    products = physical_cards.join(card_types, "card_type_id", "left").select(
        "card_id", "card_holder_name", "product_class", "network"
    )
    template_lookup = templates.select(
        "template_id",
        parse_json_array(col("compatible_product_classes")).alias("classes"),
        parse_json_array(col("compatible_networks")).alias("networks"),
        count_elements("assets").alias("layers"),
        (count_elements("assets") - count_elements("assets", _is_printable)).alias(
            "unfit"
        ),
    )
    is_compatible = list_contains(col("classes"), col("product_class")) & list_contains(
        col("networks"), col("network")
    )
    failure_reason = first_match(
        [
            (col("layers").isNull(), "NO_TEMPLATE"),
            (~is_compatible, "INCOMPATIBLE"),
            (col("layers") == 0, "NO_ASSETS"),
            (col("unfit") > 0, "ASSETS_UNFIT"),
        ]
    )
    queued_designs = lookup_join(
        designs.filter(is_active_design()), products, "card_id", "inner"
    )
    return queued_designs.join(template_lookup, "template_id", "left").select(
        "design_id",
        "card_id",
        "template_id",
        coalesce("custom_name_text", "card_holder_name").alias("printed_name"),
        zeroifnull("layers").alias("layer_count"),
        zeroifnull("unfit").alias("unfit_layers"),
        failure_reason.otherwise("READY").alias("verdict"),
    )


def print_queue(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List approved designs on physical cards, each marked as ready to print or with the reason it is blocked."""
    tables = Dataset.open(spark, input_dir)
    return build_print_queue(
        tables[DESIGNS], tables[CARDS], tables[CARD_TYPES], tables[TEMPLATES]
    )

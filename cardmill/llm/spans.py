"""Utilities for merging, formatting and masking half-open ``[start, end)`` spans of a document."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cardmill.llm.batches import make_text_udf


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent (doc_id, start, end) rows into one sorted ``output_col`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
        )
        .withColumn("island", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            struct(
                F.min("start").cast("int").alias("start"),
                F.max("end").cast("int").alias("end"),
            ).alias("span")
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias(output_col))
    )


def empty_if_null(spans: str) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans, array())


def covered(spans: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def find_gaps(spans: list[dict], length: int) -> Iterator[tuple[int, int]]:
    """Return the ranges of ``[0, length)`` not covered by the sorted, disjoint spans. Some may be empty."""
    return zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), length],
    )


def drop_contained_spans(
    spans: list[tuple[int, int]], known_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return ``spans`` in sorted order, dropping any contained in another span or in one of ``known_spans``."""
    new_spans, max_end = [], 0
    tagged_spans = [
        (start, -end, is_new)
        for is_new, group in enumerate([known_spans, spans])
        for start, end in group
    ]
    for start, negated_end, is_new in sorted(tagged_spans):
        if is_new and -negated_end > max_end:
            new_spans.append((start, -negated_end))
        max_end = max(max_end, -negated_end)
    return new_spans


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as ``kind:start:end,kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _mask_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans use the first span's kind; null text stays null."""
    return when(text.isNotNull(), make_text_udf(_mask_text, "string")(text, spans))

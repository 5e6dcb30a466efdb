"""Deduplicate runs of lines, keeping the first occurrence, using only DataFrame operations.

In the suffix array over line ids, suffixes that start with the same run form an interval. The minimum longest common
prefix (LCP) within that interval is the length of the run they all share. The run is kept in the earliest suffix and
removed from the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cardmill.llm.documents import (
    join_findings,
    has_word,
    deduplicate_by_doc_id,
    unique_column_name,
)
from cardmill.llm.line_suffix_array import build_line_suffix_array, running
from cardmill.llm.spans import covered, merge_spans, empty_if_null
from cardmill.operators.relational import lookup_join
from cardmill.operators.timeline import Measure
from cardmill.session import materialize_as_parquet


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Return (doc_id, start, end, source) for runs of lines that duplicate an earlier occurrence at ``source``.

    Runs may overlap, and line numbers exclude blank lines. Any run longer than ``min_lines`` consists of runs of
    exactly that length, so intervals up to that depth cover every duplicate. ``doc_id`` must be unique.
    """
    suffixes, entries, block_rows = build_line_suffix_array(docs, min_lines)
    depth = col("depth")
    n_chars = aggregate(F.slice("chars", 1, depth), lit(0), lambda acc, x: acc + x)
    prefixes = entries.withColumn(
        "depth", explode(sequence(lit(1), least("length", lit(min_lines))))
    )
    meets_min_chars = lit(False) if min_chars is None else n_chars >= min_chars
    prefixes = prefixes.filter((depth == min_lines) | meets_min_chars).drop("chars")

    is_interval_start = col("lcp") < depth
    latest_interval_start = Measure(
        when(is_interval_start, col("rank")), F.max, greatest
    )
    members = running(
        prefixes,
        ["depth"],
        floor(col("rank") / block_rows),
        ["rank"],
        latest_interval_start,
    )
    members = materialize_as_parquet(members.withColumnRenamed("running", "interval"))
    intervals = members.groupBy("depth", "interval").agg(
        F.min("first").alias("source"),
        F.min(when(is_interval_start, col("length")).otherwise(col("lcp"))).alias(
            "run_lines"
        ),
        F.sum("copies").alias("n_suffixes"),
    )
    runs = lookup_join(
        members, intervals.filter("n_suffixes > 1"), ["depth", "interval"], "inner"
    )
    occurrences = lookup_join(
        suffixes, runs.select("rank", "source", "run_lines").distinct(), "rank", "inner"
    )
    duplicates = occurrences.filter(struct("doc_id", "line") > col("source"))
    line = col("line")
    return duplicates.select(
        "doc_id", line.alias("start"), (line + col("run_lines")).alias("end"), "source"
    )


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column, line_indices: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda run: line_indices[run["end"] - 1] + 1), 0
        )
        ends = array_append(
            transform(runs, lambda run: line_indices[run["start"]]), size(lines)
        )
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "\n")

    def remove_runs(lines: Column) -> Column:
        non_blank_indices = array_compact(
            transform(lines, lambda line, i: when(has_word(line), i))
        )
        return _let(
            non_blank_indices, lambda indices: join_remaining_lines(lines, indices)
        )

    return when(runs.isNull(), text).otherwise(_let(split(text, "\n"), remove_runs))


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Remove every run of lines, of any length by default, that also starts at an earlier position.

    Positions are ordered by document id, then line number. Returns ``doc_id``, the line count ``n_removed``, the
    ``removed`` ranges and the remaining ``text``. Runs are detected on the original input and never span documents.
    Blank lines are neither compared nor counted, and are removed only when they lie between removed lines.

    Increase ``min_lines`` to preserve short runs, such as "}" in source code. Shorter runs are then removed only if
    ``min_chars`` is set and they contain at least that many characters.

    Null and empty texts are returned unchanged, as are rows with a null id, which are excluded from comparison. Rows
    that share an id are deduplicated with ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    annotated = join_findings(
        docs, merge_spans(find_repeated_runs(docs, min_lines, min_chars), "removed")
    )
    cleaned = annotated.withColumns(
        {
            "text": _remove_line_runs(col("text"), col("removed")),
            "removed": empty_if_null("removed"),
        }
    )
    return cleaned.select(
        "doc_id", covered("removed").alias("n_removed"), "removed", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Deduplicate lines in ``text`` as ``remove_repeated_lines`` does, leaving other columns unchanged.

    Documents left without any words are dropped. Documents that had no words to begin with are kept.
    """
    docs, removed_col = deduplicate_by_doc_id(docs), unique_column_name(docs, "removed")
    runs = merge_spans(
        find_repeated_runs(docs, min_lines, min_chars), removed_col
    ).withColumnRenamed("doc_id", "cut_id")
    annotated = docs.join(runs, docs["doc_id"] == runs["cut_id"], "left").drop(
        runs["cut_id"]
    )
    has_remaining_lines = covered(removed_col) < size(
        F.filter(split("text", "\n"), has_word)
    )
    retained_docs = annotated.filter(col(removed_col).isNull() | has_remaining_lines)
    return retained_docs.withColumn(
        "text", _remove_line_runs(col("text"), col(removed_col))
    ).drop(removed_col)

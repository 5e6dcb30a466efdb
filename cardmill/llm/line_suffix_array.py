"""Build a suffix array over the lines of a corpus by prefix doubling, using only DataFrame operations.

Each line that occurs more than once gets an id. A unique line cannot be part of a repeat, so it terminates a suffix
like the end of a document. Blank lines are skipped. A suffix's rank is the number of suffixes known to sort before it.
Each doubling step extends the ranked prefix from k to 2k lines by pairing a suffix's rank with the rank k lines ahead
(Manber and Myers, 1993). Every pass adds Spark planning time and memory overhead regardless of row count, so each pass
performs four doublings at once by comparing sixteen ranks (Dementiev et al., 2008). Ranks change only within their
group, so fully ranked segments are excluded from later passes (Larsson and Sadakane, 2007).

To handle skew, groups are counted before the shuffle and running totals are computed in two stages, within and across
blocks of bounded size. No single task receives all the copies, even if a line appears in every document or a third of
the corpus is duplicated.
"""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cardmill.llm.documents import has_word
from cardmill.operators.relational import lookup_join, union_all
from cardmill.operators.timeline import Measure, total
from cardmill.session import materialize_as_parquet

# Number of ranks compared per suffix in each pass. The ranked prefix length grows by this factor.
RANKS_PER_PASS = 16

# Target rows per range partition when sorting tied suffixes. Duplicates are aggregated, so there may be fewer.
RANGE_ROWS = 100_000


class LineSuffixArray(NamedTuple):
    """A suffix array over the repeated lines of a corpus.

    ``suffixes`` has (doc_id, line, rank) for each repeated line, where ``line`` is a 0-based index of non-blank lines.

    ``entries`` has one row per distinct suffix: its ``rank``, occurrence count (``copies``), ``length`` in lines,
    ``first`` occurrence as (doc_id, line), leading line lengths (``chars``), and longest common prefix with the
    previous entry, in lines (``lcp``). ``block_rows`` is the block size to use when calling ``running`` over ranks.
    """

    suffixes: DataFrame
    entries: DataFrame
    block_rows: int


def running(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    measure: Measure,
) -> DataFrame:
    """Add a ``running`` column with the cumulative ``measure`` per key, ordered by ``block`` and then ``order_by``."""
    df = df.withColumn("block", block)
    block_keys = [*keys, "block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = df.groupBy(*block_keys).agg(
        measure.aggregate(measure.value).alias("summary")
    )
    carry_in = summaries.select(
        *block_keys,
        measure.aggregate(col("summary")).over(preceding_blocks).alias("carried"),
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = measure.merge(
        measure.aggregate(measure.value).over(block_window), col("carried")
    )
    return (
        df.join(carry_in, block_keys)
        .withColumn("running", cumulative)
        .drop("block", "carried")
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(F.filter(split("text", "\n"), has_word)).alias(
        "line", "content"
    )
    lines = docs.filter(col("doc_id").isNotNull()).select("doc_id", numbered_lines)
    hashes = [
        xxhash64("content").alias("hash"),
        xxhash64(lit(1), "content").alias("second_hash"),
    ]
    return lines.select("doc_id", "line", *hashes, F.length("content").alias("chars"))


def _rank_by_first_line(
    lines: DataFrame, block_rows: int, n_leading_lines: int
) -> DataFrame:
    """Rank each suffix by the id of its first line, with that line's occurrence count as ``copies``."""
    hash_cols = ["hash", "second_hash"]
    repeated_lines = (
        lines.groupBy(*hash_cols).agg(count("*").alias("copies")).filter("copies > 1")
    )
    running_counts = running(
        repeated_lines,
        [],
        pmod("hash", lit(block_rows)),
        hash_cols,
        total(col("copies")),
    )
    line_ids = running_counts.select(
        *hash_cols, "copies", (col("running") - col("copies")).alias("line_id")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("line")
    return (
        lookup_join(lines, line_ids, hash_cols, "inner")
        .withColumn("segment", col("line") - row_number().over(doc_window))
        .select(
            "doc_id",
            "line",
            (F.max("line").over(Window.partitionBy("doc_id", "segment")) + 1).alias(
                "end"
            ),
            collect_list("chars")
            .over(doc_window.rowsBetween(0, n_leading_lines - 1))
            .alias("chars"),
            "line_id",
            col("line_id").alias("rank"),
            "copies",
        )
    )


def _with_next_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Add ``next_ranks``, taken every ``depth`` lines, to tied suffixes and flag their segments as ``is_active``."""
    line = col("line")
    is_tied = (col("copies") > 1) & (col("end") - line > depth)
    flagged = suffixes.withColumn(
        "is_active", F.max(is_tied).over(Window.partitionBy("doc_id", "end"))
    )
    lookahead = (
        Window.partitionBy("doc_id", "end", line % depth)
        .orderBy("line")
        .rowsBetween(1, RANKS_PER_PASS - 1)
    )
    return flagged.withColumn(
        "next_ranks", when(is_tied, collect_list("rank").over(lookahead))
    )


def _refine_ranks(level: DataFrame, n_tied: int) -> DataFrame:
    """Break ties by ``next_ranks``. Ranks are assigned from each group's end, so exhausted suffixes keep their rank."""
    keys = ["rank", "next_ranks"]
    descending = desc("next_ranks")
    subgroups = (
        level.filter(col("next_ranks").isNotNull()).groupBy(*keys, "copies").count()
    )
    partitioned = subgroups.repartitionByRange(
        n_tied // RANGE_ROWS + 1, "rank", descending
    )
    # Range partition boundaries are sampled, so materialize to keep them stable when the rows are read twice.
    partitioned = materialize_as_parquet(
        partitioned.withColumn("range", spark_partition_id())
    )
    running_counts = running(
        partitioned, ["rank"], col("range"), [descending], total(col("count"))
    )
    new_rank = (col("rank") + col("copies") - col("running")).alias("new_rank")
    ranked = lookup_join(
        level.filter("is_active"), running_counts.select(*keys, new_rank, "count"), keys
    )
    updates = {
        "rank": coalesce("new_rank", "rank"),
        "copies": coalesce("count", "copies"),
    }
    return ranked.withColumns(updates).drop(
        "new_rank", "count", "next_ranks", "is_active"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two array columns, or 0 if either is null."""
    are_equal = zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return zeroifnull(array_position(array_append(are_equal, False), False) - 1).cast(
        "int"
    )


def _with_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Add ``lcp``, the longest common prefix with the previous entry.

    Levels are visited deepest first. At each level, the prefix grows in steps of that depth while the ranks match.
    """
    predecessors = entries.select(
        (col("rank") + col("copies")).alias("rank"), col("first").alias("neighbour")
    )
    pairs = (
        entries.filter("rank > line_id")
        .select("rank", "first", lit(1).alias("lcp"))
        .join(predecessors, "rank")
    )
    ranks = array_prepend(coalesce("next_ranks", array()), col("rank"))
    for depth in sorted(levels, reverse=True)[1:]:
        n_full_steps = floor((col("end") - col("line")) / depth).cast("int")
        blocks = levels[depth].filter((col("copies") > 1) & (n_full_steps > 0))
        for side in ("first", "neighbour"):
            rank_lookup = blocks.select(
                "doc_id", "line", F.slice(ranks, 1, n_full_steps).alias(f"{side}_ranks")
            )
            join_keys = {
                "doc_id": col(side)["doc_id"],
                "line": col(side)["line"] + col("lcp"),
            }
            pairs = pairs.withColumns(join_keys).join(
                rank_lookup, list(join_keys), "left"
            )
        lcp_increment = depth * _common_prefix_length("first_ranks", "neighbour_ranks")
        pairs = pairs.select(
            "rank", "first", "neighbour", (col("lcp") + lcp_increment).alias("lcp")
        )
    return (
        entries.join(pairs.select("rank", "lcp"), "rank", "left")
        .fillna({"lcp": 0})
        .drop("line_id")
    )


def build_line_suffix_array(
    docs: DataFrame, n_leading_lines: int = 1
) -> LineSuffixArray:
    """Build a fully sorted suffix array of repeated lines. ``doc_id`` must be unique; rows with a null id are skipped.

    Text is split on line feeds, and lines are compared verbatim using a 128-bit hash. The number of passes is
    logarithmic in the length of the longest repeat. Entries record the lengths of their first ``n_leading_lines`` lines.
    """
    lines = materialize_as_parquet(_hash_lines(docs))
    block_rows = isqrt(lines.count()) + 1
    depth = 1
    levels = {
        1: materialize_as_parquet(
            _with_next_ranks(_rank_by_first_line(lines, block_rows, n_leading_lines), 1)
        )
    }
    while n_tied := levels[depth].filter(col("next_ranks").isNotNull()).count():
        refined = _refine_ranks(levels[depth], n_tied)
        depth *= RANKS_PER_PASS
        levels[depth] = materialize_as_parquet(_with_next_ranks(refined, depth))

    suffixes = union_all(level.filter(~col("is_active")) for level in levels.values())
    length = (col("end") - col("line")).alias("length")
    entries = suffixes.groupBy(
        "rank", "line_id", length, F.slice("chars", 1, length).alias("chars")
    ).agg(count("*").alias("copies"), F.min(struct("doc_id", "line")).alias("first"))
    entries = materialize_as_parquet(_with_lcp(materialize_as_parquet(entries), levels))
    return LineSuffixArray(
        suffixes.select("doc_id", "line", "rank"), entries, block_rows
    )

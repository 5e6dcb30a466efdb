"""Helpers for reading corpus tables, matching words and deduplicating documents by id."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json, xxhash64

from cardmill.sources.dataset import Folders
from cardmill.sources.files import Folder

# Words are delimited by ASCII whitespace only, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, input_dir: Folders, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the last input folder that contains it."""
    for folder in (
        [input_dir] if isinstance(input_dir, (str, PathLike)) else reversed(input_dir)
    ):
        if Folder(spark, folder).has(f"{name}.parquet"):
            return spark.read.parquet(f"{folder}/{name}.parquet")
    raise FileNotFoundError(f"There is no table {name} in {input_dir}")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or false if it is null."""
    return coalesce(text.rlike(WORD_PATTERN), lit(False))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, as required by operators that use it as a key.

    Among duplicates, the row whose text sorts last is kept. All rows with a null id are kept. The duplicate check
    reads only the id column, so the texts are not shuffled if the ids are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    sort_key = struct("text", xxhash64(to_json(struct("*"))))
    deduplicated = (
        docs_with_id.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(docs.filter(col("doc_id").isNull()))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must be unique on ``doc_id``, replacing any columns of the same name."""
    return docs.drop(*[name for name in findings.columns if name != "doc_id"]).join(
        findings, "doc_id", "left"
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name

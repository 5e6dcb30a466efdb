"""Convert raw documents to token IDs: quality filtering, line dedup, near dedup, decontamination and BPE tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output of
the previous stage. Every stage but the last preserves its input columns, including extra ones. All stages accept empty
input. See the individual operators for details on edge-case handling.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardmill.llm.bpe import encode_and_decode
from cardmill.llm.decontamination import drop_contaminated
from cardmill.llm.documents import read_table
from cardmill.llm.line_dedup import drop_repeated_lines
from cardmill.llm.pieces import read_tokenizer
from cardmill.llm.quality import drop_low_quality
from cardmill.llm.queries import WORD_TOKENIZER
from cardmill.llm.simhash import drop_near_duplicates
from cardmill.session import resolve_output_dir
from cardmill.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible documents. Rows are evaluated independently."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, drop documents left with no words, and update ``n_chars``.

    Rows are deduplicated by ID. Rows with a null ID, and null or empty texts, pass through unchanged.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and empty texts form one cluster. Rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Rows are evaluated independently. Null text is treated as uncontaminated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text per row. Null and empty texts have no token IDs."""
    return encode_and_decode(docs, read_tokenizer(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a subdirectory named after it, by default in a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` skips completed stages.
    """
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not folder.has(name):
            staging_dir = f"{name}.{uuid.uuid4().hex}.draft"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{staging_dir}")
            folder.move(staging_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs

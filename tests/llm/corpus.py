"""Small synthetic corpora and helpers for testing operators on them."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "measures kept removed leaks spans coded fingerprint later_id cut_id rank line start anchor part tie count row"

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
_SYLLABLES = (
    "ka lo mi ren tu sha ble or an is dre pol ve na qui est un ther ing mo".split()
)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text that compresses like natural prose."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def edge_case_rows() -> Rows:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null, extreme or duplicate IDs."""
    rng = random.Random(5)
    duplicate_text = generate_prose(rng, 80)
    long_text = "\n".join(generate_prose(rng, 100) for _ in range(900))
    return [
        (-(2**63), None),
        (-8, ""),
        (-7, " \t\r\n\x0b\x0c"),
        (-6, "ÉTÉ ß\x00 \U0001f600 漢字 x\x1fy\n\n"),
        (-5, long_text),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-3, "a lesser text"),
        (-3, "the greater text"),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, duplicate_text),
    ]


def to_arrow_table(rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], _SCHEMA
    )


def to_dataframe(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("extra")) | {
        "lang": lit(None).cast("string")
    }
    return (
        spark.createDataFrame(to_arrow_table(rows))
        .repartition(3, "text")
        .withColumns(extra_cols)
    )


def read_rows(folder: Path | str) -> Rows:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def texts_by_id(rows: Rows) -> dict[int, str | None]:
    """Map each non-null ID to its text, ordered by ID. For duplicate IDs, keep the text that sorts last bytewise."""
    return dict(
        sorted(
            (row for row in rows if row[0] is not None),
            key=lambda row: (row[0], (row[1] or "").encode()),
        )
    )


def texts_without_id(rows: Rows) -> list[str | None]:
    return [text for doc_id, text in rows if doc_id is None]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into half-open spans."""
    spans = []
    for pos in sorted(positions):
        if spans and spans[-1]["end"] == pos:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": pos, "end": pos + 1})
    return spans


def generate_overlapping_sequences(
    rng: random.Random, alphabet: list, count: int, length: int
) -> list[list]:
    """Generate sequences with overlapping repeats from random symbols, periodic runs and earlier sequences' slices."""
    sequences = [rng.choices(alphabet, k=length)]
    for _ in range(count - 1):
        sequence = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(sequences)
            size = rng.randint(1, length)
            start = rng.randrange(len(source))
            source_slice = source[start : start + size]
            periodic_run = (rng.choices(alphabet, k=rng.randint(1, 3)) * size)[:size]
            sequence += rng.choice(
                [
                    source_slice,
                    source_slice,
                    source_slice,
                    periodic_run,
                    rng.choices(alphabet, k=size),
                ]
            )
        sequences.append(sequence)
    rng.shuffle(sequences)
    return sequences


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

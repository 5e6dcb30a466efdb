"""End-to-end pipeline tests on synthetic documents that each exercise one stage."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import Rows, to_dataframe, edge_case_rows, generate_prose

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, folder: Path, rows: Rows, benchmark_text: str) -> str:
    docs = to_dataframe(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(folder / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    banner = generate_prose(rng, 12)
    benchmark_text = generate_prose(rng, 30)
    article = generate_prose(rng, 3000)
    unique_text = generate_prose(rng, 90)
    rows = [
        (1, f"{banner}\n{generate_prose(rng, 90)}"),
        (2, "buy now " * 100),
        (3, f"{banner}\n{unique_text}"),
        (4, article),
        (5, f"{article} indeed"),
        (6, f"{generate_prose(rng, 70)} {benchmark_text} {generate_prose(rng, 70)}"),
    ]
    input_dir = write_tables(spark, tmp_path, rows + edge_case_rows(), benchmark_text)
    output_dir = str(tmp_path / "out")
    result = corpus_pipeline.run(spark, input_dir, output_dir)

    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name in STAGE_NAMES]
    ids_per_stage = [
        sorted(row.doc_id for row in df.filter("doc_id between 1 and 6").collect())
        for df in stage_dfs
    ]
    assert ids_per_stage == [
        [1, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 4, 6],
        [1, 3, 4],
        [1, 3, 4],
    ]
    assert all(
        df.schema == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        for df in stage_dfs[:-1]
    )
    assert stage_dfs[3].filter("doc_id = 3").select(
        "text", "n_chars", "removed"
    ).first() == (unique_text, len(unique_text), "extra")
    assert {row.doc_id for row in result.filter("n_tokens > 0").collect()} == {
        None,
        -5,
        -4,
        1,
        3,
        4,
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == 6


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], "an item")
        ).collect()
        == []
    )

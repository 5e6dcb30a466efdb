"""Test word statistics against a reference implementation, and compression bands on synthetic and labelled data."""

import base64
import random
import re

from cardmill.llm.documents import read_table
from cardmill.llm.quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    fit_compression_bands,
    evaluate_quality,
)
from cardmill.llm.queries import document_quality
from tests.llm.corpus import (
    to_dataframe,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    read_rows,
)
from tests.support.compare import assert_same_rows, records


def expected_quality_metrics(doc_id: int | None, text: str | None) -> dict:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated_positions = {
        i + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for i in starts
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_quality_metrics_match_reference(spark, sample):
    rows = read_rows(sample.folder) + edge_case_rows()
    expected = [expected_quality_metrics(*row) for row in rows]
    assert_same_rows(
        evaluate_quality(to_dataframe(spark, rows)).select(*expected[0]), expected
    )


def test_reports_rejection_reason_for_each_rule(spark):
    # All text is synthetic, and the low-quality parts are intentional.
    rng = random.Random(1)

    def generate_noise(n_lines: int) -> str:
        return " ".join(
            base64.b64encode(rng.randbytes(57)).decode() for _ in range(n_lines)
        )

    def generate_url_list(n_lines: int) -> str:
        return "\n".join(
            f"https://example.org/catalogue/items/list?page={page}"
            for page in range(n_lines)
        )

    unique_words = [f"w{rng.getrandbits(24)}" for _ in range(45)]
    cases = [
        (generate_prose(rng, 50), None),
        (generate_prose(rng, 30000), None),
        (generate_prose(rng, 49), "TOO_FEW_WORDS"),
        (None, "TOO_FEW_WORDS"),
        (" ".join(unique_words + unique_words[:15]), None),
        (" ".join(unique_words + unique_words[:16]), "REPEATED_WORDS"),
        (generate_url_list(100), "REPETITIVE"),
        (generate_noise(100), "INCOMPRESSIBLE"),
        (generate_prose(rng, 1500) + generate_url_list(150), "REPETITIVE_CHUNKS"),
        (generate_noise(120) + generate_url_list(100), "INCOMPRESSIBLE_CHUNKS"),
    ]
    actual = records(
        evaluate_quality(
            to_dataframe(spark, list(enumerate(text for text, _ in cases)))
        ).orderBy("doc_id")
    )
    assert [(row["reason"], row["kept"]) for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]


def test_compression_band_bounds_are_inclusive(spark):
    docs = to_dataframe(spark, [(1, generate_prose(random.Random(2), 60))])
    ratio = evaluate_quality(docs).first().compression_ratio
    assert (
        evaluate_quality(docs, QualityRules(bands=(CompressionBand(0, ratio, ratio),)))
        .first()
        .kept
    )


def test_compression_bands_keep_documents_labelled_high_quality(spark, large_sample):
    positive_labels = read_table(spark, large_sample.folder, "labels").where(
        "quality = 1"
    )
    actual = (
        document_quality(spark, large_sample.folder)
        .join(positive_labels, "doc_id")
        .where("not base_failed")
        .toPandas()
    )
    assert len(actual) > 1000 and actual["kept"].mean() > 0.999


def test_fitted_bands_keep_non_latin_text_and_reject_noise(spark):
    # Synthetic data: prose in Georgian letters (three UTF-8 bytes each), with random hex as noise.
    rng = random.Random(3)
    to_georgian = {ord("a") + offset: 0x10D0 + offset for offset in range(26)}
    prose_rows = [
        (n, generate_prose(rng, rng.randint(130, 220)).translate(to_georgian))
        for n in range(200)
    ]
    noise = " ".join(rng.randbytes(12).hex() for _ in range(120))
    docs = to_dataframe(spark, prose_rows + [(-1, noise)] * 100 + [(None, None)])
    rules = fit_compression_bands(docs)
    assert evaluate_quality(docs).where("doc_id = -1").first().kept
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, rules).collect()
    ) == list(range(200))
    assert (
        rules.bands[-1] == QualityRules().bands[-1]
        and fit_compression_bands(to_dataframe(spark, [])) == QualityRules()
    )


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    docs = to_dataframe(spark, edge_case_rows())
    filtered_df = drop_low_quality(docs)
    assert (
        filtered_df.columns == docs.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_df, docs.where("length(text) > 100"))
    assert (
        drop_low_quality(to_dataframe(spark, [])).count()
        == evaluate_quality(to_dataframe(spark, [])).count()
        == 0
    )

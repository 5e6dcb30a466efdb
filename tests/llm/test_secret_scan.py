"""Test the secret detection rules against reference regexes and the CNN on held-out findings.

All credentials are synthetic test data.
"""

import hashlib
import random
import re
import string
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmill.llm.char_cnn import (
    compute_gradients,
    init_weights,
    predict_tile_logits,
    to_tiles,
)
from cardmill.llm.queries import scan_secrets, summarize_secrets
from cardmill.llm.secret_scan import SecretModel, find_secrets, train_secret_model
from tests.llm.corpus import (
    to_arrow_table,
    to_dataframe,
    edge_case_rows,
    generate_prose,
)
from tests.support.compare import assert_same_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def findings(count: int, seed: int) -> pa.Table:
    """Generate labelled findings: keys and non-secrets separable by value, and short codes separable only by name."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        non_secret = rng.choice(
            [
                str(uuid.UUID(int=rng.getrandbits(128))),
                re.sub(r"\W+", "_", generate_prose(rng, 3)) + "v2",
            ]
        )
        assignments = [(f"{name}=", key[:12], name != "id") for name in ("pwd", "id")]
        prefix, value, is_secret = rng.choice(
            [("", key, True), ("", non_secret, False), *assignments]
        )
        left_context = f"{generate_prose(rng, 6)} {prefix}"
        offsets = {"start": len(left_context), "end": len(left_context + value)}
        rows.append(
            {
                "text": f"{left_context}{value} {generate_prose(rng, 4)}",
                **offsets,
                "is_secret": is_secret,
            }
        )
    return pa.Table.from_pylist(rows)


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    return train_secret_model(spark.createDataFrame(findings(3000, seed=1)))


def expected_secret_findings(doc_id: int | None, text: str | None) -> dict:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind, *_ in RULES}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0])
    weights = {name: values.astype(float) for name, values in init_weights(rng).items()}
    tiles, _ = to_tiles([("the pwd=", "x7Gh2kQ9", " and"), ("é", "plain_name", "")])

    def compute_loss(overrides: dict) -> float:
        logits = predict_tile_logits(weights | overrides, tiles)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, tiles, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name


def test_held_out_recall_precision_and_calibration(model):
    held_out = findings(2000, seed=2).to_pylist()
    examples = [
        (
            r["text"][: r["start"]],
            r["text"][r["start"] : r["end"]],
            r["text"][r["end"] :],
        )
        for r in held_out
    ]
    labels = np.array([row["is_secret"] for row in held_out])
    flagged = np.array(
        [probability is not None for probability in model.judge(examples)]
    )
    assert flagged[labels].mean() >= 0.98 and labels[flagged].mean() >= 0.97
    assert np.mean((model.probabilities(examples) - labels) ** 2) < 0.02


def test_noisy_labels_lower_thresholds_to_meet_target_recall(spark):
    table = findings(3000, seed=3)
    noisy_labels = table["is_secret"].to_numpy() | (
        np.random.default_rng(0).random(3000) < 0.2
    )
    model = train_secret_model(
        spark.createDataFrame(table.set_column(3, "is_secret", pa.array(noisy_labels)))
    )
    assert all(0.02 < threshold < 0.3 for threshold in model.thresholds.values())
    with pytest.raises(ValueError, match="findings that are not"):
        train_secret_model(spark.createDataFrame(table).filter("is_secret"))


def test_model_adds_spans_without_overriding_rule_matches(spark, model):
    huge_key = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=72_000)
    )
    text = f"😀 kalo token = 'plainword' mi pwd=x7Gh2kQ9LmP4 tusha ren id=x7Gh2kQ9LmP4 or {huge_key} lomi"
    rows = [(1, text), *edge_case_rows()]
    result_rows = find_secrets(to_dataframe(spark, rows), model).collect()
    expected_text = "😀 kalo token = '<ASSIGN>' mi pwd=<LEARNED> tusha ren id=x7Gh2kQ9LmP4 or <LEARNED> lomi"
    actual = [(row.doc_id, row.masked_text) for row in result_rows]
    assert sorted(actual, key=str) == sorted([(1, expected_text), *rows[1:]], key=str)
    assert find_secrets(to_dataframe(spark, []), model).collect() == []


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *" =:\"'é😀",
        "Token",
        "API_key=",
        "ſecret=",
        "passwd: ",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        "=",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(8000)
    ] + edge_case_rows()
    pq.write_table(to_arrow_table(rows), tmp_path / "documents.parquet")
    pq.write_table(findings(300, seed=4), tmp_path / "secret_findings.parquet")
    assert_same_rows(
        scan_secrets(spark, str(tmp_path)),
        [expected_secret_findings(*row) for row in rows],
        ignore=["spans"],
    )


def test_assignment_span_starts_at_variable_name(spark):
    expected_spans = {
        "😀 Token = 'abcdef'": "assign:2:17",
        "api_key=" + "0a" * 12: "assign:0:32,hex:8:32",
        "0" * 23 + "apikey: AKIA" + "B" * 16: "hex:0:24,assign:23:51,access:31:51",
        "password=short": "",
    }
    actual = summarize_secrets(
        to_dataframe(spark, list(enumerate(expected_spans))),
        spark.createDataFrame(findings(300, seed=4)),
    )
    for row, expected in zip(
        actual.orderBy("doc_id").collect(), expected_spans.values(), strict=True
    ):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("learned")
            )
            == expected
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()

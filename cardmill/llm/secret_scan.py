"""Credential detection using regex rules and a character-level CNN that classifies other candidates in context.

The network is trained on labelled findings. A holdout set is used to calibrate its output to a probability and to
select, for each kind of candidate, a threshold that meets the required recall.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, substring, xxhash64

from cardmill.llm.batches import make_batch_udf
from cardmill.llm.char_cnn import (
    AFTER,
    BEFORE,
    Weights,
    predict_example_logits,
    sigmoid,
    train_network,
)
from cardmill.llm.spans import mask_spans, drop_contained_spans
from cardmill.operators.relational import evaluate_once

# Maps each rule to its pattern and minimum secret length. The last capture group is the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
LEARNED_KIND = "learned"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double, match_start: int>>"

MIN_RECALL = 0.98
MAX_FINDINGS = 6000
CALIBRATION_SPLIT_MODULUS = 4

# Candidates are values after ":" or "=", and long tokens with mixed case or both letters and digits.
_ASSIGNED_VALUE = re.compile(
    r"""[:=] *+(?:["']([^\s"']{6,}+)["']|([^\s"'<>,;:@&]{6,}+))"""
)
_LONG_TOKEN = re.compile(r"[\w+/-](?<![\w+/-].)[\w+/.-]{14,}[\w+/-]={0,2}", re.ASCII)
_MIXED_CHAR_CLASSES = re.compile(r"[a-z][A-Z]|[A-Za-z][\W_]?[0-9]|[0-9][\W_]?[A-Za-z]")
_TRAILING_ASSIGNMENT = re.compile(r"""[:=] *["']?\Z""")

# (left context, candidate, right context)
Example = tuple[str, str, str]


def _get_candidate_kind(example: Example) -> str:
    return "named" if _TRAILING_ASSIGNMENT.search(example[0]) else "bare"


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling coefficients (slope, intercept), and a decision threshold per candidate kind."""

    weights: Weights
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(
            slope * predict_example_logits(self.weights, examples) + intercept
        )

    def judge(self, examples: Sequence[Example]) -> list[float | None]:
        """Return each example's probability, or None if it is below the threshold for its kind."""
        scored = zip(examples, self.probabilities(examples).tolist())
        return [
            prob if prob >= self.thresholds[_get_candidate_kind(example)] else None
            for example, prob in scored
        ]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling coefficients. Smoothed targets keep the slope finite when the classes are separable."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``min_recall`` on the positive examples."""
    if not len(positive_probs):
        return 0.5
    return min(0.5, float(np.quantile(positive_probs, 1 - min_recall, method="lower")))


def train_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_FINDINGS,
) -> SecretModel:
    """Train on ``findings``: rows with a ``text``, a value's ``start`` and ``end`` offsets, and an ``is_secret`` label.

    Up to ``max_findings`` rows are sampled by hash and collected. A quarter of the values is held out for calibration
    and threshold selection. Rows with a null field or an empty value are skipped, and duplicate rows are removed.
    """
    start = col("start")
    end = col("end")
    context_start = greatest(col("start") - BEFORE, lit(0))
    examples_df = findings.dropna(subset=["text", "start", "end", "is_secret"]).select(
        substring("text", context_start + 1, start - context_start).alias("before"),
        substring("text", start + 1, end - start).alias("value"),
        substring("text", end + 1, AFTER).alias("after"),
        col("is_secret").cast("boolean"),
    )
    deduped_df = examples_df.filter(col("value") != "").distinct()
    sample = (
        deduped_df.orderBy(xxhash64(*deduped_df.columns), *deduped_df.columns)
        .limit(max_findings)
        .collect()
    )

    def get_split(is_holdout: bool) -> tuple[list[Example], np.ndarray]:
        rows = [
            row
            for row in sample
            if (zlib.crc32(row.value.encode()) % CALIBRATION_SPLIT_MODULUS == 0)
            == is_holdout
        ]
        if len({row.is_secret for row in rows}) < 2:
            raise ValueError(
                "Training and calibration each need findings that are secrets and findings that are not"
            )
        return [row[:3] for row in rows], np.array([row.is_secret for row in rows])

    (holdout_examples, labels), weights = get_split(True), train_network(
        *get_split(False)
    )
    calibration = _calibrate(predict_example_logits(weights, holdout_examples), labels)
    probs = SecretModel(weights, calibration, {}).probabilities(holdout_examples)
    kinds = np.array([*map(_get_candidate_kind, holdout_examples)])
    thresholds = {
        kind: _select_threshold(probs[labels & (kinds == kind)], min_recall)
        for kind in ("named", "bare")
    }
    return SecretModel(weights, calibration, thresholds)


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Find each rule's leftmost non-overlapping matches, skipping secrets below the minimum length.

    Yields the kind, the start and end of the secret, and the start of the full match.
    """
    for kind, (pattern, min_length) in RULES.items():
        matches = (
            match for match in pattern.finditer(text) if len(match[1]) >= min_length
        )
        yield from ((kind, *match.span(1), match.start()) for match in matches)


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the candidate spans for the model to score."""
    value_spans = {
        match.span(match.lastindex) for match in _ASSIGNED_VALUE.finditer(text)
    }
    return sorted(
        value_spans
        | {
            match.span()
            for match in _LONG_TOKEN.finditer(text)
            if _MIXED_CHAR_CLASSES.search(match.group())
        }
    )


def _find_spans_in_batch(texts: list[str], model: SecretModel) -> list[list[tuple]]:
    candidates = [
        (row, start, end)
        for row, text in enumerate(texts)
        for start, end in find_candidate_spans(text)
    ]
    examples = [
        (text[max(start - BEFORE, 0) : start], text[start:end], text[end : end + AFTER])
        for text, start, end in (
            (texts[row], start, end) for row, start, end in candidates
        )
    ]
    accepted_by_row = [{} for _ in texts]
    for (row, start, end), prob in zip(candidates, model.judge(examples)):
        if prob is not None:
            accepted_by_row[row][start, end] = prob

    spans_by_row = []
    for text, span_probs in zip(texts, accepted_by_row):
        spans = [
            (*span, None, match_start) for *span, match_start in find_rule_spans(text)
        ]
        model_spans = drop_contained_spans(
            list(span_probs), [span[1:3] for span in spans]
        )
        spans += [
            (LEARNED_KIND, start, end, span_probs[start, end], start)
            for start, end in model_spans
        ]
        spans_by_row.append(sorted(spans, key=lambda span: span[1]))
    return spans_by_row


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return secret spans as code point offsets, sorted by start and then kind (``RULES`` order, model spans last)."""

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        return _find_spans_in_batch(texts.to_pylist(), model)

    return make_batch_udf(scan_batch, SPANS_SCHEMA)(text)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and ``masked_text``, without a shuffle.

    A span covers only the secret value; ``match_start`` is the start of the key name for assignments and equals
    ``start`` for other kinds. Rule-based spans are always kept and may overlap. Model spans have a ``probability`` and
    are added unless contained in another span. Each row is scanned independently and in full, so null ids, duplicate
    ids and duplicate rows are preserved. Other columns are ignored. Null or empty text has no spans and is unchanged.
    """
    spans_df = evaluate_once(
        docs.select("doc_id", "text"), spans=secret_spans(col("text"), model)
    )
    return spans_df.select(
        "doc_id", "spans", mask_spans(col("text"), col("spans")).alias("masked_text")
    )

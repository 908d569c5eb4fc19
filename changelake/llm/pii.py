"""Detection and redaction of personally identifiable information (PII).

Strict patterns with validation detect e-mail and IP addresses, card numbers and international phone numbers.
High-recall generators produce further candidates, such as national phone numbers, obfuscated addresses, accounts and
secrets. Boosted trees score these by format and context, and a calibrated threshold per kind decides which to redact.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from changelake.llm.learners import BoostedTrees, SparseMatrix, fit_logistic, sigmoid
from changelake.llm.pii_candidates import (
    MODEL_BASED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    features,
)
from changelake.llm.pii_examples import SPANS_SCHEMA
from changelake.llm.tasks import (
    unique_column_name,
    map_batches,
    to_valid_utf8,
    with_batch_columns,
)

MAX_CANDIDATES = 100_000
TARGET_PRECISION = 0.98
# One in every CALIBRATION_STEP annotated texts is held out from tree training and used for calibration.
CALIBRATION_STEP = 4
CANDIDATES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the Platt scaling slope and intercept for their margins, and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, feature_rows: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(feature_rows)))


def fit_pii_model(
    annotated_df: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiModel:
    """Fit a model on ``text`` and its ground-truth ``spans``; use ``generate_synthetic_examples`` if none are available.

    A candidate is positive if its kind and offsets match a ground-truth span. At most ``max_candidates`` are sampled
    by hash. Each kind's threshold is the lowest probability, starting at 0.5, at which the held-out candidates reach
    ``precision``. A kind that never reaches it, for example on empty input, is never predicted.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            examples = [
                (
                    features(row["text"], span),
                    span._asdict() in (row["spans"] or ()),
                    span.kind,
                    row["draw"],
                )
                for row in batch.to_pylist()
                for span in find_candidate_spans(row["text"] or "")
            ]
            if examples:
                feature_rows, *other_columns = zip(*examples, strict=True)
                yield list(np.array(feature_rows, np.float32)), *other_columns

    texts_df = annotated_df.select(
        to_valid_utf8("text").alias("text"), "spans", xxhash64("text").alias("draw")
    )
    texts_df = texts_df.repartition(
        annotated_df.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = map_batches(
        texts_df,
        label_candidates,
        "features array<float>, right boolean, kind string, draw long",
    )
    sample = (
        candidates_df.orderBy("draw", "features", "right")
        .limit(max_candidates)
        .toArrow()
    )
    num_features = len(features("0", Span("secret", 0, 1)))
    feature_rows = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, num_features)
    )
    labels = sample["right"].to_numpy()
    kinds = sample["kind"].to_numpy()
    held_out = sample["draw"].to_numpy() % CALIBRATION_STEP == 0

    trees = BoostedTrees.fit(feature_rows[~held_out], labels[~held_out])
    margins = trees.margins(feature_rows)
    calibration = fit_logistic(
        SparseMatrix.of(np.column_stack([margins, np.ones(len(feature_rows))])),
        labels,
        held_out,
        1.0,
    )
    probabilities = sigmoid(np.polyval(calibration, margins))
    held_out_by_kind = {kind: held_out & (kinds == kind) for kind in MODEL_BASED_KINDS}
    thresholds = {
        kind: _find_precision_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in held_out_by_kind.items()
    }
    return PiiModel(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add the ``redacted`` text and ``pii_spans``, the ``(kind, start, end)`` in code points sorted by start and kind.

    Rule-based spans are always kept and may overlap. Overlapping model-based spans are resolved by highest
    probability, then greatest length, then earliest start; those fully covered by rule-based spans are dropped.
    ``redacted`` replaces each group of overlapping spans with one placeholder, such as ``<EMAIL>``. Null and empty
    texts have no spans and are unchanged. Texts are never truncated. Rows are processed independently, and existing
    columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(column: pa.Array) -> tuple:
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(column, PREFILTER_PATTERN).fill_null(False)
        )
        texts = dict(
            zip(
                candidate_rows.tolist(),
                column.take(candidate_rows).to_pylist(),
                strict=True,
            )
        )
        accepted = _filter_candidates(broadcast_model.value, texts)
        spans = [[]] * len(column)
        redacted = [None] * len(column)
        for row, value in texts.items():
            spans[row] = _resolve_overlaps(
                find_rule_based_spans(value), accepted[row], len(value)
            )
            redacted[row] = _redact_spans(value, spans[row]) if spans[row] else None
        return spans, redacted

    redacted_col = unique_column_name(docs, "changed")
    detected_df = with_batch_columns(
        docs,
        to_valid_utf8(text),
        detect_batch,
        f"pii_spans {SPANS_SCHEMA}, {redacted_col} string",
    )
    return detected_df.withColumn("redacted", coalesce(redacted_col, text)).drop(
        redacted_col
    )


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        predicted_positive = probabilities > threshold
        if predicted_positive.any() and labels[predicted_positive].mean() >= precision:
            return float(threshold)
    return 1.0


def _filter_candidates(
    model: PiiModel, texts: dict[int, str]
) -> dict[int, list[tuple[float, Span]]]:
    """Return each row's ``(probability, span)`` pairs for the candidates that exceed their kind's threshold."""
    accepted = {row: [] for row in texts}
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    for batch in itertools.batched(candidates, CANDIDATES_PER_BATCH):
        probabilities = model.probabilities(
            np.array([features(texts[row], span) for row, span in batch], np.float32)
        )
        for (row, span), probability in zip(batch, probabilities.tolist(), strict=True):
            if probability > model.thresholds[span.kind]:
                accepted[row].append((probability, span))
    return accepted


def _resolve_overlaps(
    rule_based_spans: list[Span], accepted: list[tuple[float, Span]], text_length: int
) -> list[Span]:
    spans = list(rule_based_spans)
    rule_mask = np.zeros(text_length, bool)
    model_mask = np.zeros(text_length, bool)
    for span in rule_based_spans:
        rule_mask[span.start : span.end] = True
    for _, span in sorted(
        accepted,
        key=lambda entry: (-entry[0], entry[1].start - entry[1].end, entry[1].order()),
    ):
        if not model_mask[span.start : span.end].any():
            model_mask[span.start : span.end] = True
            if not rule_mask[span.start : span.end].all():
                spans.append(span)
    return sorted(spans, key=Span.order)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

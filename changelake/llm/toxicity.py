"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression model over a text's terms and the probabilities of all preceding categories.
Training uses out-of-fold probabilities, so later models weight them according to how reliable they are on
unseen text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, broadcast, col, desc, xxhash64

from changelake.llm.learners import SparseMatrix, fit_logistic, sigmoid
from changelake.llm.sampling import sample_by_hash
from changelake.llm.tasks import map_batches, to_valid_utf8, with_batch_columns
from changelake.llm.texts import (
    MARK,
    TextBatch,
    to_list_array,
    sizes_to_offsets,
    find_segment_indices,
)
from changelake.session import materialize

MAX_EXAMPLES = 25_000
MAX_TERMS = 1000
FOLDS = 4
L2_PENALTY = 0.05
# Longer words are also counted by their prefix of this length, so that unseen inflections of a term are recognised.
STEM_LENGTH = 5
# A term is selected if its odds ratio for a category exceeds MIN_ODDS_RATIO by MIN_Z_SCORE standard deviations.
# This excludes words that only indicate a language or topic in which the category is slightly more common.
MIN_ODDS_RATIO = 3.0
MIN_Z_SCORE = 2.5


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one decision threshold and one weight vector per category.

    The weights cover the terms, the intercept, the text length and the preceding categories' probabilities.
    """

    categories: tuple[str, ...]
    terms: pa.Array
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]

    def probabilities(self, texts: TextBatch) -> list[np.ndarray]:
        features = _build_features(*_count_terms(texts, self.terms))
        category_probs = []
        for weights in self.weights:
            category_probs.append(sigmoid(features.row_sums(weights)))
            features = features.beside(SparseMatrix.of(category_probs[-1][:, None]))
        return category_probs


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and labels for the ``max_examples`` null-free rows of ``labels`` with the lowest key hashes."""
    sample = sample_by_hash(labels.dropna(), [key], max_examples)
    return (
        docs.select(key, col(text).alias("text")).join(broadcast(sample), key).drop(key)
    )


def fit_chain(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS
) -> ClassifierChain:
    """Fit a chain on a ``text`` column. All other columns are boolean or 0/1 category labels, in chain order.

    Rows containing nulls are dropped. Texts are deduplicated to prevent leakage between folds, and a label is positive
    if any duplicate is. Training uses at most ``max_examples`` texts, sampled by hash, and the ``max_terms`` most
    informative terms. Thresholds maximise out-of-fold F1. A category without positive examples is never predicted.
    """
    categories = [name for name in examples.columns if name != "text"]
    labels = array(*(F.max(col(name).cast("double")) for name in categories)).alias(
        "labels"
    )
    deduplicated = (
        examples.dropna().groupBy(to_valid_utf8("text").alias("text")).agg(labels)
    )
    deduplicated = materialize(deduplicated.withColumn("draw", xxhash64("text")))
    hash_cutoff = (
        deduplicated.select("draw")
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = deduplicated.filter(col("draw") <= hash_cutoff)

    terms = _select_informative_terms(sample, len(categories), max_terms)
    counts, lengths, labels, folds = _collect_training_data(
        sample, terms, len(categories)
    )
    features = _build_features(counts, lengths)
    weights = []
    thresholds = []
    for label in labels.T:
        oof_probs = np.zeros(len(label))
        for held_out in (folds == fold for fold in range(FOLDS)):
            oof_probs[held_out] = sigmoid(
                features.row_sums(_fit_category(features, counts, label, ~held_out))
            )[held_out]
        weights.append(
            _fit_category(features, counts, label, np.ones(len(label), bool))
        )
        thresholds.append(_find_best_threshold(oof_probs, label))
        features = features.beside(SparseMatrix.of(oof_probs[:, None]))
    return ClassifierChain(tuple(categories), terms, tuple(weights), tuple(thresholds))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text: str = "text"
) -> DataFrame:
    """Add a ``p_<category>`` probability per category, and a ``<category>`` flag set when it exceeds the threshold.

    Null and empty texts are scored as texts with no known terms. Texts are never truncated. Rows are scored
    independently, and existing columns are preserved unless they share a name with an output column.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)
    schema = ", ".join(f"`p_{name}` double" for name in chain.categories)
    scored = with_batch_columns(
        docs,
        to_valid_utf8(text),
        lambda column: broadcast_chain.value.probabilities(TextBatch.of(column)),
        schema,
    )
    category_thresholds = zip(chain.categories, chain.thresholds, strict=True)
    return scored.withColumns(
        {name: col(f"p_{name}") > threshold for name, threshold in category_thresholds}
    )


def toxicity_report(
    docs: DataFrame, examples: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Fit a chain and return each row's ``key``, its prediction for the last category and all probabilities."""
    chain = fit_chain(examples)
    probability_cols = [f"p_{name}" for name in reversed(chain.categories)]
    return score_toxicity(docs, chain).select(
        key, chain.categories[-1], *probability_cols
    )


def _count_terms(texts: TextBatch, terms: pa.Array) -> tuple[SparseMatrix, np.ndarray]:
    """Return the document-term count matrix for ``terms`` and the word count of each text."""
    batch_terms, term_idx, rows, lengths = _extract_terms(texts)
    columns = pc.index_in(batch_terms, terms).fill_null(-1).to_numpy()[term_idx]
    return (
        _build_count_matrix(
            rows[columns >= 0], columns[columns >= 0], (len(texts), len(terms))
        ),
        lengths,
    )


def _extract_terms(
    texts: TextBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased words and stems, each occurrence's term and text index, and words per text."""
    words, positions = texts.runs(texts.classes() >= MARK)
    vocabulary, vocab_idx = words.distinct()
    full_words = vocabulary.lowered().to_arrow()
    stems = pc.utf8_replace_slice(full_words, STEM_LENGTH, 1 << 30, "-")
    encoded = pa.concat_arrays([full_words, stems]).dictionary_encode()
    word_term_idx, stem_term_idx = encoded.indices.to_numpy().reshape(2, -1)
    has_stem = (pc.utf8_length(full_words).to_numpy() > STEM_LENGTH)[vocab_idx]
    lengths = np.diff(np.searchsorted(positions, texts.offsets))
    rows = np.repeat(np.arange(len(texts)), lengths)
    term_idx = np.append(word_term_idx[vocab_idx], stem_term_idx[vocab_idx[has_stem]])
    return encoded.dictionary, term_idx, np.append(rows, rows[has_stem]), lengths


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    packed_coords, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseMatrix(packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, shape)


def _build_features(counts: SparseMatrix, lengths: np.ndarray) -> SparseMatrix:
    """Build the feature matrix from log-scaled term counts, an intercept and the text length.

    Length is included because longer texts match more terms by chance.
    """
    log_counts = SparseMatrix(
        counts.rows, counts.columns, 1 + np.log(counts.values), counts.shape
    )
    return log_counts.beside(
        SparseMatrix.of(np.column_stack([np.ones(len(lengths)), np.sqrt(lengths) / 32]))
    )


def _term_z_score[T: (Column, np.ndarray)](
    positives: T, doc_freq: T, base_rate: float
) -> T:
    """Return the z-score of a term's positive count against the count required by ``MIN_ODDS_RATIO``.

    The variance is smoothed to shrink the scores of rare terms.
    """
    min_rate = MIN_ODDS_RATIO * base_rate / (MIN_ODDS_RATIO * base_rate + 1 - base_rate)
    return (positives - doc_freq * min_rate) / (
        doc_freq * min_rate * (1 - min_rate) + 0.5
    ) ** 0.5


def _select_informative_terms(
    sample: DataFrame, n_categories: int, max_terms: int
) -> pa.Array:
    def count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            terms, term_idx, rows, _ = _extract_terms(TextBatch.of(batch["text"]))
            counts = _build_count_matrix(rows, term_idx, (len(batch), len(terms)))
            labels = (
                batch["labels"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_categories)[counts.rows]
            )
            yield terms, *(
                np.bincount(counts.columns, weights, len(terms))
                for weights in (None, *labels.T)
            )

    positive_cols = [f"positives_{i}" for i in range(n_categories)]
    base_rates = sample.agg(
        *(avg(col("labels")[i]) for i in range(n_categories))
    ).first()
    schema = ", ".join(
        ["term string", "texts long", *(f"{name} double" for name in positive_cols)]
    )
    totals = (
        map_batches(sample, count_batch_terms, schema)
        .groupBy("term")
        .sum()
        .toDF("term", "texts", *positive_cols)
    )
    z_scores = [
        _term_z_score(col(name), col("texts"), rate or 0.0)
        for name, rate in zip(positive_cols, base_rates, strict=True)
    ]
    candidates = totals.select(
        "term", array_max(array(*z_scores)).alias("excess")
    ).filter(col("excess") >= MIN_Z_SCORE)
    top_terms = candidates.orderBy(desc("excess"), "term").limit(max_terms)
    return pa.array([row.term for row in top_terms.collect()], pa.large_string())


def _collect_training_data(
    sample: DataFrame, terms: pa.Array, n_categories: int
) -> tuple:
    """Collect the sample's term counts, lengths, labels and folds to the driver. The texts stay on the executors."""

    def vectorize(column: pa.Array) -> tuple:
        counts, lengths = _count_terms(TextBatch.of(column), terms)
        return (
            *(
                to_list_array(values, counts.rows, len(column))
                for values in (counts.columns, counts.values)
            ),
            lengths,
        )

    vectorized = with_batch_columns(
        sample,
        col("text"),
        vectorize,
        "terms array<int>, counts array<int>, length long",
    )
    table = vectorized.drop("text").toArrow().sort_by("draw")
    columns, values, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("terms", "counts", "labels")
    )
    rows = find_segment_indices(
        sizes_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
        np.arange(len(columns)),
    )
    counts = SparseMatrix(rows, columns, values, (len(table), len(terms)))
    return (
        counts,
        table["length"].to_numpy(),
        labels.reshape(-1, n_categories),
        table["draw"].to_numpy() % FOLDS,
    )


def _fit_category(
    features: SparseMatrix,
    counts: SparseMatrix,
    label: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Fit one category's model on the ``train_mask`` rows, using only terms that are informative in those rows."""
    doc_freq = np.bincount(counts.columns, train_mask[counts.rows], counts.shape[1])
    positives = np.bincount(
        counts.columns, (train_mask * label)[counts.rows], counts.shape[1]
    )
    feature_mask = np.ones(features.shape[1], bool)
    feature_mask[: counts.shape[1]] = (
        _term_z_score(
            positives, doc_freq, label[train_mask].sum() / max(train_mask.sum(), 1)
        )
        >= MIN_Z_SCORE
    )
    return fit_logistic(
        features.only(feature_mask[features.columns]), label, train_mask, L2_PENALTY
    )


def _find_best_threshold(probabilities: np.ndarray, label: np.ndarray) -> float:
    """Return the threshold that maximises F1, breaking ties by proximity to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predicted = probabilities > threshold
        return label[predicted].sum() / (label.sum() + predicted.sum()), -abs(
            threshold - 0.5
        )

    return (
        max(np.linspace(0.1, 0.9, 17).tolist(), key=score_threshold)
        if label.any()
        else 1.0
    )

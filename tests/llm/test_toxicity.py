"""Test the toxicity classifier chain on held-out texts. The abusive words here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from changelake.llm import queries
from changelake.llm.learners import SparseMatrix, fit_logistic, sigmoid
from changelake.llm.toxicity import FOLDS, fit_chain, score_toxicity
from changelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import rows

EXAMPLE_SCHEMA = (
    "text string, rude boolean, hostile boolean, never boolean, toxic boolean"
)


def example(seed: int) -> tuple:
    rng = random.Random(f"labels {seed}")
    rude = rng.random() < 0.15
    hostile = rng.random() < 0.1
    words = [
        generate_text(seed, 40),
        *[f"zorrux{rng.choice('aeiou')}"] * 2 * rude,
        *["Vyx"] * 2 * hostile,
    ]
    return " ".join(words), rude, hostile, False, rude or hostile


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (None, True, True, True, True),
        ("text", None, None, None, None),
        *[example(0)] * 300,
    ]
    return fit_chain(
        create_local_df(spark, [*map(example, range(600)), *edge_cases], EXAMPLE_SCHEMA)
    )


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = rng.random(300) < sigmoid(features.sum(axis=1))
    train_mask = np.arange(300) % 3 > 0
    weights = fit_logistic(SparseMatrix.of(features), labels, train_mask, 0.5)
    assert features[train_mask].T @ (
        labels[train_mask] - sigmoid(features[train_mask] @ weights)
    ) == pytest.approx(0.5 * weights, abs=0.01)


def test_predicts_categories_for_unseen_texts(spark, chain):
    unseen = [example(seed) for seed in range(1000, 1300)]
    scored_df = score_toxicity(documents(spark, [row[0] for row in unseen]), chain)
    assert rows(scored_df, "text", *chain.categories) == sorted(unseen)


def test_later_models_use_earlier_predictions_as_features(chain):
    assert [len(weights) - len(chain.weights[0]) for weights in chain.weights] == [
        0,
        1,
        2,
        3,
    ]
    assert min(chain.weights[-1][-3:-1]) > 0.5


def test_chain_trains_on_out_of_fold_probabilities(spark):
    """Each predictive word occurs in only one fold, so it has no out-of-fold signal and the next model ignores it."""
    candidates = [
        (f"{generate_text(seed, 30)} {word}", fold)
        for fold, word in enumerate("wxyz")
        for seed in range(80)
    ]
    positives = [
        (text, True, True)
        for text, fold in candidates
        if xxh64_intdigest(text.encode(), 42) % FOLDS == fold
    ]
    negatives = [(generate_text(seed, 31), False, False) for seed in range(100, 600)]
    overfit_chain = fit_chain(
        create_local_df(
            spark, positives + negatives, "text string, first boolean, second boolean"
        )
    )
    assert (
        sorted(overfit_chain.terms.to_pylist()) == list("wxyz")
        and min(overfit_chain.weights[0][:4]) > 3
    )
    assert overfit_chain.weights[1][-1] < 0.5


def test_edge_case_rows_are_scored(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        "ZORRUXING zorruxed",
        "ZORRUXING zorruxed",
    ]
    scored = score_toxicity(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert [row.toxic for row in scored] == [False] * (len(texts) - 2) + [True] * 2
    assert all(0 <= row.p_toxic <= 1 for row in scored)


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, shop_dir, tmp_path
):
    larger_dir = shop_dir.removesuffix("0.01") + "0.1"
    labels = read_rows(larger_dir, "labels", "doc_id", "quality", "toxic")
    docs = read_rows(larger_dir, "documents", "doc_id", "text")
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[row for row in labels if row[0] % 4]
    )
    held_out_labels_df = create_local_df(
        spark,
        [row for row in labels if not row[0] % 4],
        "doc_id long, quality int, label int",
    )
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        held_out_labels_df, "doc_id"
    )
    positive_rate_by_label = dict(
        rows(scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))))
    )
    assert positive_rate_by_label[0] < 0.005 and positive_rate_by_label[1] > 0.95

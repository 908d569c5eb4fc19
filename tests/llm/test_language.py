"""Test language spans against a reference Viterbi implementation, and predictions on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from changelake.llm import queries
from changelake.llm.language import (
    MAX_MODEL_WEIGHTS,
    fit_language_model,
    identify_languages,
)
from changelake.llm.texts import sizes_to_offsets
from changelake.llm.viterbi import decode_best_spans
from changelake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import rows

ALPHABETS = {"aa": "abcdefghi", "bb": "efghijklm", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(seed, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    edge_cases = [
        ("abc", "aa"),
        ("abc", "aa"),
        (None, "bb"),
        ("klm", None),
        ("123", "digits"),
        ("abc", "und"),
    ]
    return fit_language_model(
        create_local_df(spark, labelled + edge_cases, "text string, lang string")
    )


def reference_best_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(scores.shape[1], int)
    for word_scores in scores:
        totals = np.maximum(totals, totals.max() - penalty) + word_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 3, 25, 5000])
def test_path_scores_match_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    offsets = sizes_to_offsets(np.array([0, 1, 63, 64, 65, 0, 700, 2, 129, 0]))
    scores = rng.integers(-9, 1, (offsets[-1], 4)).astype(np.int16)
    starts, labels = decode_best_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    assert set(offsets) - {len(scores)} <= set(starts)
    for start, end in zip(offsets, offsets[1:], strict=False):
        doc_path = path[start:end]
        total = scores[
            np.arange(start, end), doc_path
        ].sum() - penalty * np.count_nonzero(np.diff(doc_path))
        assert total == reference_best_score(scores[start:end], penalty)


def test_mixed_text_is_split_at_language_boundaries(spark, model):
    parts = [
        f"{generate_text(100, 60, ALPHABETS['aa'])} abcd",
        f"klmj {generate_text(101, 20, ALPHABETS['bb'])}",
        "где",
        "αβγ",
    ]
    text = " ".join(parts)
    prediction = identify_languages(documents(spark, [text]), model).first()
    assert [text[span.start : span.end] for span in prediction.lang_spans] == parts
    assert [span.lang for span in prediction.lang_spans] == ["aa", "bb", "cc", "und"]
    assert prediction.lang_pred == "aa" and 0.6 < prediction.score < 0.8


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs_df = documents(
        spark, [f"{generate_text(1, 9, 'abcd')} klmklm {generate_text(2, 9, 'abcd')}"]
    )
    assert rows(identify_languages(docs_df, model), "lang_spans.lang") == [(["aa"],)]
    assert rows(
        identify_languages(docs_df, model, switch_penalty=1), "lang_spans.lang"
    ) == [(["aa", "bb", "aa"],)]


def test_edge_case_rows_have_defined_results(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "αβγ",
        "KLM JKL",
        "KLM JKL",
        generate_text(5, 400_000, ALPHABETS["cc"]),
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("aa", "bb", "cc")
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert [(row.lang_pred, round(row.score)) for row in predictions[-4:]] == [
        ("aa", 0),
        ("bb", 1),
        ("bb", 1),
        ("cc", 1),
    ]


def test_model_learns_hundreds_of_languages_within_size_limit(spark):
    # Synthetic languages with disjoint alphabets of six Han characters each.
    alphabets = [
        "".join(chr(0x4E00 + 6 * lang_index + offset) for offset in range(6))
        for lang_index in range(300)
    ]

    def make_corpus(seed):
        labelled = [
            (generate_text(seed, 40, letters), letters) for letters in alphabets
        ]
        return create_local_df(spark, labelled, "text string, lang string")

    model = fit_language_model(make_corpus(1))
    assert (
        sorted(model.languages) == alphabets
        and model.weights[:, :-1].size <= MAX_MODEL_WEIGHTS
    )
    assert identify_languages(make_corpus(2), model).filter(
        "lang_pred = lang and score > 0.9"
    ).count() == len(alphabets)
    with pytest.raises(ValueError, match="more than 299 different labels"):
        fit_language_model(make_corpus(1), max_languages=299)


def test_without_labels_every_text_is_undetermined(spark, tmp_path):
    result = queries.document_languages(
        spark, write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)))
    )
    assert set(rows(result, "lang_pred", "score")) == {("und", 0)}


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 30), f"own{doc_id}") for doc_id in range(30)]
    result = queries.document_languages(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert all((row.lang_pred == f"own{row.doc_id}") != row.held_out for row in result)


def test_accuracy_on_held_out_sample_documents(spark, shop_dir):
    labels_df = queries.read_documents(spark, shop_dir).select("doc_id", "lang")
    held_out_df = (
        queries.document_languages(spark, shop_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98

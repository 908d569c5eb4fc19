"""Span-level language identification for mixed-language text.

A word's script rules out the languages that are not written in it. The remaining languages are scored on the word's
byte n-grams, and Viterbi decoding finds the best labelling of the whole text, with a penalty per language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from changelake.llm.tasks import map_batches, to_valid_utf8, with_batch_columns
from changelake.llm.texts import (
    SPACE_BYTE,
    GOLDEN_RATIO_64,
    LETTER,
    MARK,
    TextBatch,
    sliding_uint64,
    to_list_array,
    find_segment_indices,
    chunk_by_weight,
    to_struct_array,
)
from changelake.llm.viterbi import decode_best_spans

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 codes, so a column with more distinct labels cannot be a language column.
MAX_LANGUAGES = 1 << 13
SWITCH_PENALTY = 12.0

# Unicode blocks of the major scripts. All other letters are grouped into one fallback script.
SCRIPT_RANGES = {
    "latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPTS = len(SCRIPT_RANGES) + 1
# A language uses a script if at least this fraction of its words start with a letter from that script.
MIN_SCRIPT_FRACTION = 0.02

NGRAM_LENGTHS = (2, 3, 4)
# N-gram hash width in bits, reduced if the total weight count across languages would exceed MAX_MODEL_WEIGHTS.
NGRAM_HASH_BITS = 17
MAX_MODEL_WEIGHTS = 1 << 23
# Interpolation weight of the mean distribution across languages, used to smooth unseen n-grams.
SMOOTHING = 0.02

# Scores are log-likelihood ratios quantized to steps of 1/16. Each word's contribution is clipped to the limit.
QUANTIZATION_SCALE = 16
WORD_SCORE_LIMIT = 6.0
EXCLUDED_SCORE = -(1 << 14)
SCORES_PER_BATCH = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending frequency, with ``weights[language, n-gram]`` and ``written_in[script, language]``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: TextBatch) -> np.ndarray:
        """Return a word-by-language score matrix, with a final ``und`` column for scripts that no language uses."""
        allowed = self.written_in[_detect_scripts(words)]
        ngrams, starts = _hash_ngrams(words, self.weights.shape[1] - 1)
        log_likelihood = np.empty(allowed.shape, np.float32)
        for language, weights in enumerate(self.weights):
            log_likelihood[:, language] = np.add.reduceat(
                weights.take(ngrams).mean(axis=0), starts
            )
        best = log_likelihood.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        scores = np.where(
            allowed,
            np.rint(
                QUANTIZATION_SCALE
                * np.clip(log_likelihood - best, -WORD_SCORE_LIMIT, 0)
            ),
            EXCLUDED_SCORE,
        )
        return np.column_stack([scores, allowed.any(axis=1) * EXCLUDED_SCORE]).astype(
            np.int16
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model from per-language n-gram and script counts over all rows that have a text and a label.

    Every label is learned. Weights take half a megabyte per language and at most 32 MB in total, regardless of corpus
    size. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels, rather than dropping some.
    """
    labelled_df = docs.select(
        to_valid_utf8(text).alias("text"), to_valid_utf8(lang).alias("lang")
    )
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    top_languages_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
    )
    languages = [row.lang for row in top_languages_df.collect()]
    if len(languages) > max_languages:
        raise ValueError(
            f"column {lang} has more than {max_languages} different labels"
        )
    language_ids = {name: language_id for language_id, name in enumerate(languages)}
    num_buckets = min(
        1 << NGRAM_HASH_BITS, MAX_MODEL_WEIGHTS >> (len(languages) - 1).bit_length()
    )

    def count_partition_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros((len(languages), num_buckets + 1 + SCRIPTS))
        for batch in batches:
            for name in batch["lang"].unique().to_pylist():
                texts = TextBatch.of(
                    batch["text"].filter(pc.equal(batch["lang"], name))
                )
                counts[language_ids[name]] += _count_features(texts, num_buckets)
        for language_id, feature_counts in enumerate(counts):
            features = np.flatnonzero(feature_counts)
            yield np.full(len(features), language_id), features, feature_counts[
                features
            ]

    partial_counts_df = map_batches(
        labelled_df, count_partition_features, "language int, feature int, n double"
    )
    totals = (
        partial_counts_df.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), num_buckets + 1 + SCRIPTS))
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    has_words = counts.any(axis=1)
    return _build_model(
        [name for name, seen in zip(languages, has_words, strict=True) if seen],
        counts[has_words],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``lang_spans``, the ``(start, end, lang)`` of each single-language span.

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by training frequency.
    ``score`` is its fraction of the letters times its posterior probability on its spans. Offsets are in code points.
    Words in a script that no language uses form ``und`` spans; a text with only such words gets the most frequent
    language and score 0. Null texts, texts without letters, and all texts if the model has no languages get
    ``und`` and 0. Texts are never truncated. Rows are processed independently, and existing columns are preserved
    unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(QUANTIZATION_SCALE * switch_penalty)
    chunk_bytes = SCORES_PER_BATCH // (len(model.languages) + 1)

    def predict_batch(column: pa.Array) -> list[pa.Array]:
        chunks = chunk_by_weight(TextBatch.of(column).sizes, chunk_bytes)
        results = [
            _predict_languages(
                broadcast_model.value, TextBatch.of(column[chunk]), penalty
            )
            for chunk in chunks
        ]
        return [pa.concat_arrays(arrays) for arrays in zip(*results, strict=True)]

    schema = "lang_pred string, score double, lang_spans array<struct<start long, end long, lang string>>"
    return with_batch_columns(docs, to_valid_utf8(text), predict_batch, schema)


def _predict_languages(
    model: LanguageModel, texts: TextBatch, penalty: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    char_classes = texts.classes()
    words, positions = texts.runs(char_classes >= MARK)
    vocabulary, inverse = words.distinct()
    scores = model.word_scores(vocabulary).take(inverse, axis=0)
    first_word_indices = np.searchsorted(positions, texts.offsets)
    starts, labels = decode_best_spans(scores, first_word_indices, penalty)
    ends = np.append(starts, len(words))[1:]
    rows = find_segment_indices(first_word_indices, starts)

    undetermined_id = len(model.languages)
    letter_counts = np.zeros((len(texts), undetermined_id + 1))
    np.add.at(
        letter_counts,
        (rows, labels),
        np.diff(words.in_characters(words.offsets[np.append(starts, len(words))])),
    )
    letter_fractions = letter_counts / np.maximum(
        letter_counts.sum(axis=1, keepdims=True), 1
    )
    letter_fractions[:, undetermined_id] = 0
    predictions = letter_fractions.argmax(axis=1)
    log_likelihood = np.zeros(letter_counts.shape)
    matches_prediction = labels == predictions[rows]
    np.add.at(
        log_likelihood,
        rows[matches_prediction],
        np.add.reduceat(scores, starts, dtype=np.int64)[matches_prediction]
        / QUANTIZATION_SCALE,
    )
    odds = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    confidence = (letter_fractions * odds / odds.sum(axis=1, keepdims=True))[
        np.arange(len(texts)), predictions
    ]

    has_letters = np.logical_or.reduceat(
        np.append(char_classes == LETTER, False), texts.offsets
    )[:-1] & (texts.sizes > 0)
    names = pa.array([*model.languages, UNDETERMINED])
    byte_offsets = np.stack(
        [texts.offsets[rows], positions[starts], (positions + words.sizes)[ends - 1]]
    )
    text_start, start, end = texts.in_characters(byte_offsets)
    spans = to_struct_array(
        start=start - text_start, end=end - text_start, lang=names.take(labels)
    ).filter(has_letters[rows])
    return (
        names.take(np.where(has_letters, predictions, undetermined_id)),
        pa.array(confidence * has_letters),
        to_list_array(spans, rows[has_letters[rows]], len(texts)),
    )


def _count_features(texts: TextBatch, num_buckets: int) -> np.ndarray:
    """Return the count for each n-gram bucket, followed by the padding count and the word count per script."""
    words, inverse = texts.runs(texts.classes() >= MARK)[0].distinct()
    word_counts = np.bincount(inverse)
    ngrams, starts = _hash_ngrams(words, num_buckets)
    weights = np.tile(
        np.repeat(word_counts, np.diff(starts, append=ngrams.shape[1])), len(ngrams)
    )
    ngram_counts = np.bincount(ngrams.ravel(), weights, num_buckets + 1)
    return np.concatenate(
        [ngram_counts, np.bincount(_detect_scripts(words), word_counts, SCRIPTS)]
    )


def _build_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    ngram_counts = counts[:, : -SCRIPTS - 1]
    script_counts = counts[:, -SCRIPTS:]
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = ngram_probs.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(
        ngram_probs, background, out=np.ones_like(ngram_probs), where=background > 0
    )
    weights = np.pad(
        np.log((1 - SMOOTHING) * ratios + SMOOTHING), ((0, 0), (0, 1))
    ).astype(np.float32)
    return LanguageModel(
        tuple(languages),
        weights,
        (
            script_counts
            >= MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True)
        ).T,
    )


def _hash_ngrams(words: TextBatch, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes of the lower-cased, space-padded words by length and position, and each word's offset.

    Hashes are less than ``num_buckets``, a power of two. ``num_buckets`` itself is the padding index, which has zero
    weight and replaces any n-gram that would cross into the next word.
    """
    lowered = words.lowered()
    space_offsets = lowered.offsets + np.arange(len(words) + 1)
    windows = sliding_uint64(np.insert(lowered.data, lowered.offsets, SPACE_BYTE))[
        : space_offsets[-1]
    ].copy()
    remaining_bytes = (
        np.repeat(space_offsets[1:], np.diff(space_offsets))
        - np.arange(space_offsets[-1])
        + 1
    )
    ngrams = np.empty((len(NGRAM_LENGTHS), len(windows)), np.int64)
    for row, length in zip(ngrams, NGRAM_LENGTHS, strict=True):
        row[:] = (
            windows & (1 << 8 * length) - 1
        ) * GOLDEN_RATIO_64 >> 65 - num_buckets.bit_length()
        row[remaining_bytes < length] = num_buckets
    return ngrams, space_offsets[:-1]


def _detect_scripts(words: TextBatch) -> np.ndarray:
    """Return the script index of each word's first letter."""
    blocks = [
        (*block, script)
        for script, blocks in enumerate(SCRIPT_RANGES.values())
        for block in blocks
    ]
    block_starts, block_ends, scripts = np.array(sorted(blocks)).T
    code_points = words.code_points(words.offsets[:-1])
    block = find_segment_indices(block_starts, code_points)
    return np.where(code_points <= block_ends[block], scripts[block], SCRIPTS - 1)

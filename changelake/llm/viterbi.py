"""Viterbi decoding of word sequences with a constant penalty for every label change."""

import numpy as np

BLOCK_WORDS = 64


def decode_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the label of every span on the best paths, sorted by position.

    ``scores[word, label]`` holds integer scores for concatenated sequences; sequence ``i`` contains the words from
    ``offsets[i]`` up to ``offsets[i + 1]``. Ties favour keeping the current label, then the lowest label.
    """
    non_empty = np.diff(offsets) > 0
    first_word = offsets[:-1][non_empty]
    last_word = offsets[1:][non_empty] - 1
    is_sequence_end = np.zeros(len(scores), bool)
    is_sequence_end[last_word] = True
    deficits = _forward_pass(scores, is_sequence_end, penalty)
    # A path with a given label at word w + 1 switched to it there if the label's deficit at w exceeded the penalty.
    is_boundary = (deficits > penalty) | is_sequence_end
    backpointers = np.maximum.accumulate(
        is_boundary * np.arange(1, len(scores) + 1, dtype=np.int32), axis=1
    )

    starts = [np.empty(0, np.int64)]
    labels = [np.empty(0, np.int64)]
    while len(last_word):
        labels.append(deficits[:, last_word].argmin(axis=0))
        starts.append(
            np.where(
                last_word > first_word,
                backpointers[labels[-1], last_word - 1],
                first_word,
            )
        )
        unfinished = starts[-1] > first_word
        first_word = first_word[unfinished]
        last_word = starts[-1][unfinished] - 1
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _forward_pass(
    scores: np.ndarray, is_sequence_end: np.ndarray, penalty: int
) -> np.ndarray:
    """Return ``deficits[label, word]``, the score gap between the best path and the best one ending in that label.

    All word blocks are processed in parallel, each from a speculative initial state. Blocks whose initial state was
    wrong are recomputed until convergence, so the result is exact. Two passes usually suffice, because carried
    deficits are capped at the penalty and the initial state's effect fades quickly (Maleki, Musuvathi and
    Mytkowicz, 2014).
    """
    n_words, n_labels = scores.shape
    n_blocks = -(-n_words // BLOCK_WORDS)
    padding = n_blocks * BLOCK_WORDS - n_words
    scores = np.pad(scores, ((0, padding), (0, 0))).reshape(
        n_blocks, BLOCK_WORDS, n_labels
    )
    max_deficits = np.pad(
        np.where(is_sequence_end, 0, penalty).astype(np.int32), (0, padding)
    ).reshape(n_blocks, BLOCK_WORDS)
    deficits = np.empty((n_labels, n_blocks, BLOCK_WORDS), np.int32)
    initial_states = np.zeros((n_labels, n_blocks + 1), np.int32)

    stale = np.arange(n_blocks)
    while len(stale):
        steps = scores[stale].transpose(1, 2, 0).astype(np.int32, order="C")
        state = initial_states[:, stale]
        for step, max_deficit in zip(steps, max_deficits[stale].T, strict=True):
            np.subtract(state, step, out=step)
            step -= step.min(axis=0)
            state = np.minimum(step, max_deficit)
        deficits[:, stale] = steps.transpose(1, 2, 0)
        changed = (initial_states[:, stale + 1] != state).any(axis=0)
        initial_states[:, stale + 1] = state
        stale = stale[changed & (stale + 1 < n_blocks)] + 1
    return deficits.reshape(n_labels, n_blocks * BLOCK_WORDS)[:, :n_words]

"""Exchange clustering of words (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

Words are moved between classes to increase the likelihood of a class bigram model. Two classes
are fixed: one for the end-of-text marker and one for all words too rare to cluster.
"""

import numpy as np

END_CLASS, RARE_CLASS = 0, 1
NUM_FIXED_CLASSES = 2


def run_exchange_clustering(
    bigrams: np.ndarray, num_classes: int, sweeps: int = 8
) -> np.ndarray:
    """Return the class assignment of each word, given a matrix of word bigram counts.

    The first two words represent the fixed classes; the rest are in descending frequency order.
    Each sweep greedily moves one word at a time to the class that maximizes the likelihood.
    """
    movable_indices = np.arange(len(bigrams) - NUM_FIXED_CLASSES)
    initial_classes = NUM_FIXED_CLASSES + movable_indices % (
        num_classes - NUM_FIXED_CLASSES
    )
    assignments = np.append([END_CLASS, RARE_CLASS], initial_classes)
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)
    for _ in range(sweeps):
        previous_assignments = assignments.copy()
        for word in NUM_FIXED_CLASSES + movable_indices:
            _reassign_word(word, bigrams, assignments, class_bigrams)
        if np.array_equal(previous_assignments, assignments):
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    flat_indices = (assignments[:, None] * num_classes + assignments).ravel()
    return np.bincount(flat_indices, bigrams.ravel(), num_classes**2).reshape(
        num_classes, num_classes
    )


def find_best_classes(
    left_counts: np.ndarray, right_counts: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Return the best class for each rare-class word using one vectorized exchange step.

    ``left_counts`` and ``right_counts`` count each word's neighbours by class. Moving a rare word
    barely changes ``class_bigrams``, so the gain is approximated as linear in the word's counts.
    """
    class_counts = class_bigrams.sum(axis=0)
    pmi = np.log(
        (class_bigrams + 1)
        / (np.outer(class_counts, class_counts) / max(class_counts.sum(), 1) + 1)
    )
    gains = left_counts @ pmi + right_counts @ pmi.T
    return RARE_CLASS + gains[:, RARE_CLASS:].argmax(axis=1)


def _reassign_word(
    word: int, bigrams: np.ndarray, assignments: np.ndarray, class_bigrams: np.ndarray
) -> None:
    current_class = assignments[word]
    self_bigram_count = bigrams[word, word]
    right_counts = np.bincount(assignments, bigrams[word], len(class_bigrams))
    left_counts = np.bincount(assignments, bigrams[:, word], len(class_bigrams))
    word_count = right_counts.sum()
    right_counts[current_class] -= self_bigram_count
    left_counts[current_class] -= self_bigram_count

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * right_counts
        class_bigrams[:, class_id] += sign * left_counts
        class_bigrams[class_id, class_id] += sign * self_bigram_count

    update_counts(current_class, -1)
    row_gains = _n_log_n_delta(class_bigrams, right_counts)
    column_gains = _n_log_n_delta(class_bigrams.T, left_counts)
    diagonal = class_bigrams.diagonal()
    gains = (
        (row_gains + column_gains).sum(axis=1)
        - (row_gains + column_gains).diagonal()
        + _n_log_n_delta(diagonal, right_counts + left_counts + self_bigram_count)
        - 2 * _n_log_n_delta(class_bigrams.sum(axis=1) + left_counts, word_count)
    )
    best_class = NUM_FIXED_CLASSES + gains[NUM_FIXED_CLASSES:].argmax()
    assignments[word] = (
        best_class if gains[best_class] > gains[current_class] + 1e-6 else current_class
    )
    update_counts(assignments[word], 1)


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when ``increments`` is added to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )

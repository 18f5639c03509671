"""NumPy kernels for a hashed maximum-entropy model with a class-factored softmax.

An outcome is one of ``WIDTH`` members of one of ``WIDTH`` classes (Goodman, 2001), so predicting
it takes two small softmaxes. Each history feature hashes to a row of ``WIDTH`` weights, and a
batch of tokens is represented by the indices of the rows it uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 16
OUTCOMES = WIDTH * WIDTH
# Lookback distances per feature template: a bigram, a trigram and two skip-bigrams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

BATCH_TOKENS = 5_000
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_ROW = np.dtype((np.void, 4 * WIDTH))
_PAIRS = np.arange(BATCH_TOKENS * WIDTH // 2).reshape(BATCH_TOKENS, -1)


def zero_weights(table_bits: int) -> np.ndarray:
    """Return zero weights indexed by level (class, then member), template, hashed row and label."""
    return np.zeros((2, len(TEMPLATES), 1 << table_bits, WIDTH), np.float32)


def working_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy with cache-line-aligned rows for fast gather and scatter.

    The copy also uses NumPy's canonical ``float32`` dtype. An unpickled array's dtype is equal
    but not identical to it, which makes ``np.add.at`` fall back to a much slower path.
    """
    buffer = np.empty(table.size + WIDTH, np.float32)
    start = -buffer.ctypes.data % _ROW.itemsize // buffer.itemsize
    aligned = buffer[start : start + table.size].reshape(table.shape)
    aligned[...] = table
    return aligned


def history_features(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the symbols preceding each token in its text, per template. Symbols must be positive."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    lagged = np.empty(len(symbols), np.uint64)
    features = np.zeros((len(TEMPLATES), len(symbols)), np.uint64)
    for feature, distances in zip(features, TEMPLATES):
        for distance in distances:
            lagged[distance:] = symbols[:-distance]
            for position in range(distance):
                lagged[starts[lengths > position] + position] = 0
            feature += lagged
            feature *= _MIXER
            feature ^= np.right_shift(feature, np.uint64(29), out=lagged)
    return features


def _iter_softmax_batches(
    weights: np.ndarray, masses: np.ndarray, features: np.ndarray, outcomes: np.ndarray
) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the weight row indices, true labels and probabilities for each batch and level.

    With zero weights, probabilities equal the normalized ``masses``. The probability buffer is
    overwritten on the next iteration.
    """
    prior_probs = masses.reshape(WIDTH, WIDTH) / masses.sum()
    with np.errstate(divide="ignore"):
        class_prior = np.log([prior_probs.sum(axis=1)]).astype(np.float32)
        member_prior = np.log(prior_probs).astype(np.float32)
    shift = np.uint64(65 - weights.shape[-2].bit_length())
    buffers = working_copy(np.zeros((2, BATCH_TOKENS, WIDTH), np.float32))
    for start in range(0, len(outcomes), BATCH_TOKENS):
        batch = slice(start, start + BATCH_TOKENS)
        classes = outcomes[batch] // WIDTH
        members = outcomes[batch] - classes * WIDTH
        levels = (class_prior, np.zeros_like(classes), classes), (
            member_prior,
            classes,
            members,
        )
        for level, (prior, parents, labels) in enumerate(levels):
            hashed = (features[:, batch] + parents.astype(np.uint64)) * _MIXER
            rows = (hashed >> shift).view(np.int64)
            logits, gathered = buffers[:, : len(labels)]
            weights[level, 0].take(rows[0], axis=0, out=logits, mode="clip")
            for table, row_ids in zip(weights[level, 1:], rows[1:]):
                logits += table.take(row_ids, axis=0, out=gathered, mode="clip")
            logits += prior.take(parents, axis=0, out=gathered, mode="clip")
            scores = gathered.reshape(WIDTH, -1)
            scores[...] = logits.T
            scores -= scores.max(axis=0)
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=0)
            yield batch, level, rows, labels, scores


def log10_probabilities(
    weights: np.ndarray, masses: np.ndarray, features: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Return the model's log10 probability of each outcome, given its features."""
    log_probs = np.zeros(len(outcomes))
    for batch, _, _, labels, probs in _iter_softmax_batches(
        weights, masses, features, outcomes
    ):
        label_probs = probs[labels, np.arange(len(labels))]
        log_probs[batch] += np.log10(np.maximum(label_probs, np.finfo(np.float32).tiny))
    return log_probs


def ascend(
    weights: np.ndarray,
    accumulators: np.ndarray,
    masses: np.ndarray,
    features: np.ndarray,
    outcomes: np.ndarray,
) -> None:
    """Run one gradient ascent step per batch, updating ``weights`` and ``accumulators`` in place.

    The log-likelihood gradient is observed minus expected counts. As in AdaGrad, a weight's step
    size decays as curvature adds up in ``accumulators``. All templates correct the same error
    simultaneously, so each takes only a fraction of a Newton step.
    """
    buffers = working_copy(np.zeros((4, BATCH_TOKENS, WIDTH), np.float32))
    for _, level, rows, labels, probs in _iter_softmax_batches(
        weights, masses, features, outcomes
    ):
        # Halve the observed and expected counts so that their sum is the curvature.
        half_probs = np.multiply(
            probs.T, np.float32(0.5), out=buffers[0, : len(labels)]
        )
        templates = zip(
            weights[level], accumulators[level], *_group_by_row(rows, weights.shape[-2])
        )
        # Iterate in reverse because the last template's weights are still in the CPU cache.
        for table, accumulator, row_ids, tokens, is_first, group_ids in reversed(
            list(templates)
        ):
            (first_idx,), (dup_idx,) = is_first.nonzero(), (~is_first).nonzero()
            unique_rows = row_ids.take(first_idx).astype(np.int64)
            expected, observed, step = buffers[1:, : len(first_idx)]

            half_probs.take(tokens.take(first_idx), axis=0, out=expected, mode="clip")
            dup_probs = half_probs.take(
                tokens.take(dup_idx), 0, buffers[2, : len(dup_idx)], mode="clip"
            )
            _scatter_add_rows(expected, group_ids.take(dup_idx), dup_probs)
            observed.fill(0)
            np.add.at(
                observed.ravel(),
                group_ids * WIDTH + labels.take(tokens),
                np.float32(0.5),
            )

            np.subtract(observed, expected, out=step)
            curvature = np.add(observed, expected, out=observed)
            old_acc = accumulator.take(unique_rows, axis=0, out=expected, mode="clip")
            new_acc = np.add(
                old_acc, curvature, out=probs.reshape(-1, WIDTH)[: len(first_idx)]
            )
            accumulator.view(_ROW).put(unique_rows, new_acc.view(_ROW), mode="clip")
            curvature *= len(TEMPLATES)
            step /= np.add(old_acc, curvature, out=old_acc)
            step *= 2
            step += table.take(unique_rows, axis=0, out=old_acc, mode="clip")
            table.view(_ROW).put(unique_rows, step.view(_ROW), mode="clip")


def _group_by_row(rows: np.ndarray, table_rows: int) -> tuple[np.ndarray, ...]:
    """Group each template's tokens by weight row using a stable sort.

    Return the sorted rows, the token indices, a first-in-group mask and the group ids.
    """
    bits = rows.shape[1].bit_length()
    keys = rows.astype(np.uint32 if table_rows << bits <= 1 << 32 else np.uint64)
    keys <<= bits
    keys |= np.arange(rows.shape[1], dtype=keys.dtype)
    keys.sort()
    tokens = (keys & (1 << bits) - 1).astype(np.int64)
    keys >>= bits
    is_first = np.ones(keys.shape, bool)
    np.not_equal(keys[:, 1:], keys[:, :-1], out=is_first[:, 1:])
    return keys, tokens, is_first, is_first.cumsum(axis=1) - 1


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` to ``totals`` at ``indices``, using a complex view to add two floats at once."""
    flat_indices = _PAIRS.take(indices, axis=0, mode="clip").ravel()
    np.add.at(
        totals.view(np.complex64).ravel(), flat_indices, rows.view(np.complex64).ravel()
    )

"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of n-gram hashes.

Each n-gram is a row of code points: the context followed by the predicted character.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from matchframe.llm.batches import lengths_to_offsets

# Approximate number of Unicode letters. Unseen characters share the remaining probability mass uniformly.
ALPHABET_SIZE = 2**17
_CHUNK_CHARS = 2**21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bit costs are summed in fixed point with this step, so a text's total doesn't depend on chunk boundaries.
_BIT_STEP = 2.0**-20


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Chunk:
    """Dictionary-encoded n-grams of a batch of passages: distinct ``grams``, indexed per position by ``uses``.

    Passage ``i`` comes from text ``owners[i]``, and its positions begin at offset ``starts[i]``.
    """

    owners: list[int]
    starts: np.ndarray
    grams: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, text_indices: list[int], passages: list[str], order: int) -> "Chunk":
        lengths = np.array([len(passage) for passage in passages])
        windows = sliding_window_view(
            np.frombuffer("".join(passages).encode("utf-32-le"), np.uint32), order
        )
        within_passage = np.ones(len(windows), bool)
        within_passage[np.cumsum(lengths)[:-1, None] - np.arange(1, order)] = False
        encoded = pa.array(_hash_ngrams(windows)[within_passage]).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        window_indices = np.empty(len(encoded.dictionary), np.int64)
        window_indices[ngram_indices] = np.flatnonzero(within_passage)
        return cls(
            text_indices,
            lengths_to_offsets(lengths - order + 1)[:-1],
            windows[window_indices],
            ngram_indices,
        )


def iter_ngram_chunks(texts: Iterable[str], order: int) -> Iterator[Chunk]:
    """Yield bounded-size chunks with one n-gram per character, plus one for the end of each text."""
    text_indices, passages, size = [], [], 0
    for text_idx, text in enumerate(texts):
        padded = " " * (order - 1) + text + " "
        for start in range(0, len(text) + 1, _CHUNK_CHARS):
            text_indices.append(text_idx)
            passages.append(padded[start : start + _CHUNK_CHARS + order - 1])
            size += len(passages[-1])
            if size >= _CHUNK_CHARS:
                yield Chunk.of(text_indices, passages, order)
                text_indices, passages, size = [], [], 0
    if passages:
        yield Chunk.of(text_indices, passages, order)


@dataclass(frozen=True)
class _SortedTable:
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: Sequence[tuple[_SortedTable, _SortedTable]]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model to distinct n-grams. Lower orders use continuation counts (distinct preceding characters)."""
        levels = []
        while ngrams.shape[1]:
            n1, n2 = (counts == 1).sum(), (counts == 2).sum()
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_indices = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            keys = _hash_ngrams(ngrams)
            sort_order = keys.argsort()
            discounted = _SortedTable(
                keys[sort_order],
                ((counts - discount) / totals[context_indices])[sort_order],
            )
            levels.append(
                (
                    discounted,
                    _SortedTable(
                        contexts, discount * np.bincount(context_indices) / totals
                    ),
                )
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(levels[::-1])

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (discounted, backoff_weights) in enumerate(self.levels, start=1):
            suffixes = ngrams[:, -order:]
            probs = (
                discounted.get(_hash_ngrams(suffixes), 0.0)
                + backoff_weights.get(_hash_ngrams(suffixes[:, :-1]), 1.0) * probs
            )
        return probs


def cross_entropies(models: Sequence[KneserNey], texts: Sequence[str]) -> np.ndarray:
    """Return cross-entropies in bits per character, with one row per text and one column per model."""
    totals = np.zeros((len(texts), len(models)), np.int64)
    for chunk in iter_ngram_chunks(texts, len(models[0].levels)):
        for model_idx, model in enumerate(models):
            costs = np.rint(
                -np.log2(model.probabilities(chunk.grams)) / _BIT_STEP
            ).astype(np.int64)
            np.add.at(
                totals[:, model_idx],
                chunk.owners,
                np.add.reduceat(costs.take(chunk.uses), chunk.starts),
            )
    return totals * _BIT_STEP / np.array([len(text) + 1 for text in texts])[:, None]

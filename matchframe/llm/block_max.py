"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from matchframe.llm.batches import lengths_to_offsets, run_starts

# A sparse vector: term ids in ascending order and their positive weights.
Vector = tuple[np.ndarray, np.ndarray]

BLOCK_SIZE = 64
# Number of blocks to score before pruning starts.
_INITIAL_BLOCKS = 4


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices in the selected ranges, and the length of each range."""
    starts = offsets[range_ids]
    lengths = offsets[range_ids + 1] - offsets[range_ids]
    return (
        np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
        + np.arange(lengths.sum()),
        lengths,
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with postings sorted by term and example id, and split into runs at example block boundaries.

    Each run stores its maximum weight, which gives an upper bound on the score of any example in a block. A search
    scores the blocks with the highest bounds first, then prunes those that can't reach the current top k.
    """

    term_runs: np.ndarray
    run_postings: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    size: int

    @classmethod
    def build(
        cls, vectors: Sequence[Vector], n_terms: int, block_size: int = BLOCK_SIZE
    ) -> "BlockMaxIndex":
        terms = np.concatenate(
            [np.empty(0, np.int64), *[terms for terms, _ in vectors]]
        )
        weights = np.concatenate([np.empty(0), *[weights for _, weights in vectors]])
        example_ids = np.repeat(
            np.arange(len(vectors)),
            np.array([len(terms) for terms, _ in vectors], np.int64),
        )
        order = terms.argsort(kind="stable")
        terms, example_ids, weights = terms[order], example_ids[order], weights[order]
        block_ids = example_ids // block_size
        starts = run_starts(terms * len(vectors) + block_ids)
        term_runs = terms[starts].searchsorted(np.arange(n_terms + 1))
        max_weights = np.maximum.reduceat(weights, starts)
        return cls(
            term_runs,
            np.append(starts, len(terms)),
            block_ids[starts],
            max_weights,
            example_ids,
            weights,
            len(vectors),
        )

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples by positive dot product, breaking ties by lowest id."""
        run_ids, runs_per_term = _expand_ranges(self.term_runs, query[0])
        query_weights = np.repeat(query[1], runs_per_term)
        block_ids = self.run_blocks[run_ids]
        upper_bounds = np.bincount(block_ids, query_weights * self.run_maxima[run_ids])

        def score_blocks(block_mask: np.ndarray) -> np.ndarray:
            run_mask = block_mask[block_ids]
            postings, postings_per_run = _expand_ranges(
                self.run_postings, run_ids[run_mask]
            )
            partial_scores = self.weights[postings] * np.repeat(
                query_weights[run_mask], postings_per_run
            )
            return np.bincount(
                self.examples[postings], partial_scores, self.size
            ).astype(float)

        initial_mask = upper_bounds >= _nth_largest(upper_bounds, _INITIAL_BLOCKS)
        scores = score_blocks(initial_mask)
        scores += score_blocks(
            ~initial_mask & (upper_bounds >= _nth_largest(scores, k))
        )
        top_ids = np.flatnonzero((scores > 0) & (scores >= _nth_largest(scores, k)))
        top_ids = top_ids[(-scores[top_ids]).argsort(kind="stable")[:k]]
        return top_ids, scores[top_ids]


def _nth_largest(values: np.ndarray, rank: int) -> float:
    return np.sort(values)[-rank] if rank <= len(values) else 0.0

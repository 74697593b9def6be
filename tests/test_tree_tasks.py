"""Test per-task operations on binned games against naive implementations, using synthetic trees and games."""

import pickle
from unittest.mock import patch

import numpy as np
import pytest

from matchframe.models import tree_tasks
from matchframe.models.tree_tasks import (
    NUM_BINS,
    NODE_DTYPE,
    Frontier,
    BinnedGames,
    BaggingSample,
)

NUM_FEATURES = 5


def make_random_tree(rng, depth: int) -> np.ndarray:
    nodes = [[0, NUM_BINS, 0, 0, rng.normal(), 0]]
    for node_idx, node in enumerate(nodes):
        if node[3] < depth and (node_idx % 2 == 0 or rng.random() < 0.6):
            node[:3] = (
                rng.integers(NUM_FEATURES),
                rng.integers(NUM_BINS - 1),
                len(nodes),
            )
            nodes += [
                [0, NUM_BINS, len(nodes) + side, node[3] + 1, rng.normal(), 0]
                for side in range(2)
            ]
    return np.array(list(map(tuple, nodes)), NODE_DTYPE)


def traverse_tree(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], int)
    row_indices = np.arange(bins.shape[1])
    for _ in range(tree["depth"].max()):
        nodes = tree["left"][nodes] + (
            bins[tree["feature"][nodes], row_indices] > tree["last_bin"][nodes]
        )
    return nodes


@pytest.mark.parametrize("count", [0, 1, 1003])
def test_bitset_predictions_match_naive_traversal(count):
    rng = np.random.default_rng(count)
    bins = rng.integers(NUM_BINS, size=(NUM_FEATURES, count), dtype="u1")
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 3, 8, 9, 12)]
    expected = sum(tree["value"][traverse_tree(tree, bins)] for tree in trees)
    assert np.array_equal(
        tree_tasks.sum_tree_predictions(trees, BinnedGames(bins)), expected
    )


@pytest.mark.parametrize("is_whole", [True, False])
@pytest.mark.parametrize(
    "depth, tried",
    [(0, NUM_FEATURES), (3, NUM_FEATURES), (9, NUM_FEATURES), (3, 2), (10, 2)],
)
def test_packed_integer_and_feature_pair_histograms_match_naive_sums(
    depth, tried, is_whole
):
    rng = np.random.default_rng(depth)
    count = 40_001
    sample = BaggingSample(0x9E3779B97F4A7C15, None, True, 1.0)
    tree = make_random_tree(rng, depth)
    bins = rng.integers(NUM_BINS, size=(NUM_FEATURES, count), dtype="u1")
    keys = rng.integers(2**64, size=count, dtype="u8")
    labels = rng.integers(-5, 5, size=count) / (2 - is_whole)
    nodes = np.flatnonzero(tree["depth"] == depth)
    features = np.array([np.sort(rng.permutation(NUM_FEATURES)[:tried]) for _ in nodes])
    frontier = Frontier(
        tree, nodes[0], features, np.arange(len(nodes)), None, sample, 1, 0.0
    )
    actual = frontier.empty_histogram(is_whole)
    block = {"keys": keys, "bins": bins, "games": BinnedGames(bins)}
    frontier.tally(actual, block, tree_tasks.to_cell_increments(labels, is_whole))

    expected = np.zeros((tried, len(nodes), NUM_BINS), complex)
    leaves = traverse_tree(tree, bins)
    increments = sample.weights(keys) * (1 + 1j * labels)
    for (slot, feature_pos), feature in np.ndenumerate(features):
        np.add.at(
            expected[feature_pos, slot],
            bins[feature, leaves == nodes[slot]],
            increments[leaves == nodes[slot]],
        )
    assert np.array_equal(
        tree_tasks.compact_histogram(actual), expected.reshape(tried, -1)
    )


@pytest.mark.parametrize(
    "label, fits", [(-7.0, True), (0.5, False), (1e9, False), (np.nan, False)]
)
def test_packed_sums_require_small_integer_labels(label, fits):
    assert (
        tree_tasks.can_pack_integer_sums([{"labels": np.array([1.0, label])}]) is fits
    )


def test_best_splits_identifies_smaller_child():
    histogram = np.zeros((1, 2, NUM_BINS), complex)
    histogram[0, :, :2] = [[90, 10 + 10j], [10, 90 + 90j]]
    frontier = Frontier(
        np.zeros(3, NODE_DTYPE),
        1,
        np.zeros((2, 1), int),
        np.arange(2),
        None,
        None,
        1,
        0.0,
    )
    assert frontier.best_splits(histogram.reshape(1, -1))["smaller"].tolist() == [1, 0]


@pytest.mark.parametrize(
    "games, goals, most_bytes",
    [(0, 0, 1), (50, 3, 2), (9000, 3, 4), (50, -3, 5), (2**28, 7, 8)],
)
def test_histogram_serialization_is_lossless_and_compact(games, goals, most_bytes):
    counts = np.random.default_rng(0).integers(
        games + 1, size=(NUM_FEATURES, 64 * NUM_BINS)
    )
    serialized = pickle.dumps(
        tree_tasks.pack_histogram((counts * goals << 32) + counts)
    )
    assert np.array_equal(
        tree_tasks.unpack_histogram(pickle.loads(serialized)), counts * (1 + 1j * goals)
    )
    assert len(serialized) < most_bytes * counts.size + 1000


def compute_root_histograms(
    labels: np.ndarray, subset_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root histograms for integer labels from ``Frontier.tally`` and from a naive reference loop."""
    bins = np.random.default_rng(0).integers(
        NUM_BINS, size=(NUM_FEATURES, len(labels)), dtype="u1"
    )
    tree = np.array([(0, NUM_BINS, 0, 0, 0, 0)], NODE_DTYPE)
    sample = BaggingSample(1, None, False, 1.0)
    frontier = Frontier(
        tree, 0, np.arange(subset_size)[None], np.arange(1), None, sample, 1, 0.0
    )
    actual = frontier.empty_histogram(True)
    increments = tree_tasks.to_cell_increments(labels, True)
    frontier.tally(
        actual,
        {"keys": np.zeros(len(labels), "u8"), "bins": bins, "games": BinnedGames(bins)},
        increments,
    )
    return actual, np.array(
        [
            [increments[row == i].sum() for i in range(NUM_BINS)]
            for row in bins[:subset_size]
        ]
    )


@pytest.mark.parametrize("label, bincounts", [(3.0, 3), (-3.0, 3), (100_001.0, 0)])
def test_integer_labels_are_summed_as_doubles_only_when_exact(label, bincounts):
    with patch.object(np, "bincount", wraps=np.bincount) as bincount:
        actual, expected = compute_root_histograms(np.full(2001, label), NUM_FEATURES)
    assert np.array_equal(actual, expected) and bincount.call_count == bincounts


def test_small_counts_serialize_to_less_than_one_byte_each():
    counts = np.random.default_rng(0).poisson(5, size=(NUM_FEATURES, 64 * NUM_BINS))
    serialized = pickle.dumps(tree_tasks.pack_histogram((counts << 32) + counts))
    assert np.array_equal(
        tree_tasks.unpack_histogram(pickle.loads(serialized)), counts * (1 + 1j)
    )
    assert len(serialized) < counts.size


@pytest.mark.parametrize(
    "label, tried, bincounts",
    [(1.0, 4, 2), (1.0, 3, 2), (1.0, 1, 1), (100_001.0, 4, 0)],
)
def test_sampled_features_are_aggregated_in_pairs_over_full_block(
    label, tried, bincounts
):
    with patch.object(np, "bincount", wraps=np.bincount) as bincount:
        actual, expected = compute_root_histograms(np.full(20_001, label), tried)
    assert np.array_equal(actual, expected) and bincount.call_count == bincounts

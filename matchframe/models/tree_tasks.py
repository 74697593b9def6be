"""Executor-side routines that :mod:`binned_trees` uses to train trees on blocks of binned games.

A block's ``bins`` have a row per feature and a column per game; a task also stores them wrapped as ``games``. Histogram
cells are complex numbers, with the sum of weights as the real part and the sum of weighted targets as the imaginary
part, so one addition updates both. For integer targets, a task packs both sums into the halves of one integer instead.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32
# A tree is an array of nodes. Games with a bin up to ``last_bin`` go to ``left``, the others to ``left + 1``.
# A leaf points to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("last_bin", "u1"),
        ("left", "i4"),
        ("depth", "u1"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
# ``sides`` holds the values of both children, and ``smaller`` is the index of the child with fewer games.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("last_bin", "u1"),
        ("value", "f8"),
        ("gain", "f8"),
        ("sides", "f8", 2),
        ("smaller", "u1"),
    ]
)
# Inverse CDF lookup table for Poisson(1) with 2^16 entries: how often a game appears in a bootstrap sample.
_POISSON = np.searchsorted(
    np.cumsum(1 / np.cumprod([np.e, *range(1, 12)])), (np.arange(2**16) + 0.5) / 2**16
)
_POISSON = _POISSON.astype("u1")
_MIN_IN_BAG_DRAW = int(np.count_nonzero(_POISSON == 0))
# A decision path through this many levels fits in a byte. Deeper down, a bitset per node costs more than traversal.
_TOP_LEVELS = 6
# Sized so that a chunk's intermediate arrays fit in a core's cache.
_GAMES_PER_CHUNK = 16_384

# Per game: its column index, its node's slot (index among the tallied nodes) and its histogram cell increment.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]
# A histogram serialized for the shuffle: either its cells, or its shape and its compressed non-zero byte planes,
# keyed by byte offset within a cell.
PackedHistogram = np.ndarray | tuple[tuple[int, ...], dict[int, bytes]]


def to_feature_major(inputs: pa.Array, num_features: int) -> np.ndarray:
    """Convert feature arrays to a matrix with a row per feature and a column per game. Nulls become NaN."""
    return np.ascontiguousarray(
        inputs.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(inputs), num_features)
        .T
    )


def bin_features(values: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map standardised features, in the layout of :func:`to_feature_major`, to bin indices."""
    return np.array(
        [
            len(edges) - (row <= edges[:, None]).sum(axis=0, dtype="u1")
            for edges, row in zip(bin_edges, values)
        ]
    )


class BinnedGames:
    """A block's ``bins``, with cached intermediate results shared by all trees in a task."""

    def __init__(self, bins: np.ndarray):
        self.bins, self.count = bins, bins.shape[1]
        self._above = np.empty((len(bins) * NUM_BINS, -(-self.count // 8)), "u1")
        self._is_known = np.zeros(len(self._above), bool)
        self._pairs = None

    def pairs(self) -> np.ndarray:
        """Return the joint bin indices of each consecutive pair of features."""
        if self._pairs is None:
            self._pairs = self.bins[:-1:2].astype("u2") * NUM_BINS + self.bins[1::2]
        return self._pairs

    def turns(self, tests: np.ndarray) -> np.ndarray:
        """Return each game's decision path through the ``tests`` of a :class:`TraversalTable`, as one byte.

        A level's bit is set if the game goes right. Node membership and test results are bitsets to avoid per-game work.
        """
        if len(uncached_tests := np.unique(tests[~self._is_known[tests]])):
            for test in uncached_tests.tolist():
                self._above[test] = np.packbits(
                    self.bins[test // NUM_BINS] > test % NUM_BINS
                )
            self._is_known[uncached_tests] = True
        node_masks = np.empty((len(tests) + 1, self._above.shape[1]), "u1")
        paths = np.zeros(self._above.shape[1], "u8")
        node_masks[0] = 255
        for level in range(len(tests).bit_length()):
            left = node_masks[: 1 << level]
            right = node_masks[1 << level : 2 << level]
            self._above.take(
                tests[len(left) - 1 : 2 * len(left) - 1], axis=0, out=right, mode="wrap"
            )
            right &= left
            if 2 << level < len(node_masks):
                left ^= right
            paths |= np.unpackbits(np.bitwise_or.reduce(right)).view("u8") << np.uint64(
                level
            )
        return paths.view("u1")[: self.count]


class TraversalTable:
    """Tree traversal lookups: ``tests`` holds the top levels' splits, and ``ends`` maps each decision path to a node."""

    def __init__(self, tree: np.ndarray):
        depth = int(tree["depth"][-1])
        is_split = tree["last_bin"] < NUM_BINS
        tests = np.where(
            is_split, tree["feature"] * NUM_BINS + tree["last_bin"], NUM_BINS - 1
        )
        self.tests = np.arange(0)
        self.ends = np.arange(1)
        self.lower_levels = max(depth - _TOP_LEVELS, 0)
        for _ in range(depth - self.lower_levels):
            self.tests, left = np.append(self.tests, tests[self.ends]), tree["left"][
                self.ends
            ].astype(np.intp)
            self.ends = np.append(left, left + is_split[self.ends])
        self._features = tree["feature"].astype(np.intp)
        # Adding a bin above ``last_bin`` to a node's code carries out of the low byte, which selects the right child.
        self._codes = (tree["left"].astype(np.intp) << 8) + 255 - tree["last_bin"]

    def leaves(
        self, bins: np.ndarray, game_indices: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        """Return each game's leaf, given its column index and its decision path through the top levels."""
        nodes = self.ends.take(paths, mode="wrap")
        feature_offsets = self._features * bins.shape[1]
        for _ in range(self.lower_levels):
            flat_indices = feature_offsets.take(nodes, mode="wrap")
            flat_indices += game_indices
            nodes = self._codes.take(nodes, mode="wrap")
            nodes += bins.take(flat_indices, mode="wrap")
            nodes >>= 8
        return nodes


def sum_tree_predictions(
    trees: Sequence[np.ndarray],
    games: BinnedGames,
    traversals: Sequence[TraversalTable] | None = None,
) -> np.ndarray:
    """Sum the trees' predictions for each game. Pass precomputed ``traversals`` to reuse them across calls."""
    game_indices = np.arange(games.count)
    total = np.zeros(games.count)
    for tree, traversal in zip(trees, traversals or map(TraversalTable, trees)):
        paths = games.turns(traversal.tests)
        if traversal.lower_levels:
            total += tree["value"].take(
                traversal.leaves(games.bins, game_indices, paths), mode="wrap"
            )
        else:
            total += tree["value"][traversal.ends].take(paths, mode="wrap")
    return total


@dataclass(frozen=True)
class BaggingSample:
    """A tree's training sample. Sampling depends only on the game id and the tree's ``salt``, an odd integer."""

    salt: int
    held_out_fold: int | None
    bootstrap: bool
    share: float

    def weights(self, keys: np.ndarray) -> np.ndarray:
        draws = (keys * np.uint64(self.salt) >> np.uint64(48)).view(np.int64)
        return (
            _POISSON.take(draws, mode="wrap")
            if self.bootstrap
            else draws < self.share * 2**16
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the in-bag games, i.e. those with a positive weight."""
        if self.bootstrap:
            return keys * np.uint64(self.salt) >= np.uint64(_MIN_IN_BAG_DRAW << 48)
        return self.weights(keys) if self.share < 1 else np.ones(len(keys), bool)


@dataclass(frozen=True)
class Frontier:
    """The tree nodes that one pass tries to split, starting at ``first``, with a row of candidate ``features`` each.

    Histograms are accumulated for the ``tallied`` nodes. If the previous pass has histograms of their ``parents`` for
    all features, only the smaller sibling is tallied, and the other is derived by histogram subtraction.
    """

    tree: np.ndarray
    first: int
    features: np.ndarray
    tallied: np.ndarray
    parents: np.ndarray | None
    sample: BaggingSample
    min_leaf: int
    min_gain: float

    def empty_histogram(self, use_integer_sums: bool) -> np.ndarray:
        return np.zeros(
            (self.features.shape[1], len(self.tallied) * NUM_BINS),
            np.int64 if use_integer_sums else complex,
        )

    def _runs(self, block: dict, unit_increments: np.ndarray) -> Iterator[Chunk]:
        """Yield chunks of the in-bag games that fall in tallied nodes."""
        traversal = TraversalTable(self.tree)
        slot_by_node = np.full(len(self.tree), -1)
        slot_by_node[self.first + self.tallied] = np.arange(len(self.tallied))
        keys = block["keys"]
        paths = block["games"].turns(traversal.tests)
        slot_by_path = slot_by_node[traversal.ends]
        is_candidate_path = (slot_by_path >= 0) | (
            self.tree["last_bin"][traversal.ends] < NUM_BINS
        )
        for start in range(0, len(keys), _GAMES_PER_CHUNK):
            chunk = slice(start, start + _GAMES_PER_CHUNK)
            is_selected = self.sample.holds(keys[chunk])
            if not is_candidate_path.all():
                is_selected &= is_candidate_path.take(paths[chunk], mode="wrap")
            game_indices = np.flatnonzero(is_selected)
            game_indices += start
            selected_paths = paths.take(game_indices, mode="wrap")
            if traversal.lower_levels:
                slots = slot_by_node.take(
                    traversal.leaves(block["bins"], game_indices, selected_paths),
                    mode="wrap",
                )
                if slots.min(initial=0) < 0:
                    valid_indices = np.flatnonzero(slots >= 0)
                    game_indices = game_indices.take(valid_indices, mode="wrap")
                    slots = slots.take(valid_indices, mode="wrap")
            else:
                slots = slot_by_path.take(selected_paths, mode="wrap")
            increments = unit_increments.take(game_indices, mode="wrap")
            if self.sample.bootstrap:
                increments *= self.sample.weights(keys.take(game_indices, mode="wrap"))
            yield game_indices, slots, increments

    def tally(
        self, histogram: np.ndarray, block: dict, unit_increments: np.ndarray
    ) -> None:
        """Add a block's weighted increments (see :func:`to_cell_increments`) to the histogram, by node and bin."""
        chunks = self._runs(block, unit_increments)
        if len(histogram) < len(block["bins"]):
            _accumulate_sampled_features(
                histogram, block["games"], chunks, self.features
            )
        else:
            _accumulate_all_features(
                histogram, block["games"], *map(np.concatenate, zip(*chunks))
            )

    def of_parents(self, prev_histogram: np.ndarray) -> np.ndarray:
        """Extract the parent nodes' cells from the previous pass's histogram."""
        return prev_histogram.reshape(len(prev_histogram), -1, NUM_BINS)[
            :, self.parents
        ].reshape(len(prev_histogram), -1)

    def with_siblings(
        self, tallied_sums: np.ndarray, parent_sums: np.ndarray
    ) -> np.ndarray:
        """Build the histogram of all nodes, deriving untallied siblings by subtraction from their parents."""
        if self.parents is None:
            return tallied_sums
        sibling_sums = np.where(
            parent_sums.real == tallied_sums.real,
            0,
            np.subtract(parent_sums, tallied_sums, dtype=complex),
        )
        histogram = np.empty((len(tallied_sums), len(self.features), NUM_BINS), complex)
        for nodes, sums in (
            (self.tallied, tallied_sums),
            (self.tallied ^ 1, sibling_sums),
        ):
            histogram[:, nodes] = sums.reshape(len(sums), -1, NUM_BINS)
        return histogram.reshape(len(histogram), -1)

    def best_splits(self, histogram: np.ndarray) -> np.ndarray:
        """Find the split that minimizes each node's sum of squared errors; ``gain`` is 0 if no split is valid.

        For 0/1 targets, this also minimizes Gini impurity.
        """
        num_nodes, num_features = self.features.shape
        left = (
            histogram.reshape(num_features, num_nodes, NUM_BINS)
            .transpose(1, 0, 2)
            .cumsum(axis=2, dtype=complex)
        )
        total, right, left = (
            left[:, :1, -1],
            (left[:, :, -1:] - left).reshape(num_nodes, -1),
            left.reshape(num_nodes, -1),
        )
        mean, left_mean, right_mean = (
            sums.imag / np.maximum(sums.real, 1) for sums in (total, left, right)
        )
        gains = (
            left.real
            * right.real
            / np.maximum(total.real, 1)
            * (left_mean - right_mean) ** 2
        )
        gains[
            (np.minimum(left.real, right.real) < self.min_leaf)
            | (gains < self.min_gain * total.real)
        ] = 0
        nodes = np.arange(num_nodes)
        best = gains.argmax(axis=1)
        splits = np.zeros(num_nodes, SPLIT_DTYPE)
        splits["feature"], splits["last_bin"] = (
            self.features[nodes, best // NUM_BINS],
            best % NUM_BINS,
        )
        splits["value"], splits["gain"] = mean[:, 0], gains[nodes, best]
        splits["sides"] = np.column_stack(
            [left_mean[nodes, best], right_mean[nodes, best]]
        )
        splits["smaller"] = right.real[nodes, best] < left.real[nodes, best]
        return splits


def choose_splits(
    passes: Sequence[Mapping[int, Frontier]],
    shares: Iterable[tuple[int, tuple[int, PackedHistogram]]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge the per-partition histograms of all ``passes`` and yield each tree's best splits for the last pass."""
    totals_by_tree = {}
    for tree_id, (pass_index, partial_sums) in shares:
        if tree_id in passes[-1]:
            totals = totals_by_tree.setdefault(tree_id, {})
            partial_sums = unpack_histogram(partial_sums)
            totals[pass_index] = (
                np.add(totals[pass_index], partial_sums, out=totals[pass_index])
                if pass_index in totals
                else partial_sums.astype(complex)
            )
    for tree_id, totals in totals_by_tree.items():
        histogram = None
        for pass_index, frontiers in enumerate(passes):
            frontier = frontiers[tree_id]
            parent_sums = (
                None if frontier.parents is None else frontier.of_parents(histogram)
            )
            histogram = frontier.with_siblings(totals.pop(pass_index), parent_sums)
        yield tree_id, frontier.best_splits(histogram)


def _accumulate_sampled_features(
    histogram: np.ndarray,
    block: BinnedGames,
    chunks: Iterable[Chunk],
    features: np.ndarray,
) -> None:
    """Add each game to the histograms of its node's sampled ``features``, two features at a time where possible."""
    feature_offsets = np.ascontiguousarray(features.T, np.intp) * block.count
    binned_chunks = []
    for game_indices, slots, increments in chunks:
        bins = np.empty((len(feature_offsets), len(game_indices)), "u1")
        for row, offset_by_slot in zip(bins, feature_offsets):
            flat_indices = offset_by_slot.take(slots, mode="wrap")
            flat_indices += game_indices
            block.bins.take(flat_indices, mode="wrap", out=row)
        binned_chunks.append(
            (bins, slots.astype(np.min_scalar_type(len(features))), increments)
        )
    bins, slots, increments = map(np.hstack, zip(*binned_chunks))
    increments = _to_doubles_if_exact(increments)
    # Fractional values are added in game order, because floating-point rounding depends on summation order.
    pairs = (
        BinnedGames(bins).pairs()
        if increments.dtype == float and histogram.shape[1] * NUM_BINS <= len(slots)
        else []
    )
    _accumulate_feature_pairs(histogram[: 2 * len(pairs)], pairs, slots, increments)
    _accumulate_single_features(
        histogram[2 * len(pairs) :], bins[2 * len(pairs) :], slots, increments
    )


def _accumulate_all_features(
    histogram: np.ndarray,
    block: BinnedGames,
    game_indices: np.ndarray,
    slots: np.ndarray,
    increments: np.ndarray,
) -> None:
    """Add each game to every feature's histogram, two features at a time unless joint cells outnumber the games."""

    def select_games(rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            (
                row
                if len(game_indices) == len(row)
                else row.take(game_indices, mode="wrap")
            )
            for row in rows
        )

    pairs = block.pairs() if histogram.shape[1] * NUM_BINS <= len(game_indices) else []
    increments = _to_doubles_if_exact(increments)
    num_paired = 2 * len(pairs)
    _accumulate_feature_pairs(
        histogram[:num_paired], select_games(pairs), slots, increments
    )
    _accumulate_single_features(
        histogram[num_paired:], select_games(block.bins[num_paired:]), slots, increments
    )


def _to_doubles_if_exact(increments: np.ndarray) -> np.ndarray:
    """Cast integer increments to doubles if all sums stay exact, since ``bincount`` is twice as fast as ``add.at``."""
    if increments.dtype != np.int64:
        return increments
    doubles = increments.astype(float)
    return doubles if np.abs(doubles).sum() < 2**52 else increments


def _accumulate_single_features(
    histogram: np.ndarray,
    bin_rows: Iterable[np.ndarray],
    slots: np.ndarray,
    increments: np.ndarray,
) -> None:
    """Add the increments to each feature's histogram, given one row of bin indices per feature."""
    cell_offsets = slots.astype(np.min_scalar_type(histogram.shape[1])) * NUM_BINS
    for sums, bins in zip(histogram, bin_rows):
        if increments.dtype == float:
            sums += np.bincount(cell_offsets + bins, increments, len(sums)).astype(
                np.int64
            )
        else:
            np.add.at(sums, cell_offsets + bins, increments)


def _accumulate_feature_pairs(
    histogram: np.ndarray,
    bin_rows: Iterable[np.ndarray],
    slots: np.ndarray,
    increments: np.ndarray,
) -> None:
    """Like :func:`_accumulate_single_features`, but for two features at a time, using :meth:`BinnedGames.pairs`."""
    num_cells = histogram.shape[1] * NUM_BINS
    cell_offsets = slots.astype(np.min_scalar_type(num_cells)) * NUM_BINS**2
    for first_sums, second_sums, joint_bins in zip(
        histogram[::2], histogram[1::2], bin_rows
    ):
        if increments.dtype == float:
            joint_sums = np.bincount(cell_offsets + joint_bins, increments, num_cells)
        else:
            np.add.at(
                joint_sums := np.zeros(num_cells, increments.dtype),
                cell_offsets + joint_bins,
                increments,
            )
        for sums, subscripts in ((first_sums, "nab->na"), (second_sums, "nab->nb")):
            sums += (
                np.einsum(subscripts, joint_sums.reshape(-1, NUM_BINS, NUM_BINS))
                .ravel()
                .astype(sums.dtype)
            )


def can_pack_integer_sums(blocks: Iterable[dict]) -> bool:
    """Return whether every sample's weight and label sums over these blocks fit in half of an int64 each."""
    total = 0
    for block in blocks:
        labels = block["labels"]
        total += (
            np.maximum(np.abs(labels), 1).sum()
            if (labels == labels.round()).all()
            else np.inf
        )
    return bool(total * int(_POISSON[-1]) < 2**31)


def to_cell_increments(targets: np.ndarray, use_integer_sums: bool) -> np.ndarray:
    """Encode each target as a histogram cell increment with a weight of 1."""
    if use_integer_sums:
        return (targets.astype(np.int64) << 32) + 1
    increments = np.ones(len(targets), complex)
    increments.imag = targets
    return increments


def compact_histogram(histogram: np.ndarray) -> np.ndarray:
    """Convert a histogram to complex numbers, in single precision if lossless (e.g. for game and goal counts)."""
    if histogram.dtype == np.int64:
        halves = histogram.astype("<i8", copy=False).view("<i4")
        return (
            halves.astype("f4").view("c8")
            if np.abs(halves).max() <= 2**24
            else halves.astype("f8").view("c16")
        )
    downcast = histogram.astype(np.complex64)
    return downcast if (downcast == histogram).all() else histogram


def pack_histogram(histogram: np.ndarray) -> PackedHistogram:
    """Losslessly encode a histogram for the shuffle. High bytes compress well once separated from the low bytes."""
    if histogram.dtype != np.int64:
        return compact_histogram(histogram)
    cell_bytes = (
        histogram.astype("<i8", copy=False).view("u1").reshape(*histogram.shape, 8)
    )
    used_bits = int(np.bitwise_or.reduce(histogram, axis=None)) | 1
    byte_offsets = [offset for offset in range(8) if used_bits >> 8 * offset & 255]
    return histogram.shape, {
        offset: _compress_byte_plane(cell_bytes[..., offset].tobytes())
        for offset in byte_offsets
    }


def _compress_byte_plane(plane: bytes) -> bytes:
    """Deflate a byte plane. Small counts need few bits, but rarely form the repeated sequences Spark's codec needs."""
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return compressor.compress(plane) + compressor.flush()


def unpack_histogram(packed: PackedHistogram) -> np.ndarray:
    """Decode the output of :func:`pack_histogram` into the format of :func:`compact_histogram`."""
    if isinstance(packed, np.ndarray):
        return packed
    shape, planes = packed
    cell_bytes = np.zeros((*shape, 8), "u1")
    for offset, plane in planes.items():
        cell_bytes[..., offset] = np.frombuffer(zlib.decompress(plane), "u1").reshape(
            shape
        )
    return compact_histogram(cell_bytes.view("<i8").reshape(shape))

"""Histogram-based random forests and gradient-boosted trees for training sets that are too large for MLlib.

MLlib caches 1-2 KB per game per forest, and each fit in a hyperparameter search scans the data separately. Here a
game takes one byte per feature, in a cache shared by all fits. One Spark job grows one level of all trees: tasks
build partial histograms, a shuffle aggregates them by tree, and only the best splits are collected to the driver.

Training follows the parameters and algorithm of the given MLlib estimator and uses every game. Random sampling
differs from MLlib's, as it would with a different seed.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchframe.models.tree_tasks import (
    NUM_BINS,
    NODE_DTYPE,
    Frontier,
    BinnedGames,
    TraversalTable,
    BaggingSample,
    to_cell_increments,
    bin_features,
    to_feature_major,
    choose_splits,
    pack_histogram,
    can_pack_integer_sums,
    sum_tree_predictions,
)
from matchframe.operators.skew import hash_sample_filter
from matchframe.session import run_concurrently

# As in MLlib, the bin edges for the full dataset are computed from a sample of about this many games.
_BIN_EDGE_SAMPLE_SIZE = 10_000
# Large enough that a block has many games per histogram cell.
_GAMES_PER_BLOCK = 131_072
_BATCHES_PER_MERGE = 64
_BATCHES_PER_SCORING_STEP = 16
# Each partition emits its own histograms, so partitions are large and several tasks read each one for different trees.
_GAMES_PER_PARTITION = 2_000_000
_CELLS_PER_TASK = 2**22
_CELLS_PER_REDUCER = 2**19
# Boosting runs hundreds of sequential passes. Up to this many cells in total (4 MB), collect them to avoid a shuffle.
_MAX_COLLECTED_CELLS = 2**18
_NODES_PER_PASS = 1024
# Boosting caches each game's margin (the sum of tree predictions so far) and updates it after this many rounds.
_ROUNDS_PER_UPDATE = 5
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK

# Executor-side function that returns the training targets for a tree number and a block.
TargetFn = Callable[[int, dict], np.ndarray]
# Executor-side function that standardises a feature-major array (one row per feature).
ScaleFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class BinnedEnsemble:
    """A fitted tree ensemble over features binned by ``edges``. Size and importance accessors use MLlib's names."""

    edges: list[np.ndarray]
    trees: list[np.ndarray]
    is_boosted: bool
    max_depth: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getMaxDepth(self) -> int:
        return self.max_depth

    @property
    def featureImportances(self) -> DenseVector:
        gains = [
            np.bincount(tree["feature"], tree["gain"], len(self.edges))
            for tree in self.trees
        ]
        total = sum(
            gain if self.is_boosted else gain / (gain.sum() or 1) for gain in gains
        )
        return DenseVector(total / (total.sum() or 1))

    def first(self, num_trees: int) -> "BinnedEnsemble":
        """Return an ensemble of the first ``num_trees`` trees, equivalent to fitting only that many."""
        return replace(self, trees=self.trees[:num_trees])

    def voter(self) -> Callable[[BinnedGames], np.ndarray]:
        """Return an executor-side function that predicts each game's score or home win probability."""
        trees = self.trees
        is_boosted = self.is_boosted
        traversal_tables = list(map(TraversalTable, self.trees))

        def predict(games: BinnedGames) -> np.ndarray:
            total = sum_tree_predictions(trees, games, traversal_tables)
            return 0.5 + 0.5 * np.tanh(total) if is_boosted else total / len(trees)

        return predict

    def answer(self, inputs: Column, scale: ScaleFn = np.asarray) -> Column:
        """Predict the score or home win probability from a feature array, standardising it with ``scale``."""
        edges, predict = self.edges, self.voter()

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                predict(
                    BinnedGames(
                        bin_features(scale(to_feature_major(batch, len(edges))), edges)
                    )
                )
            )

        return F.arrow_udf(predict_batch, "double")(inputs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to Parquet, one row per tree."""
        metadata = {
            "edges": self.edges,
            "is_boosted": self.is_boosted,
            "max_depth": self.max_depth,
        }
        records = [
            {"tree": tree_id, "nodes": tree.tobytes(), **metadata}
            for tree_id, tree in enumerate(self.trees)
        ]
        spark.createDataFrame(pa.Table.from_pylist(records)).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedEnsemble":
        first, *rest = sorted(
            spark.read.parquet(path).collect(), key=lambda row: row.tree
        )
        trees = [np.frombuffer(row.nodes, NODE_DTYPE) for row in (first, *rest)]
        return cls(
            [np.array(feature_edges) for feature_edges in first.edges],
            trees,
            first.is_boosted,
            first.max_depth,
        )


def supports(estimator: Estimator) -> bool:
    """Return whether :func:`fit_all` supports the estimator and its parameters."""
    is_forest = isinstance(estimator, RandomForestClassifier | RandomForestRegressor)
    if not is_forest and not isinstance(estimator, GBTClassifier):
        return False
    is_compatible = (
        estimator.getMaxBins() == NUM_BINS and estimator.getImpurity() != "entropy"
    )
    return (
        is_compatible
        and not estimator.getMinWeightFractionPerNode()
        and not (is_forest and _subsampling_rate(estimator) < 1)
    )


def fit_all(
    vectors: DataFrame,
    fits: Sequence[tuple[Estimator, int | None]],
    parallelism: int = 1,
    scale: ScaleFn = np.asarray,
    rows: int | None = None,
    labels: Sequence[str] = ("label",),
) -> list[BinnedEnsemble]:
    """Fit either forests or boosted trees, excluding each fit's held-out fold if it has one.

    ``vectors`` must have ``game_id``, ``label`` and an ``inputs`` array, which is standardised with ``scale``.
    Boosted fits share every pass over the data. All fits share the bin edges, which don't depend on the labels.
    Pass ``rows`` to avoid a count. Each forest can train on its own label column, named in ``labels``.
    """
    spark = vectors.sparkSession
    rows = rows or vectors.count()
    is_boosted = isinstance(fits[0][0], GBTClassifier)
    sample = (
        vectors.filter(
            hash_sample_filter(max(1, rows // _BIN_EDGE_SAMPLE_SIZE), ["game_id"])
        )
        .select("inputs")
        .toArrow()
    )
    values = scale(
        to_feature_major(sample["inputs"].combine_chunks(), len(sample["inputs"][0]))
    )
    edges = [_compute_bin_edges(row) for row in values]
    cores = spark.sparkContext.defaultParallelism

    # Boosting has few trees per pass to parallelise over, and small histograms, so use at least one partition per core.
    partitions = _choose_num_partitions(rows, cores, least=cores if is_boosted else 2)
    if all(fold is None for _, fold in fits):
        vectors = vectors.drop("fold")
    blocks = _build_blocks(vectors, labels, scale, edges, partitions).persist(
        _STORAGE_LEVEL
    )
    try:
        use_integer_sums = all(
            blocks.mapPartitions(
                lambda partition: [can_pack_integer_sums(partition)]
            ).collect()
        )
        # The blocks are now cached, so drop the shuffle files. Spark reruns the shuffle if a cached partition is lost.
        blocks.cleanShuffleDependencies()
        if is_boosted:
            fitted = _fit_boosted_trees(blocks, len(edges), fits)
        else:
            # Concurrent fits share the cores, so each forest needs fewer, longer tasks.
            fit_forest = partial(
                _fit_forest,
                blocks,
                len(edges),
                math.ceil(cores / min(parallelism, len(fits))),
                use_integer_sums,
            )
            jobs = zip(fits, cycle(range(len(labels))))
            fitted = run_concurrently(
                spark, lambda job: fit_forest(*job[0], job[1]), jobs, parallelism
            )
    finally:
        blocks.unpersist()
    return [
        BinnedEnsemble(edges, trees, is_boosted, fit[0].getMaxDepth())
        for fit, trees in zip(fits, fitted)
    ]


def predict_out_of_fold(
    vectors: DataFrame, trials: Mapping[int, tuple[BinnedEnsemble, int]], scale: ScaleFn
) -> DataFrame:
    """Return ``label`` and ``win_probability`` for each ``trial``'s held-out fold, in a single pass.

    All models must share the same bin edges.
    """
    edges = next(iter(trials.values()))[0].edges
    predictors_by_fold = defaultdict(dict)
    for trial_id, (model, fold) in trials.items():
        predictors_by_fold[fold][trial_id] = model.voter()

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        bins = bin_features(scale(to_feature_major(batch["inputs"], len(edges))), edges)
        return np.array(batch["fold"]), np.array(batch["label"]), bins

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_batches = map(bin_batch, batches)
        while chunk := list(islice(binned_batches, _BATCHES_PER_SCORING_STEP)):
            folds, labels, bins = map(np.hstack, zip(*chunk))
            for fold, predictors in predictors_by_fold.items():
                indices = np.flatnonzero(folds == fold)
                games = BinnedGames(bins.take(indices, axis=1))
                fold_labels = labels[indices]
                for trial_id, predict in predictors.items():
                    trial_ids = np.full(games.count, trial_id, np.int64)
                    yield pa.record_batch(
                        {
                            "label": fold_labels,
                            "win_probability": predict(games),
                            "trial": trial_ids,
                        }
                    )

    held_out = vectors.select("fold", "label", "inputs")
    return held_out.mapInArrow(
        predict_batches, "label double, win_probability double, trial bigint"
    )


def _choose_num_partitions(rows: int, cores: int, least: int) -> int:
    """Return a partition count large enough for ``rows`` that leaves no core idle in the last wave of tasks."""
    count = max(least, math.ceil(rows / _GAMES_PER_PARTITION))
    while cores % count and count % cores:
        count += 1
    return count


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the edges of approximately equal-frequency bins, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    ranks = np.arange(1, NUM_BINS)
    nearest = np.searchsorted(
        counts.cumsum()[:-1] + counts[1:] / 2,
        ranks * len(values) / NUM_BINS,
        side="right",
    )
    unique_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[unique_indices[unique_indices < len(midpoints)]]


def _build_blocks(
    vectors: DataFrame,
    labels: Sequence[str],
    scale: ScaleFn,
    edges: list[np.ndarray],
    partitions: int,
) -> RDD:
    """Group games into single-``fold`` blocks of sampling ``keys``, ``labels`` and ``bins``, one column per game."""
    record_dtype = np.dtype(
        [
            ("key", "i8"),
            ("fold", "i1"),
            ("labels", "f8", (len(labels),)),
            ("bins", "u1", (len(edges),)),
        ]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            games = np.empty(len(batch), record_dtype)
            for name in ("key", "fold"):
                games[name] = batch[name].to_numpy()
            games["labels"] = np.column_stack(
                [batch[name].to_numpy() for name in labels]
            )
            games["bins"] = bin_features(
                scale(to_feature_major(batch["inputs"], len(edges))), edges
            ).T
            yield pa.record_batch(
                {
                    "games": [
                        chunk.tobytes()
                        for chunk in np.array_split(games, min(partitions, 64))
                    ]
                }
            )

    def merge_into_blocks(packed_rows: Iterator[Row]) -> Iterator[dict]:
        while chunks := [
            row.games
            for row in islice(packed_rows, _BATCHES_PER_MERGE * min(partitions, 64))
        ]:
            games = np.frombuffer(b"".join(chunks), record_dtype)
            for fold in np.unique(games["fold"]).tolist():
                fold_games = games[games["fold"] == fold]
                for block in np.array_split(
                    fold_games, math.ceil(len(fold_games) / _GAMES_PER_BLOCK)
                ):
                    transposed = {
                        name: block[name].T.copy() for name in ("labels", "bins")
                    }
                    yield {
                        "fold": fold,
                        "keys": block["key"].astype("u8"),
                        **transposed,
                    }

    fold = F.col("fold") if "fold" in vectors.columns else F.lit(0)
    games = vectors.select(
        F.xxhash64("game_id").alias("key"), fold.alias("fold"), *labels, "inputs"
    )
    return (
        games.mapInArrow(pack_batches, "games binary")
        .repartition(partitions)
        .rdd.mapPartitions(merge_into_blocks)
    )


def _subsampling_rate(estimator: Estimator) -> float:
    return estimator.getOrDefault("subsamplingRate")


def _features_per_split(estimator: Estimator, width: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    if (
        strategy == "auto"
        and not isinstance(estimator, GBTClassifier)
        and estimator.getNumTrees() > 1
    ):
        strategy = (
            "sqrt" if isinstance(estimator, RandomForestClassifier) else "onethird"
        )
    sizes = {
        "all": width,
        "auto": width,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    count = (
        sizes[strategy]
        if strategy in sizes
        else int(strategy) if strategy.isdigit() else float(strategy) * width
    )
    return min(max(math.ceil(count), 1), width)


class _TreeBuilder:
    """Grows a tree breadth-first, so unevaluated nodes are always at the end of the node array."""

    def __init__(
        self, estimator: Estimator, width: int, number: int, held_out_fold: int | None
    ):
        self._estimator = estimator
        self._width = width
        self._tried = 0
        self._draw = np.random.default_rng([estimator.getSeed() % 2**64, number])
        bootstrap = (
            not isinstance(estimator, GBTClassifier) and estimator.getBootstrap()
        )
        self._sample = BaggingSample(
            2 * int(self._draw.integers(2**63)) + 1,
            held_out_fold,
            bootstrap,
            _subsampling_rate(estimator),
        )
        self._parents = self._smaller_children = np.arange(0)
        self.tree = np.array([(0, NUM_BINS, 0, 0, 0, 0)], NODE_DTYPE)

    def most_cells(self) -> int:
        """Return the maximum number of histogram cells needed in a single pass."""
        max_nodes = min(2 ** max(self._estimator.getMaxDepth() - 1, 0), _NODES_PER_PASS)
        return max_nodes * _features_per_split(self._estimator, self._width) * NUM_BINS

    def frontier(self) -> Frontier | None:
        """Return the next nodes to evaluate with their sampled features, or None if the tree is complete."""
        estimator, width = self._estimator, self._width
        # Even with a max depth of 0, the root needs one pass to compute its value.
        num_pending = np.count_nonzero(
            self.tree["depth"][self._tried :] < max(estimator.getMaxDepth(), 1)
        )
        if not num_pending:
            return None
        features = np.tile(
            np.arange(width, dtype=np.min_scalar_type(width)),
            (min(num_pending, _NODES_PER_PASS), 1),
        )
        if (subset_size := _features_per_split(estimator, width)) < width:
            features = self._draw.permuted(features, axis=1)[:, :subset_size]
        split_constraints = (
            estimator.getMinInstancesPerNode(),
            estimator.getMinInfoGain(),
        )
        histogram_nodes = np.arange(len(features))
        parents = None
        if subset_size == width and len(features) == len(
            self.tree
        ) - self._tried == 2 * len(self._parents):
            histogram_nodes = self._smaller_children
            parents = self._parents
        return Frontier(
            self.tree,
            self._tried,
            features,
            histogram_nodes,
            parents,
            self._sample,
            *split_constraints,
        )

    def split(self, splits: np.ndarray) -> None:
        nodes = self._tried + np.arange(len(splits))
        should_split = (splits["gain"] > 0) & (self._estimator.getMaxDepth() > 0)
        self._tried += len(splits)
        self.tree["value"][nodes] = splits["value"]
        nodes = nodes[should_split]
        splits = splits[should_split]
        self._parents, self._smaller_children = (
            np.flatnonzero(should_split),
            2 * np.arange(len(nodes)) + splits["smaller"],
        )
        children = np.zeros(2 * len(nodes), NODE_DTYPE)
        children["last_bin"], children["left"] = NUM_BINS, len(self.tree) + np.arange(
            len(children)
        )
        children["depth"], children["value"] = (
            self.tree["depth"][nodes].repeat(2) + 1,
            splits["sides"].ravel(),
        )
        for name in ("feature", "last_bin", "gain"):
            self.tree[name][nodes] = splits[name]
        self.tree["left"][nodes] = children["left"][::2]
        self.tree = np.concatenate([self.tree, children])


def _grow_trees(
    blocks: RDD,
    builders: Mapping[int, _TreeBuilder],
    cores: int,
    targets: TargetFn | int,
    is_whole: bool = False,
) -> None:
    """Grow all trees to completion in shared passes. An integer ``targets`` selects the label row for every tree."""
    cells = sum(builder.most_cells() for builder in builders.values())
    num_reducers = min(
        len(builders),
        max(
            min(math.ceil(cells / _CELLS_PER_REDUCER), cores), cells // _CELLS_PER_TASK
        ),
    )
    reduce_on_driver = (
        callable(targets) and cells * blocks.getNumPartitions() <= _MAX_COLLECTED_CELLS
    )
    passes, partial_histograms = [], []

    def clear_pass_state() -> None:
        for shuffled in [] if reduce_on_driver else partial_histograms:
            shuffled.cleanShuffleDependencies()
        passes.clear()
        partial_histograms.clear()

    while frontiers := {
        tree_id: pending
        for tree_id, builder in builders.items()
        if (pending := builder.frontier())
    }:
        if all(frontier.parents is None for frontier in frontiers.values()):
            clear_pass_state()
        histograms = _histograms(
            blocks, frontiers, cores, targets, is_whole, len(passes)
        )
        passes.append(frontiers)
        if reduce_on_driver:
            partial_histograms += histograms.collect()
            best_splits = choose_splits(passes, partial_histograms)
        else:
            # A tree always maps to the same reducer, which reads parent histograms from earlier passes' shuffle output.
            partial_histograms.append(histograms.partitionBy(num_reducers, int))
            best_splits = (
                reduce(RDD.union, partial_histograms)
                .mapPartitions(partial(choose_splits, passes))
                .collect()
            )
        for tree_id, splits in best_splits:
            builders[tree_id].split(splits)
    clear_pass_state()


def _histograms(
    blocks: RDD,
    frontiers: Mapping[int, Frontier],
    cores: int,
    targets: TargetFn | int,
    is_whole: bool,
    step: int,
) -> RDD:
    """Return per-partition ``(tree_id, (step, histogram))`` pairs. Each task handles one group of trees."""
    sc, tree_ids = blocks.context, list(frontiers)
    cells = NUM_BINS * sum(
        frontier.features[frontier.tallied].size for frontier in frontiers.values()
    )
    groups_per_wave = math.ceil(cores / blocks.getNumPartitions())
    num_groups = min(
        len(tree_ids),
        groups_per_wave * math.ceil(cells / _CELLS_PER_TASK / groups_per_wave),
    )

    def aggregate_partition(
        pairs: Iterator[tuple[int, dict]],
    ) -> Iterator[tuple[int, tuple]]:
        histograms = {}
        for group, cached_block in pairs:
            block = {**cached_block, "games": BinnedGames(cached_block["bins"])}
            label_increments = (
                None
                if callable(targets)
                else to_cell_increments(block["labels"][targets], is_whole)
            )
            for tree_id in tree_ids[group::num_groups]:
                if tree_id not in histograms:
                    histograms[tree_id] = frontiers[tree_id].empty_histogram(is_whole)
                if block["fold"] != frontiers[tree_id].sample.held_out_fold:
                    increments = (
                        to_cell_increments(targets(tree_id, block), is_whole)
                        if label_increments is None
                        else label_increments
                    )
                    frontiers[tree_id].tally(histograms[tree_id], block, increments)
        return (
            (tree_id, (step, pack_histogram(histograms.pop(tree_id))))
            for tree_id in list(histograms)
        )

    return (
        sc.parallelize(list(range(num_groups)), num_groups)
        .cartesian(blocks)
        .mapPartitions(aggregate_partition)
    )


def _fit_forest(
    blocks: RDD,
    width: int,
    cores: int,
    is_whole: bool,
    estimator: Estimator,
    held_out_fold: int | None,
    label: int,
) -> list[np.ndarray]:
    builders = {
        tree_id: _TreeBuilder(estimator, width, tree_id, held_out_fold)
        for tree_id in range(estimator.getNumTrees())
    }
    _grow_trees(blocks, builders, cores, label, is_whole)
    trees = [builder.tree for builder in builders.values()]
    return (
        list(map(_prune_tree, trees))
        if isinstance(estimator, RandomForestClassifier)
        else trees
    )


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Prune splits whose leaves all predict the same class, as MLlib's classifiers do."""
    node_ids = np.arange(len(tree))
    predicts_home_win = tree["value"] > 0.5
    keep_mask = np.ones(len(tree), bool)
    for depth in reversed(range(tree["depth"][-1])):
        is_leaf = tree["left"] == node_ids
        parents = node_ids[(tree["depth"] == depth) & ~is_leaf]
        left = tree["left"][parents]
        is_redundant = (
            is_leaf[left]
            & is_leaf[left + 1]
            & (predicts_home_win[left] == predicts_home_win[left + 1])
        )
        redundant = parents[is_redundant]
        keep_mask[left[is_redundant]] = keep_mask[left[is_redundant] + 1] = False
        (
            tree["left"][redundant],
            tree["last_bin"][redundant],
            tree["gain"][redundant],
        ) = (redundant, NUM_BINS, 0)
    tree["left"] = (keep_mask.cumsum() - 1)[tree["left"]]
    return tree[keep_mask]


def _fit_boosted_trees(
    blocks: RDD, width: int, fits: Sequence[tuple[GBTClassifier, int | None]]
) -> list[list[np.ndarray]]:
    """Return each fit's trees with the learning rate already applied. The first tree trains on labels of -1 and 1."""
    ensembles, current_blocks, cached_rounds = [[] for _ in fits], blocks, 0
    try:
        for iteration in range(max(estimator.getMaxIter() for estimator, _ in fits)):
            if iteration - cached_rounds == _ROUNDS_PER_UPDATE:
                stale_blocks, current_blocks = current_blocks, _with_margins(
                    current_blocks, [trees[cached_rounds:] for trees in ensembles]
                )
                cached_rounds = iteration
                stale_blocks.unpersist()
            builders = {
                fit_id: _TreeBuilder(estimator, width, iteration, fold)
                for fit_id, (estimator, fold) in enumerate(fits)
                if iteration < estimator.getMaxIter()
            }
            residual_fn = _residuals(
                [trees[cached_rounds:] for trees in ensembles], is_first=not iteration
            )
            _grow_trees(
                current_blocks, builders, blocks.context.defaultParallelism, residual_fn
            )
            for fit_id, builder in builders.items():
                builder.tree["value"] *= (
                    fits[fit_id][0].getStepSize() if iteration else 1
                )
                ensembles[fit_id].append(builder.tree)
    finally:
        current_blocks.unpersist()
    return ensembles


def _with_margins(blocks: RDD, new_trees: list[list[np.ndarray]]) -> RDD:
    """Add the predictions of each fit's ``new_trees`` to its row of ``margins`` and cache the updated blocks."""

    def update_margins(block: dict) -> dict:
        games = BinnedGames(block["bins"])
        deltas = np.array([sum_tree_predictions(trees, games) for trees in new_trees])
        return {**block, "margins": block.get("margins", 0) + deltas}

    updated = blocks.map(update_margins).persist(_STORAGE_LEVEL)
    updated.count()
    return updated


def _residuals(new_trees: list[list[np.ndarray]], is_first: bool) -> TargetFn:
    """Return a function that computes pseudo-residuals (the negative gradient of the log loss).

    The gradient is evaluated at a block's cached margins plus the predictions of the ``new_trees`` not yet in them.
    """
    traversal_tables = [list(map(TraversalTable, trees)) for trees in new_trees]

    def compute_residuals(number: int, block: dict) -> np.ndarray:
        signed_labels = 2 * block["labels"][0] - 1
        if is_first:
            return signed_labels
        margins = block["margins"][number] if "margins" in block else 0
        return 2 * (
            signed_labels
            - np.tanh(
                margins
                + sum_tree_predictions(
                    new_trees[number], block["games"], traversal_tables[number]
                )
            )
        )

    return compute_residuals

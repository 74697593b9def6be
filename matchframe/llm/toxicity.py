"""Toxicity scoring with a k-nearest-neighbours classifier, using exact TF-IDF cosine similarity.

Vectors include every term of a text. Toxicity often depends on just a few words, and plain TF-IDF would only find
neighbours on the same topic, so supervised term weighting boosts terms associated with toxic labels (Debole and
Sebastiani, 2003). Neighbour votes are weighted by similarity and calibrated into a probability (Platt, 1999) using
cross-validation, so that no example contributes to the weights or the index used to score it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchframe.llm.batches import Batches, lengths_to_offsets, python_values
from matchframe.llm.block_max import BlockMaxIndex, Vector
from matchframe.llm.frames import (
    clean_binary_labels,
    select_id_and_text,
    checkpoint_to_storage,
    checkpoint_ids,
)
from matchframe.llm.text import matches
from matchframe.operators.skew import hash_sample_filter
from matchframe.operators.versions import top_per_group
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope

# A text's in-vocabulary term ids, the count of each, and the squared norm of the sublinear term
# frequencies of its out-of-vocabulary (OOV) terms. The vocabulary is built from the examples.
BagOfWords = tuple[np.ndarray, np.ndarray, float]

FOLDS = 5
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A term's toxic rate is smoothed towards the base rate with this many pseudo-texts. Its weight grows from the minimum
# to just over 1 as a power of the amount by which that rate exceeds the base rate.
SMOOTHING_TEXTS = 2
EXCESS_POWER = 4
MIN_WEIGHT = 0.002
# A term is reported as evidence if both its unit vector component and its label weight reach this threshold.
_EVIDENCE_TERM_THRESHOLD = 0.2
_BAG_COLUMNS = ["terms", "uses", "unknown"]
_TEXT_KEYS = ["doc_id", "digest"]
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    examples_per_label: int = 1_500,
    bytes_per_label: int = 16 * 2**20,
    max_labels: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` from 0 to 1, with evidence ``terms`` and nearest ``neighbours``.

    ``labels`` has ``doc_id`` and ``label``; nulls are ignored, and identical texts with the same label are
    deduplicated. Examples are sampled from those texts in hash order, without truncation, until a label reaches
    ``examples_per_label`` examples or ``bytes_per_label`` of text. This bounds the index, which every task holds.
    Term weights use all labelled texts up to ``max_labels``; beyond that, roughly ``max_labels`` are sampled by hash
    before training. Document frequencies use the whole corpus. An out-of-vocabulary term contributes to a vector's
    norm as if it had a document frequency of 1 and no association with the label.

    A row's score depends only on its full text, so duplicate rows and rows with a null id are scored normally. Null
    or empty text has no neighbours and gets the score for a vote of 0. Ties between neighbours are broken
    deterministically. Without labels every score is 0.5. Other columns are ignored, so their names cannot collide.
    Empty input returns no rows.
    """
    if min(neighbours, examples_per_label, bytes_per_label, max_labels) < 1:
        raise ValueError(
            "the numbers of neighbours, examples, bytes and labels must be at least 1"
        )
    output_workspace = create_scratch_workspace(docs.sparkSession)
    words = matches(F.lower("text"), TERM_PATTERN)
    docs = (
        select_id_and_text(docs)
        .fillna("", "text")
        .withColumn("digest", F.xxhash64("text"))
    )
    with scratch_scope():
        labelled = checkpoint_ids(_distinct_labelled_texts(docs, labels))
        labelled = labelled.where(
            hash_sample_filter(
                math.ceil(labelled.count() / max_labels) or 1, ["digest"]
            )
        )
        sample = F.broadcast(
            checkpoint_ids(_sample(labelled, examples_per_label, bytes_per_label))
        )
        sample_terms = (
            docs.join(sample, _TEXT_KEYS)
            .select(F.explode(F.array_distinct(words)).alias("term"))
            .distinct()
        )
        vocabulary = sample_terms.toArrow()["term"].combine_chunks().sort()
        corpus = checkpoint_to_storage(
            _with_bag_of_words(
                docs.select(*_TEXT_KEYS, words.alias("words")), vocabulary
            ),
            output_workspace,
        )
        counts = TermCounts.of(corpus, labelled, len(vocabulary))
        examples = corpus.join(sample, _TEXT_KEYS).dropDuplicates(_TEXT_KEYS).toArrow()
    examples = examples.sort_by([("digest", "ascending"), ("label", "ascending")])
    classifier = Voters.of(examples, counts, range(FOLDS))
    coefficients = _fit_calibration(examples, counts, neighbours)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(
        terms: pa.Array, term_freqs: pa.Array, oov_sq_norms: pa.Array
    ) -> pa.Array:
        votes, evidence_terms, indices, cosines = zip(
            *[
                classifier.poll(bag, neighbours)
                for bag in _as_bags(terms, term_freqs, oov_sq_norms)
            ]
        )
        flat_indices = np.concatenate(indices)
        neighbour_arrays = [
            classifier.doc_ids[flat_indices],
            classifier.labels[flat_indices],
            np.concatenate(cosines),
        ]
        prediction_arrays = [
            _sigmoid(coefficients[0] + coefficients[1] * np.array(votes)),
            _to_list_array(
                vocabulary.take(np.concatenate(evidence_terms)),
                list(map(len, evidence_terms)),
            ),
            _to_list_array(
                pa.StructArray.from_arrays(
                    neighbour_arrays, fields=list(_NEIGHBOUR_TYPE)
                ),
                list(map(len, indices)),
            ),
        ]
        return pa.StructArray.from_arrays(
            prediction_arrays, fields=list(_PREDICTION_TYPE)
        )

    return corpus.select("doc_id", predict(*_BAG_COLUMNS).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _distinct_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate by text and ``label``, with the lowest ``doc_id``, ``size`` and ``fold``. No text is shuffled."""
    labelled = docs.select(*_TEXT_KEYS, F.octet_length("text").alias("size")).join(
        clean_binary_labels(labels), "doc_id"
    )
    deduplicated = labelled.groupBy("digest", "label", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.withColumn("fold", F.pmod("digest", F.lit(FOLDS)))


def _sample(labelled: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    candidates = top_per_group(
        labelled, ["label"], [F.col("digest")], max_examples, "place"
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("digest")
    ) - F.col("size")
    return (
        candidates.withColumn("before", preceding_bytes)
        .where(F.col("before") < max_bytes)
        .select(*_TEXT_KEYS, "label", "fold")
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _sublinear_tf(term_freqs: np.ndarray) -> np.ndarray:
    return 1 + np.log(term_freqs)


def _with_bag_of_words(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace each row's ``words`` with the three components of a :data:`BagOfWords`."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            encoded = batch["words"].flatten().dictionary_encode()
            n_rows = len(batch)
            row_indices = np.repeat(
                np.arange(n_rows), batch["words"].value_lengths().to_numpy()
            )
            pairs, term_freqs = np.unique(
                row_indices * len(encoded.dictionary) + encoded.indices.to_numpy(),
                return_counts=True,
            )
            row_indices, codes = np.divmod(pairs, len(encoded.dictionary))
            terms = (
                pc.index_in(encoded.dictionary, vocabulary)
                .fill_null(-1)
                .to_numpy()[codes]
            )
            in_vocab = terms >= 0
            lengths = np.bincount(row_indices[in_vocab], minlength=n_rows)
            oov_sq_norms = np.bincount(
                row_indices[~in_vocab],
                _sublinear_tf(term_freqs[~in_vocab]) ** 2,
                n_rows,
            ).astype(float)
            bags = [
                _to_list_array(terms[in_vocab], lengths),
                _to_list_array(term_freqs[in_vocab].astype(np.int32), lengths),
                oov_sq_norms,
            ]
            yield pa.record_batch(
                [*batch.select(_TEXT_KEYS).columns, *bags], [*_TEXT_KEYS, *_BAG_COLUMNS]
            )

    return docs.mapInArrow(
        count_terms,
        "doc_id bigint, digest bigint, terms array<int>, uses array<int>, unknown double",
    )


def _as_bags(*columns: pa.Array) -> list[BagOfWords]:
    return list(zip(*map(python_values, columns)))


@dataclass(frozen=True)
class TermCounts:
    """Totals and per-term document frequencies for corpus ``rows``, and for labelled ``texts`` by fold and label."""

    rows: int
    rows_with: np.ndarray
    texts: np.ndarray
    texts_with: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame, labelled: DataFrame, n_terms: int) -> "TermCounts":
        """Compute the counts. ``labelled`` must be small enough to broadcast. The last term id represents OOV terms."""

        def count_by(df: DataFrame, **dimensions: int) -> np.ndarray:
            grouped = df.groupBy(*dimensions).count().toArrow()
            counts = np.zeros(list(dimensions.values()), np.int64)
            counts[tuple(grouped[name].to_numpy() for name in dimensions)] = grouped[
                "count"
            ].to_numpy()
            return counts

        term = F.explode("terms").alias("term")
        texts = corpus.join(F.broadcast(labelled), _TEXT_KEYS).dropDuplicates(
            _TEXT_KEYS
        )
        return cls(
            corpus.count(),
            np.append(count_by(corpus.select(term), term=n_terms), 1),
            count_by(labelled, fold=FOLDS, label=2),
            count_by(
                texts.select("fold", "label", term),
                fold=FOLDS,
                label=2,
                term=n_terms + 1,
            ),
        )

    def inverse_frequencies(self) -> np.ndarray:
        return 1 + np.log((1 + self.rows) / (1 + self.rows_with))

    def label_weights(self, folds: Sequence[int]) -> np.ndarray:
        (n_clean, n_toxic), (clean_freqs, toxic_freqs) = self.texts[list(folds)].sum(
            0
        ), self.texts_with[list(folds)].sum(0)
        base_rate = (n_toxic + 1) / (n_clean + n_toxic + 2)
        toxic_rate = (toxic_freqs + SMOOTHING_TEXTS * base_rate) / (
            clean_freqs + toxic_freqs + SMOOTHING_TEXTS
        )
        return (
            MIN_WEIGHT
            + ((toxic_rate - base_rate).clip(0) / (1 - base_rate)) ** EXCESS_POWER
        )


def _vectorize(bag: BagOfWords, weights: np.ndarray) -> Vector:
    """Return the in-vocabulary components of a text's L2-normalised vector."""
    terms, term_freqs, oov_sq_norm = bag
    values = _sublinear_tf(term_freqs) * weights[terms]
    return terms, values / (
        np.sqrt(values @ values + oov_sq_norm * weights[-1] ** 2) or 1.0
    )


@dataclass(frozen=True)
class Voters:
    """A k-NN classifier holding the indexed examples and the term ``weights`` used to vectorize them."""

    weights: np.ndarray
    is_telling: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, examples: pa.Table, counts: TermCounts, folds: Sequence[int]
    ) -> "Voters":
        """Build a classifier from the examples and labels in the given folds."""
        label_weights, examples = counts.label_weights(folds), examples.filter(
            np.isin(examples["fold"], folds)
        )
        weights = counts.inverse_frequencies() * label_weights
        vectors = [
            _vectorize(bag, weights)
            for bag in _as_bags(*examples.select(_BAG_COLUMNS).columns)
        ]
        doc_ids = examples["doc_id"].to_numpy()
        labels = examples["label"].to_numpy()
        # Sort by label and highest-weighted term so that similar examples share blocks, keeping block bounds tight.
        order = np.lexsort(
            (
                [
                    terms[values.argmax()] if len(terms) else -1
                    for terms, values in vectors
                ],
                labels,
            )
        )
        index = BlockMaxIndex.build([vectors[i] for i in order], len(weights))
        return cls(
            weights,
            label_weights >= _EVIDENCE_TERM_THRESHOLD,
            index,
            doc_ids[order],
            labels[order],
        )

    def poll(
        self, bag: BagOfWords, neighbours: int
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's weighted vote, its evidence terms, and its neighbours' indices and cosine similarities.

        Neighbours are weighted by cosine similarity. Adding 1 to the denominator limits the effect of distant ones.
        """
        terms, values = _vectorize(bag, self.weights)
        indices, cosines = self.index.nearest((terms, values), neighbours)
        vote = cosines @ self.labels[indices] / (cosines.sum() + 1)
        return (
            vote,
            terms[self.is_telling[terms] & (values >= _EVIDENCE_TERM_THRESHOLD)],
            indices,
            cosines,
        )


def _fit_calibration(
    examples: pa.Table, counts: TermCounts, neighbours: int
) -> np.ndarray:
    """Fit the intercept and slope that map votes to log odds, weighting examples by their label's inverse sampling rate."""
    bags = _as_bags(*examples.select(_BAG_COLUMNS).columns)
    votes = np.zeros(len(examples))
    folds = examples["fold"].to_numpy()
    labels = examples["label"].to_numpy()
    for fold in np.unique(folds):
        classifier = Voters.of(
            examples,
            counts,
            [train_fold for train_fold in range(FOLDS) if train_fold != fold],
        )
        votes[folds == fold] = [
            classifier.poll(bags[i], neighbours)[0]
            for i in np.flatnonzero(folds == fold)
        ]
    return platt_scaling(
        votes, labels, counts.texts.sum(0)[labels] / np.bincount(labels)[labels]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method, smoothing the targets to keep the coefficients finite."""
    n_toxic = labels.sum()
    features = np.column_stack([np.ones_like(votes), votes])
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (weights * probs * (1 - probs))[:, None]
        ) + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets)) + ridge * coefficients
        )
        coefficients -= step / max(1.0, np.abs(step).max() / 2)
    return coefficients

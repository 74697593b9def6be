import math
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from matchframe.llm import block_max, queries
from matchframe.llm.toxicity import platt_scaling, score_toxicity
from tests.builders import make_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, label int"
# Nonsense words used as placeholders for insults.
INSULTS = ["grox", "flurp", "snarg"]


def to_sparse(dense):
    return np.flatnonzero(dense), dense[dense > 0].astype(float)


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_index_matches_brute_force_including_ties(count):
    rng = np.random.default_rng(count)
    examples, query_vectors = (
        rng.integers(1, 4, (num_rows, 30)) * (rng.random((num_rows, 30)) < 0.1)
        for num_rows in (400, 60)
    )
    index = block_max.BlockMaxIndex.build(
        [to_sparse(row) for row in examples], 30, block_size=4
    )
    for query_vector in query_vectors:
        dot_products = examples @ query_vector
        expected = [
            i for i in (-dot_products).argsort(kind="stable")[:count] if dot_products[i]
        ]
        actual, scores = index.nearest(to_sparse(query_vector), count)
        assert (
            actual.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = block_max.BlockMaxIndex.build(
        [to_sparse(np.array([weight])) for weight in range(1, 1001)], 1, block_size=10
    )
    # These postings would rank first if their blocks were not pruned.
    index.weights[:900] = 5000
    assert index.nearest(to_sparse(np.array([1])), 2)[0].tolist() == [999, 998]


def brute_force_knn(rows: list[tuple], labels: dict[int, int], k: int) -> dict:
    """Return each document's score and top-k cosine similarities, using a dense TF-IDF matrix of all corpus terms."""
    term_counts = [
        Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for _, text in rows
    ]
    vocabulary = {term: i for i, term in enumerate(set().union(*term_counts))}
    tf = np.zeros((len(rows), len(vocabulary)))
    for row, counts in zip(tf, term_counts):
        row[[vocabulary[term] for term in counts]] = [
            1 + math.log(count) for count in counts.values()
        ]
    distinct_examples = {
        (text or "", labels[doc_id]): i
        for i, (doc_id, text) in enumerate(rows)
        if doc_id in labels
    }
    example_indices = np.array(list(distinct_examples.values()))
    y_true = np.array([label for _, label in distinct_examples])
    folds = (
        np.array(
            [
                xxhash.xxh64_intdigest(text.encode(), 42)
                for text, _ in distinct_examples
            ],
            "u8",
        ).view("i8")
        % 5
    )
    idf = 1 + np.log(
        (1 + len(rows)) / (1 + np.where(tf[example_indices].any(0), (tf > 0).sum(0), 1))
    )

    def compute_votes(train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        has_term = tf[example_indices[train_mask]] > 0
        prior = (y_true[train_mask].sum() + 1) / (train_mask.sum() + 2)
        excess_rate = (
            (y_true[train_mask] @ has_term + 2 * prior) / (has_term.sum(0) + 2) - prior
        ).clip(0) / (1 - prior)
        vectors = tf * idf * (0.002 + excess_rate**4)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
        cosines = vectors @ vectors[example_indices[train_mask]].T
        nearest = (-cosines).argsort(axis=1)[:, :k]
        cosines = np.take_along_axis(cosines, nearest, 1)
        return (cosines * y_true[train_mask][nearest]).sum(1) / (
            cosines.sum(1) + 1
        ), cosines

    out_of_fold_votes = np.array(
        [compute_votes(folds != fold)[0] for fold in range(5)]
    )[folds, example_indices]
    (intercept, slope), (votes, cosines) = platt_scaling(
        out_of_fold_votes, y_true, np.ones(len(y_true))
    ), compute_votes(folds >= 0)
    scores = 1 / (1 + np.exp(-intercept - slope * votes))
    return {
        doc_id: [score, *top_k[top_k > 0]]
        for (doc_id, _), score, top_k in zip(rows, scores, cosines)
        if doc_id is not None
    }


def test_scores_and_neighbours_match_brute_force_on_edge_cases(spark):
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3]} {INSULTS[doc_id % 2]}",
        )
        for doc_id in range(45)
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 200)] + [
        (200, generate_text(100, 30))
    ]
    rows = [
        *toxic_rows,
        *clean_rows,
        toxic_rows[0],
        *EDGE_CASE_ROWS,
        (300, f"{LONG_TEXT} GROX! grox, flurp"),
    ]
    labels_by_id = {
        **{doc_id: 1 for doc_id, _ in toxic_rows},
        **{doc_id: 0 for doc_id, _ in clean_rows},
        9000: 0,
    }
    label_rows = [*labels_by_id.items(), (9003, None), (None, 1), (0, 1)]
    scored_rows = score_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, label_rows), neighbours=5
    ).collect()
    actual = {row.doc_id: row for row in scored_rows}
    for doc_id, expected in brute_force_knn(rows, labels_by_id, 5).items():
        assert [
            actual[doc_id].score,
            *[neighbour.cosine for neighbour in actual[doc_id].neighbours],
        ] == pytest.approx(expected)
        assert all(
            neighbour.label == labels_by_id[neighbour.doc_id]
            for neighbour in actual[doc_id].neighbours
        )
    assert all(
        actual[doc_id].neighbours[0].doc_id == doc_id
        for doc_id in [*range(45), *range(100, 200)]
    )
    assert actual[9000][1:] == actual[9001][1:] and actual[9000].neighbours == []
    assert len(scored_rows) == len(rows) and {
        row.doc_id for row in scored_rows if row.score > 0.1
    } == {*range(45), 300}
    assert actual[300].score > 0.9 and actual[300].terms == ["flurp", "grox"]


@pytest.mark.parametrize(
    "bound, indexed",
    [({}, 200), ({"examples_per_label": 20}, 40), ({"bytes_per_label": 1}, 2)],
)
def test_texts_with_shared_prefix_are_indexed_up_to_per_label_limits(
    spark, bound, indexed
):
    rows = [(doc_id, f"{generate_text(0, 100)} own{doc_id}") for doc_id in range(200)]
    scored_df = score_toxicity(
        documents(spark, rows),
        make_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
        **bound,
    )
    assert (
        len(
            {
                neighbour.doc_id
                for row in scored_df.collect()
                for neighbour in row.neighbours
            }
        )
        == indexed
    )


def test_exceeding_max_labels_trains_on_sample_and_scores_all_rows(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {INSULTS[0] * (doc_id % 2)}")
        for doc_id in range(400)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows]
    )
    scored_rows = score_toxicity(
        documents(spark, rows), labels_df, max_labels=100
    ).collect()
    sampled_labels = {
        neighbour.doc_id: neighbour.doc_id % 2
        for row in scored_rows
        for neighbour in row.neighbours
    }
    expected = {
        doc_id: score
        for doc_id, (score, *_) in brute_force_knn(rows, sampled_labels, 15).items()
    }
    assert 70 < len(sampled_labels) < 130 and {
        row.doc_id: row.score for row in scored_rows
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows, labels, expected", [([(1, "grox")], [], [0.5]), ([], [(1, 1)], [])]
)
def test_empty_tables(spark, rows, labels, expected):
    scored_df = score_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [row.score for row in scored_df.collect()] == expected


@pytest.fixture(scope="module")
def flagged(spark, medium_dir):
    """Return the fraction of held-out documents predicted toxic, keyed by true label."""
    labels_df = queries.read_corpus(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    return dict(held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect())


def test_held_out_recall_is_high_and_false_positive_rate_is_low(flagged):
    assert flagged[1] >= 0.8 and flagged[0] <= 0.02


def test_held_out_recall_is_at_least_90_percent(flagged):
    assert flagged[1] >= 0.9

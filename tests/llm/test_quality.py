import zlib
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from matchframe.llm import definitions, queries
from matchframe.llm.quality_classifier import (
    NUM_FEATURES,
    Discriminant,
    score_quality,
    extract_features,
)
from matchframe.llm.quality_rules import RULES, Cascade, RuleProfile
from tests.builders import make_df
from tests.compare import diff_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    connect_duckdb_corpus,
    generate_text,
    has_no_python_operators,
    split_words,
)

# Synthetic low-quality texts, each built to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(3, 20)} {generate_text(2, 30)}",
    "repeated_lines": "\n".join([f"{generate_text(4, 60)}", *["again"] * 9]),
    "many_symbols": generate_text(5, 60).replace(" ", "# ", 7),
    "mostly_capitals": generate_text(6, 60).upper(),
    "few_letters": generate_text(7, 60).replace(" ", "12345 "),
    "odd_word_length": generate_text(8, 60).replace(" ", "o" * 15 + " "),
}


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    bigrams = list(zip(words, words[1:]))
    non_whitespace, patterns = "".join(words), [
        r"[#*$%&|<>]",
        r"\p{Lu}",
        r"[^\p{L}\p{M}]",
    ]
    ratio_terms = [
        *[
            (len(regex.findall(pattern, non_whitespace)), non_whitespace)
            for pattern in patterns
        ],
        (sum(len(word) <= 3 for word in words), words),
        (len(words) - len(set(words)), words),
        (len(bigrams) - len(set(bigrams)), words),
        (len(lines) - len(set(lines)), lines),
    ]
    ratios = [count / max(len(items), 1) for count, items in ratio_terms]
    return [
        *np.log1p([len(words), len(non_whitespace) / max(len(words), 1)]),
        *np.arcsin(np.sqrt(ratios)),
    ]


def reference_scores(class_samples, features, pooling, shrinkage):
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    all_samples = np.vstack(class_samples)
    pooled = np.average(
        covariances, axis=0, weights=[len(samples) for samples in class_samples]
    )
    log_scores = []
    for samples, covariance in zip(class_samples, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + shrinkage * np.diag(all_samples.var(0))
        centered = features - samples.mean(0)
        distances = (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        log_scores.append(
            np.log(len(samples) + 1) - distances / 2 - np.log(np.linalg.det(shrunk)) / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


class TestRules:
    def test_counts_match_reference_on_edge_case_rows(self, spark):
        rows = [
            *EDGE_CASE_ROWS,
            *enumerate(
                [
                    "a a a",
                    "a a a a",
                    "a b c x a b c",
                    "x\r\nx\nx\n \n \n",
                    *LOW_QUALITY_TEXTS.values(),
                ]
            ),
        ]
        docs = documents(spark, rows)
        result = Cascade.plan(docs).judge(docs, queries.BASE_COUNTS)
        assert Counter(row[:6] for row in result.collect()) == Counter(
            (doc_id, *reference_base_counts(text)) for doc_id, text in rows
        )
        assert has_no_python_operators(result)

    def test_hash_collisions_are_not_counted_as_repeated_phrases(self, spark):
        # With this many distinct phrases, about 20 pairs collide on the 33 hash bits that are compared first.
        docs = documents(spark, [(1, " ".join(map(str, range(600_000))))])
        cascade = Cascade([RuleProfile("short", RULES["too_few_words"], 1, 1)])
        assert cascade.judge(docs, ["n_repeat_words"]).first().n_repeat_words == 0

    def test_splits_words_only_on_ascii_whitespace(self, spark):
        docs = documents(
            spark,
            [(1, "a b\tc\nd\ve\ff\rg"), (2, "a\x1cb\x85c\xa0d\u2003e\u2028f\u3000g")],
        )
        cascade = Cascade([RuleProfile("short", RULES["too_few_words"], 1, 1)])
        assert {row.doc_id: row.n_words for row in cascade.judge(docs).collect()} == {
            1: 7,
            2: 1,
        }

    def test_each_rule_rejects_expected_text_and_clean_rows_are_unchanged(self, spark):
        docs = documents(
            spark,
            [
                *enumerate(LOW_QUALITY_TEXTS.values()),
                (None, generate_text(9, 50)),
                (None, generate_text(9, 50)),
                (99, None),
            ],
        )
        cascade = Cascade.plan(docs)
        failures = {
            doc_id: row.failed_rule
            for doc_id, row in collect_by_id(cascade.judge(docs)).items()
        }
        assert failures == {
            **dict(enumerate(LOW_QUALITY_TEXTS)),
            None: None,
            99: "too_few_words",
        }
        assert cascade.keep(docs).collect() == docs.filter("doc_id IS NULL").collect()

    def test_rules_are_ordered_by_marginal_rejections_per_cost(self, spark):
        def slow_predicate(doc):
            return (
                F.size(F.array_distinct(F.sequence(F.lit(0), doc["n_words"] + 200_000)))
                > 0
            )

        rules = {
            "never": lambda doc: doc["n_words"] < 0,
            "slow twin": lambda doc: slow_predicate(doc) & (doc["n_words"] <= 20),
            "slow": lambda doc: slow_predicate(doc) & (doc["n_words"] > 30),
            "quick": lambda doc: doc["n_words"] <= 20,
        }
        steps = Cascade.plan(
            documents(
                spark, [(size, generate_text(size, size)) for size in range(1, 41)]
            ),
            rules,
        ).steps
        assert [(step.name, step.rejection_rate) for step in steps[:2]] == [
            ("quick", 0.5),
            ("slow", 0.5),
        ]
        assert steps[1].nanoseconds > steps[0].nanoseconds

    def test_cascade_short_circuits_after_first_failed_rule(self, spark):
        asserting_rule = RuleProfile(
            "trap", lambda doc: F.assert_true(doc["n_words"] >= 50).isNotNull(), 1, 0
        )
        cascade = Cascade(
            [RuleProfile("short", RULES["too_few_words"], 1, 1), asserting_rule]
        )
        assert list(
            collect_by_id(
                cascade.keep(
                    documents(spark, [(1, "short"), (2, generate_text(1, 50))])
                )
            )
        ) == [2]

    def test_empty_input_preserves_rule_order(self, spark):
        docs = documents(spark, [])
        cascade = Cascade.plan(docs)
        assert [step.name for step in cascade.steps] == list(RULES) and cascade.judge(
            docs
        ).collect() == []

    def test_query_matches_reference_sql(self, spark, small_dir):
        expected = (
            connect_duckdb_corpus(small_dir)
            .sql(definitions.QUALITY_VERDICTS_SQL)
            .to_arrow_table()
        )
        assert (
            diff_tables(queries.quality_verdicts(spark, small_dir).toArrow(), expected)
            == ""
        )


class TestClassifier:
    def test_scores_match_reference_formula(self, spark):
        rng = np.random.default_rng(1)
        class_samples = [
            rng.normal(0, 2, (30, NUM_FEATURES)),
            rng.normal(0.5, 1, (50, NUM_FEATURES)),
        ]
        rows = [
            (label, sample)
            for label, samples in enumerate(class_samples)
            for sample in samples.tolist()
        ]
        model = Discriminant.fit(
            make_df(spark, "label int, statistics array<double>", rows), 0.2, 0.1
        )
        features = np.vstack(class_samples)
        assert model.probabilities(features) == pytest.approx(
            reference_scores(class_samples, features, 0.2, 0.1)
        )

    def test_features_match_reference_on_edge_case_rows(self, spark):
        rows = [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values())]
        for text, actual in (
            documents(spark, rows)
            .select("text", extract_features(F.col("text")))
            .collect()
        ):
            assert actual == pytest.approx(reference_statistics(text))

    def test_query_matches_python_reference(self, spark, small_dir):
        labelled_sql = "SELECT doc_id, text, coalesce(quality, -1) FROM documents LEFT JOIN labels USING (doc_id)"
        ids, texts, labels = zip(
            *connect_duckdb_corpus(small_dir)
            .sql(f"{labelled_sql} ORDER BY doc_id")
            .fetchall()
        )
        features = np.array([reference_statistics(text) for text in texts])
        held_out = np.array(
            [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids]
        )
        scores = reference_scores(
            [features[~held_out & np.equal(labels, label)] for label in (0, 1)],
            features,
            0.05,
            0.05,
        )
        actual = np.array(sorted(queries.quality_scores(spark, small_dir).collect()))
        assert actual == pytest.approx(
            np.column_stack([ids, held_out, scores, scores >= 0.3]), abs=1e-6
        )

    def test_held_out_accuracy_meets_per_class_thresholds(self, spark, small_dir):
        scores = queries.quality_scores(spark, small_dir)
        held_out = scores.filter("held_out").join(
            queries.read_corpus(spark, small_dir, "labels"), "doc_id"
        )
        accuracy = dict(
            held_out.groupBy("quality")
            .agg(F.expr("avg(int(predicted = quality))"))
            .collect()
        )
        assert accuracy[0] >= 0.9 and accuracy[1] >= 0.95

    def test_edge_case_rows_and_labels_produce_valid_probabilities(self, spark):
        labels = [
            (9000, 0),
            (9003, 0),
            (9003, 1),
            (9008, 1),
            (9004, None),
            (None, 1),
            (1, 0),
            (9005, 7),
        ]
        rows = score_quality(
            documents(spark, EDGE_CASE_ROWS),
            make_df(spark, "doc_id bigint, label int", labels),
        ).collect()
        scores = dict(rows)
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert scores[9000] == scores[9001] < 0.5 < min(scores[9003], scores[9008])

    @pytest.mark.parametrize(
        "rows, labels, expected",
        [([(1, "a")], [], [0.5]), ([(1, "a")], [(1, 1)], [2 / 3]), ([], [(1, 1)], [])],
    )
    def test_score_falls_back_to_prior_when_a_class_is_missing(
        self, spark, rows, labels, expected
    ):
        scored = score_quality(
            documents(spark, rows), make_df(spark, "doc_id bigint, label int", labels)
        )
        assert [row.score for row in scored.collect()] == pytest.approx(expected)

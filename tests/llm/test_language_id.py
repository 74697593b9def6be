import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm import kneser_ney, queries
from matchframe.llm.kneser_ney import (
    ALPHABET_SIZE,
    KneserNey,
    iter_ngram_chunks,
    cross_entropies,
)
from matchframe.llm.language_id import LanguageIdentifier
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, generate_text

SYLLABLES = {"aa": "ba ko mi tu re sa lo ne vi da", "bb": "sch ung ver keit ach pf ö ß"}
FOREIGN_TEXT = generate_text(1, 80, "zyx qwj при вет")


def fit_language_model(text, order=3):
    (chunk,) = iter_ngram_chunks([text], order)
    return KneserNey.fit(chunk.grams, np.bincount(chunk.uses))


def extract_trigrams(text):
    return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    discounted = max(counts[ngram] - discount, 0)
    return (
        (discounted + discount * len(context_counts) * backoff) / sum(context_counts)
        if context_counts
        else backoff
    )


def test_cross_entropy_matches_reference_regardless_of_chunk_size(monkeypatch):
    training_text = generate_text(1, 40)
    texts = [generate_text(2, 10), "", "unseen ÿ", generate_text(1, 5)]
    model = fit_language_model(training_text)
    counts = Counter(extract_trigrams(training_text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in extract_trigrams(text)
            ]
        )
        for text in texts
    ]
    unchunked = cross_entropies([model], texts)
    monkeypatch.setattr(kneser_ney, "_CHUNK_CHARS", 7)
    assert (
        unchunked[:, 0] == pytest.approx(expected)
        and (cross_entropies([model], texts) == unchunked).all()
    )


def test_probabilities_sum_to_one():
    ngrams = np.column_stack(
        [np.full((ALPHABET_SIZE, 2), [ord("b"), ord("a")]), np.arange(ALPHABET_SIZE)]
    )
    assert fit_language_model(generate_text(1, 40)).probabilities(
        ngrams.astype(np.uint32)
    ).sum() == pytest.approx(1)


def test_classifies_edge_case_rows_and_rejects_unknown_languages(spark):
    examples = [
        (seed, generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    edge_cases = [
        (1, None, "cc"),
        (2, "123", "cc"),
        (None, FOREIGN_TEXT, None),
        examples[0],
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, examples + edge_cases, "lang string"),
        documents_per_language=50,
    )
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(100, 20, SYLLABLES["bb"])),
            (2, FOREIGN_TEXT),
        ],
    )
    rows = identifier.identify(docs).collect()
    actual = {row.doc_id: row for row in rows}
    assert identifier.languages == ["aa", "bb"] and len(rows) == docs.count()
    assert {actual[key][1:] for key in (9000, 9001, 9002, 9004)} == {
        ("und", 0.0, None, True)
    }
    assert [(actual[key].lang_pred, actual[key].score > 0.99) for key in (9008, 1)] == [
        ("aa", True),
        ("bb", True),
    ]
    assert actual[2].rejected and actual[2].lang_pred in SYLLABLES
    # One short word of known characters is not enough evidence to reject a text as an unknown language.
    expected = docs.filter("doc_id IN (1, 9008) OR text = 'one'")
    assert Counter(identifier.keep(docs).collect()) == Counter(expected.collect())


def test_predictions_match_reference_models_fit_on_all_sampled_ngrams(spark):
    examples = [
        (seed, generate_text(seed, 12, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(12)
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, examples, "lang string"), order=3
    )
    counts = {}
    for lang in SYLLABLES:
        texts = [text for _, text, label in examples if label == lang]
        hashes = np.array(
            [xxhash.xxh64_intdigest(text.encode(), 42) for text in texts], "u8"
        ).view("i8")
        training_texts = [
            text
            for text, text_hash in zip(texts, hashes)
            if text_hash % 5 or text_hash == hashes.min()
        ]
        counts[lang] = Counter(
            ngram for text in training_texts for ngram in extract_trigrams(text)
        )
    texts = [generate_text(50, 5), generate_text(51, 5, SYLLABLES["bb"]), "bako schung"]
    for row in identifier.identify(documents(spark, list(enumerate(texts)))).collect():
        ngrams = extract_trigrams(texts[row.doc_id])
        entropy = {
            lang: -np.log2(
                [reference_probability(counts[lang], ngram) for ngram in ngrams]
            ).mean()
            for lang in counts
        }
        assert (row.lang_pred, row.cross_entropy) == (
            min(entropy, key=entropy.get),
            pytest.approx(min(entropy.values())),
        )
    with pytest.raises(ValueError, match="more than 1 values"):
        LanguageIdentifier.fit(
            documents(spark, examples, "lang string"), max_languages=1
        )


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], "lang string"
    )
    rows = LanguageIdentifier.fit(docs).identify(docs).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in rows] == [
        ("yy", pytest.approx(0.5), False)
    ] * 2


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    empty_df = documents(spark, [], "lang string")
    identifier = LanguageIdentifier.fit(empty_df)
    actual = collect_by_id(
        identifier.identify(documents(spark, [(1, "words"), (2, None)]))
    )
    assert actual == {1: (1, "und", 0.0, None, False), 2: (2, "und", 0.0, None, True)}
    assert identifier.identify(empty_df).collect() == []


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, small_dir):
    held_out = queries.document_languages(spark, small_dir).filter("held_out")
    joined_df = held_out.join(queries.read_corpus(spark, small_dir), "doc_id")
    accuracy, rejection_rate = joined_df.agg(
        F.expr("avg(int(lang = lang_pred))"), F.expr("avg(int(rejected))")
    ).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.02

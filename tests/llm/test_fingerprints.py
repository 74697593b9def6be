import struct
from collections import Counter
from functools import reduce
from statistics import fmean

import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm.fingerprints import MinHash, fingerprint_documents
from tests.builders import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    generate_text,
    has_no_python_operators,
    shingles_of,
    split_words,
)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    left, right = (minhash.fingerprint(F.col(name)) for name in ("ours", "theirs"))
    df = make_df(spark, "ours string, theirs string", pairs).select(
        minhash.likeness(left, right)
    )
    return [similarity for (similarity,) in df.collect()]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def xxhash64(*values):
    """Reproduce Spark's ``xxhash64``, where each value's hash is the seed for the next."""
    return to_signed_int64(
        reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)
    )


def murmur3(*numbers):
    """Reproduce Spark's ``hash`` for integers, using the MurmurHash3 constants."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) % 2**32

    state = 42
    for number in numbers:
        state ^= rotate_left(number * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32 ^ 4
        for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
            state = (state ^ state >> shift) * factor % 2**32
    return state


def plain_bins(text):
    """Return the four stored bits for each of the text's 256 MinHash bins."""
    words = [word.encode() for word in split_words((text or "").lower())]
    hashes = [
        to_signed_int64(2 * xxhash64(*words[i : i + 5]))
        for i in range(max(len(words) - 4, 1))
    ]
    minima = {128 + (value >> 56): value for value in sorted(hashes, reverse=True)}

    def densify_bin(bin_id):
        bin_bytes = struct.pack("<i", bin_id)
        probes = [murmur3(bin_id, attempt) % 256 for attempt in range(8)]
        fallbacks = sorted(
            minima,
            key=lambda candidate: xxhash64(
                bin_bytes, struct.pack("<q", candidate - 128)
            ),
        )
        return xxhash64(
            bin_bytes,
            struct.pack(
                "<q", next(minima[i] for i in probes + fallbacks if i in minima)
            ),
        )

    return [
        (minima[bin_id] >> 1 if bin_id in minima else densify_bin(bin_id)) % 16
        for bin_id in range(256)
    ]


def test_fingerprints_and_similarities_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(length, generate_text(length, length)) for length in (4, 5, 6, 30, 300)],
    ]
    actual = fingerprint_documents(documents(spark, rows)).collect()
    unpacked = [
        (key, *[word >> shift & 15 for word in packed for shift in range(0, 64, 4)])
        for key, packed in actual
    ]
    assert Counter(unpacked) == Counter((key, *plain_bins(text)) for key, text in rows)

    pairs = [
        (generate_text(1, 80), generate_text(seed, length))
        for seed, length in [(1, 80), (1, 60), (1, 10), (2, 80)]
    ]
    match_rates = [
        fmean(left == right for left, right in zip(*map(plain_bins, pair)))
        for pair in pairs
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [max((16 * rate - 1) / 15, 0) for rate in match_rates]
    )


@pytest.mark.parametrize(
    "words, minhash",
    [(12, MinHash()), (900, MinHash()), (100, MinHash(bins=512, bits=1))],
)
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(spark, words, minhash):
    pairs = [
        (
            generate_text(seed, words),
            f"{generate_text(seed, words * 3 // 4)} {generate_text(-seed, words // 4)}",
        )
        for seed in range(2, 42)
    ]
    expected = [jaccard(*map(shingles_of, pair)) for pair in pairs]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, pairs, minhash), expected
        )
    ]
    assert abs(fmean(errors)) < 0.02 and max(map(abs, errors)) < 0.15


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, [(f"word{i}", f"other{i}") for i in range(100)]
            )
        )
        < 0.1
    )


def test_long_text_is_not_truncated(spark):
    (similarity,) = estimate_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])]
    )
    assert similarity == pytest.approx(0.5, abs=0.12)


def test_edge_case_rows_are_preserved_and_equal_texts_share_fingerprints(spark):
    result = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    rows = result.collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in rows
    } == {16}
    assert (
        fingerprints[9000]
        == fingerprints[9001]
        == fingerprints[9002]
        != fingerprints[9003]
    )
    assert sum(row.fingerprint == fingerprints[9003] for row in rows) == 3
    assert has_no_python_operators(result)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_bin_count_that_cannot_be_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)

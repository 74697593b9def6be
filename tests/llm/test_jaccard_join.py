import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchframe.llm import definitions, jaccard_join, queries
from matchframe.llm.components import connected_components
from matchframe.llm.parity_sketch import Similarity
from tests.builders import make_df, settings
from tests.compare import diff_tables
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    connect_duckdb_corpus,
    jaccard,
    generate_text,
    shingles_of,
)

SIMILARITY = Similarity(Fraction(3, 4), 5)


def brute_force_jaccard_join(rows, threshold=0.75, width=5):
    shingle_sets = [(doc_id, shingles_of(text, width)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and right_id not in groups[left_id]
            and jaccard(left, right) >= threshold
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_segment_collision_text():
    """Return seven words whose three shingles hash to one segment, forcing the sketch to emit an empty segment."""
    texts = [
        make_numbered_words(start, start + 7) for start in range(10**6, 10**6 + 60_000)
    ]
    shingle_sets = SIMILARITY.shingle_sets(pa.array(texts))
    return next(
        text
        for text, shingles in zip(texts, shingle_sets)
        if len(SIMILARITY.segments(shingles, 7)[0]) == 1
    )


def test_groups_match_brute_force_on_borderline_and_edge_case_rows(spark):
    passage = generate_text(1, 80)
    collision_text = make_segment_collision_text()
    texts = [
        # One pair exactly at the 0.75 threshold across two size bands, and one pair just below it.
        *[
            make_numbered_words(0, 124),
            make_numbered_words(0, 164),
            make_numbered_words(1000, 1123),
            make_numbered_words(1000, 1164),
        ],
        # A transitive chain of matches whose endpoints share no shingles.
        *[
            make_numbered_words(2000 + 10 * step, 2084 + 10 * step)
            for step in range(10)
        ],
        *[f"{passage} {generate_text(100 + size, size)}" for size in range(8, 40)],
        *[
            collision_text,
            f"{collision_text} more",
            "ONE",
            "É b",
            "é b",
            "a  b\nC",
            "A B c",
            apply_random_edits(LONG_TEXT, 1, 900),
        ],
    ]
    rows = [
        *zip(random.Random(1).sample(range(-50, 500), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (9004, "a b c"),
    ]
    groups = jaccard_join.near_duplicate_groups(documents(spark, rows))
    assert Counter(map(tuple, groups.collect())) == brute_force_jaccard_join(rows)


def test_tiling_skewed_group_preserves_all_matches(spark):
    template = generate_text(2, 60)
    texts = [
        *[apply_random_edits(template, seed, seed % 9) for seed in range(300)],
        *[generate_text(seed, 30) for seed in range(3, 60)],
    ]
    rows = list(zip(random.Random(2).sample(range(10**12), len(texts)), texts))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups = jaccard_join.near_duplicate_groups(
            documents(spark, rows), 0.6, shingle_words=3, tile_side=16
        )
    assert Counter(map(tuple, groups.collect())) == brute_force_jaccard_join(
        rows, 0.6, 3
    )


@pytest.fixture
def pair_counts(monkeypatch) -> Counter:
    """Count the sketches that the join assigns to tiles and the candidate pairs it verifies."""
    counts = Counter()
    compare = jaccard_join._compare_sketches
    verify = jaccard_join._verify

    def counting_compare(tiles, *args):
        counts["dealt"] += tiles.selectExpr("explode(entries)").count()
        counts["probes"] += (
            tiles.selectExpr("inline(entries)")
            .filter("probing AND reach < 1e9")
            .count()
        )
        return compare(tiles, *args)

    def counting_verify(pairs, *args):
        counts["verified"] += pairs.count()
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_compare_sketches", counting_compare)
    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    return counts


def test_join_scales_linearly_for_pages_sharing_only_a_template(spark, pair_counts):
    # Every pair has a Jaccard index of 0.72, except for the two near-duplicate variants of each page.
    pages = [
        f"{make_numbered_words(0, 104)} {make_numbered_words(1000 * page, 1000 * page + 18)}"
        for page in range(1, 1001)
    ]
    rows = list(
        enumerate(f"{page} {suffix}" for page in pages for suffix in ("yes", "no"))
    )
    groups = jaccard_join.near_duplicate_groups(documents(spark, rows))
    assert sorted(groups.collect()) == [
        (doc_id, 119, doc_id - doc_id % 2) for doc_id, _ in rows
    ]
    assert pair_counts["probes"] == 0 and max(
        pair_counts["dealt"], pair_counts["verified"]
    ) < 10 * len(rows)


def test_skewed_bucket_preserves_matches_at_threshold(spark):
    # Two pages match if they have at most 33 non-template words in total. Some also share a second passage or an ID.
    rng = random.Random(4)
    template = make_numbered_words(0, 104)
    sizes = [14, 16, 17, *rng.choices(range(19, 24), k=200)]
    texts = [
        f"{template} {make_numbered_words(1000 * i, 1000 * i + size)}"
        for i, size in enumerate(sizes, start=1)
    ]
    texts += [
        f"{template} {make_numbered_words(500, 520)} {make_numbered_words(-50 * i, 20 + i // 3 - 50 * i)}"
        for i in range(1, 6)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    rows.append((rows[50][0], f"{template} {make_numbered_words(700, 730)}"))
    groups = jaccard_join.near_duplicate_groups(documents(spark, rows), tile_side=64)
    assert Counter(map(tuple, groups.collect())) == brute_force_jaccard_join(rows)


def test_deduplication_breaks_ties_deterministically_on_extra_columns(spark):
    rows = [(1, "same", source) for source in "dbac"] + [
        (2, None, "b"),
        (2, None, "a"),
        (None, "same", "z"),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, source string", rows
    ).repartition(3)
    assert set(jaccard_join.drop_near_duplicates(docs).collect()) == {
        (1, "same", "a"),
        (2, None, "a"),
        rows[-1],
    }


def test_query_matches_reference_sql(spark, small_dir):
    expected = (
        connect_duckdb_corpus(small_dir)
        .sql(definitions.NEAR_DUPLICATE_GROUPS_SQL)
        .to_arrow_table()
    )
    assert len(set(expected["component_id"].to_pylist())) < len(expected)
    assert (
        diff_tables(queries.near_duplicate_groups(spark, small_dir).toArrow(), expected)
        == ""
    )


@pytest.mark.parametrize("words", [6, 40, 700])
def test_sketch_distance_is_bounded_by_symmetric_difference(words):
    texts = [
        apply_random_edits(generate_text(words, words), seed, seed)
        for seed in range(12)
    ]
    for left, right in combinations(SIMILARITY.shingle_sets(pa.array(texts)), 2):
        band, distance = SIMILARITY.bands(len(left))[-1], len(np.setxor1d(left, right))
        bits = [
            int.from_bytes(SIMILARITY.parity_bits(shingles, band), "big")
            for shingles in (left, right)
        ]
        keys = [
            set(SIMILARITY.segments(shingles, band)[0]) for shingles in (left, right)
        ]
        assert (
            distance / 2 <= (bits[0] ^ bits[1]).bit_count() <= distance
            and len(keys[0] - keys[1]) <= distance
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 230)],
        (500, 500),
        (None, 600),
        (200, 999),
    ]
    actual = connected_components(
        make_df(spark, "one bigint, other bigint", edges)
    ).collect()
    expected = {
        **dict.fromkeys(sorted(path)[1:], min(path)),
        **dict.fromkeys([*range(201, 230), 999], 200),
    }
    assert sorted(actual) == sorted(expected.items())


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).collect() == []

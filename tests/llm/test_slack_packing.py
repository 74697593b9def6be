import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchframe.llm import queries
from matchframe.llm.slack_packing import solve_subset_sum, pack_tightly, plan_bins
from matchframe.llm.token_streams import TokenStream
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    disable_partition_coalescing,
)
from tests.work import measured_work


def sum_lengths(length_counts: dict[int, int]) -> int:
    return sum(length * count for length, count in length_counts.items())


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    return pieces


def validate_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that sequences are numbered from 0, contiguous and within capacity; return their sorted lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return sorted(lengths.values())


def test_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        available = {length: rng.randrange(5) for length in rng.sample(range(1, 40), 4)}
        capacity = rng.randrange(70)
        sums = [
            sum_lengths(dict(zip(available, counts)))
            for counts in product(*[range(n + 1) for n in available.values()])
        ]
        subset = solve_subset_sum(available, capacity)
        assert sum_lengths(subset) == max(
            value for value in sums if value <= capacity
        ) and subset <= Counter(available)


def test_bin_plan_beats_best_fit_decreasing():
    # Best-fit decreasing packs 5 and 4 together and needs three bins.
    assert list(plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_bin_plan_for_large_corpus_is_compact_and_near_optimal():
    rng, capacity = random.Random(2), 512
    histogram = {
        length: int(1e10 * rng.random() * math.exp(-length / 150))
        for length in range(1, capacity + 1)
    }
    plan = list(plan_bins(histogram, capacity))
    packed_counts = Counter()
    for length_counts, num_bins in plan:
        assert sum_lengths(length_counts) <= capacity
        packed_counts.update(
            {length: count * num_bins for length, count in length_counts.items()}
        )
    assert packed_counts == Counter(histogram) and len(plan) < 3 * capacity
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum_lengths(histogram) / capacity
    )


@pytest.mark.parametrize("capacity", [64, 2048])
def test_edge_case_documents_are_split_only_when_over_capacity(spark, capacity):
    rows = [*EDGE_CASE_ROWS, *[(i, generate_text(i, i)) for i in range(80)]]
    rows += [
        (100 + i, " a" * (size - 1))
        for i, size in enumerate([capacity, capacity + 1, 2 * capacity])
    ]
    stream = TokenStream.load(queries.vocabulary_path(queries.TOKENIZER_FILE), 0)
    pieces = pack_tightly(
        documents(spark, rows).selectExpr("*", "1 AS part", "2 AS piece"),
        stream,
        capacity,
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(rows, capacity)
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    validate_sequence_lengths(pieces, capacity)


def test_skewed_length_is_distributed_and_partitioning_adds_no_sequences(
    spark, as_if_huge
):
    rows = (
        [(None, bytes(4 * 30))] * 3000
        + [(i, bytes(4 * (i % 70))) for i in range(700)]
        + [(1, None)]
    )
    docs = make_df(spark, "doc_id bigint, ids binary", rows)
    with disable_partition_coalescing(spark), measured_work(spark) as metrics:
        pieces = pack_tightly(docs.repartition(16), None, 100).collect()
    assert len(pieces) == 3690 and metrics.largest_task < 1200
    assert validate_sequence_lengths(pieces, 100) == validate_sequence_lengths(
        pack_tightly(docs.coalesce(1), None, 100).collect(), 100
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_tightly(make_df(spark, "doc_id bigint, ids binary"), None).collect() == []
    )


def test_corpus_sequence_count_is_near_lower_bound(spark, small_dir):
    pieces = queries.tightly_packed_pieces(spark, small_dir).collect()
    rows = queries.read_corpus(spark, small_dir).select("doc_id", "text").collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(rows, 2048)
    lengths = validate_sequence_lengths(pieces, 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)

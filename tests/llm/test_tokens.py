import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchframe.llm import bpe, packing, queries
from matchframe.llm.bpe import SPLIT_PATTERN, BytePairCodec
from matchframe.llm.token_streams import TokenStream
from tests.builders import make_df, settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *"aZé漢1٣.' \n\t\r",
    "  ",
    "'s",
    "'ll",
    "the",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "€",
    "🙂",
]
# Randomly generated texts that exercise pre-tokenization boundaries.
FUZZ_ROWS = [
    (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)))
    for seed in range(600)
]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(queries.vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def encoding(codec):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def make_tokenizer(file_name):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return lambda text: token_ids_to_bytes(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )


class TestBytePairs:
    def test_encoding_matches_tiktoken_and_round_trips(self, spark, codec, encoding):
        rows = [
            *EDGE_CASE_ROWS,
            *FUZZ_ROWS,
            (700, "a" * 20_000),
            *[(701, "the same row again")] * 300,
        ]
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
            actual = (
                codec.encode(documents(spark, rows))
                .withColumn("back", codec.decode(F.col("ids")))
                .collect()
            )
        expected = [
            (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
            for doc_id, text in rows
        ]
        assert Counter(
            (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual
        ) == Counter(expected)

    def test_pre_tokenization_matches_tiktoken_for_all_code_points(
        self, spark, codec, encoding
    ):
        characters = [
            chr(code_point)
            for code_point in range(0x110000)
            if not 0xD800 <= code_point < 0xE000
        ]
        # 's is split off as a separate word only after a letter, a digit or whitespace.
        texts = [
            "'s".join(characters[start : start + 4096]) + "'s"
            for start in range(0, len(characters), 4096)
        ]
        actual = (
            codec.encode(documents(spark, list(enumerate(texts))).repartition(8))
            .toArrow()
            .sort_by("doc_id")
        )
        for text, ids in zip(texts, actual["ids"].to_numpy(), strict=True):
            assert np.array_equal(
                ids, encoding.encode_ordinary(text)
            ), f"from U+{ord(text[0]):X} on"

    def test_each_distinct_word_is_encoded_once(self, codec, monkeypatch):
        words = [f" word{i}" for i in range(3000)]
        encode_counts = Counter()
        monkeypatch.setattr(
            tiktoken.Encoding,
            "encode_ordinary",
            lambda _, word: encode_counts.update([word]) or [0],
        )
        batches = [
            pa.record_batch({"doc_id": [start], "words": [words[start:] * 2]})
            for start in (0, 500, 2000)
        ]
        bucketed = pa.Table.from_batches(
            block.words_by_bucket() for block in bpe._build_blocks(batches, 4)
        )
        for bucket in range(4):
            list(
                bpe._encode_words(
                    bucketed.filter(
                        bucketed["bucket"].to_numpy() == bucket
                    ).to_batches(),
                    codec.ranks,
                )
            )
        assert encode_counts == Counter(words)

    @pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
    def test_empty_input_produces_no_tokens(self, spark, codec, rows):
        assert sorted(codec.encode(documents(spark, rows)).collect()) == [
            (doc_id, []) for doc_id, _ in rows
        ]

    def test_unknown_ids_decode_to_null(self, spark, codec):
        ids_df = make_df(
            spark,
            "ids array<int>",
            [([0],), (None,), ([],), ([0, 10**6],), ([None],), ([0, 0],)],
        )
        decoded = ids_df.coalesce(1).select(codec.decode(ids_df.ids)).collect()
        assert [value for (value,) in decoded] == [b"!", None, b"", None, None, b"!!"]

    def test_round_trip_query_hashes_every_document(self, spark, tiny_dir, encoding):
        def compute_expected(text):
            ids = encoding.encode_ordinary(text)
            return (
                len(ids),
                hashlib.sha256(token_ids_to_bytes(ids)).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )

        docs = queries.read_corpus(spark, tiny_dir).collect()
        actual = queries.token_round_trip(spark, tiny_dir).collect()
        assert sorted(actual) == sorted(
            (doc.doc_id, *compute_expected(doc.text)) for doc in docs
        )


def validate_sequence_lengths(pieces):
    """Assert that each sequence is contiguous and return the sorted sequence lengths in tokens."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


class TestPacking:
    @pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
    def test_token_ids_match_full_text_tokenization(self, spark, name):
        rows = [*EDGE_CASE_ROWS, *FUZZ_ROWS]
        encode = make_tokenizer(name)
        actual = (
            TokenStream.load(queries.vocabulary_path(name), 0)
            .tokenize(documents(spark, rows))
            .collect()
        )
        assert Counter((doc_id, bytes(ids)) for doc_id, ids in actual) == Counter(
            (doc_id, encode(text)) for doc_id, text in rows
        )

    def test_query_packs_every_token_once_with_bounded_padding(self, spark, small_dir):
        encode = make_tokenizer(queries.TOKENIZER_FILE)
        pieces = queries.packed_pieces(spark, small_dir).collect()
        encoded_docs = {
            doc.doc_id: encode(doc.text)
            for doc in queries.read_corpus(spark, small_dir).collect()
        }
        packed_counts = Counter()
        for piece in sorted(pieces):
            token_bytes = encoded_docs[piece.doc_id]
            assert (piece.start, 4 * piece.doc_tokens) == (
                packed_counts[piece.doc_id],
                len(token_bytes),
            )
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
            )
            packed_counts[piece.doc_id] += piece.length
        assert packed_counts == {
            doc_id: len(token_bytes) // 4
            for doc_id, token_bytes in encoded_docs.items()
        }
        assert all(
            1016 <= length <= 1024 for length in validate_sequence_lengths(pieces)[1:]
        )

    def test_packs_edge_case_rows_and_merges_partial_sequences_across_partitions(
        self, spark
    ):
        rows = [
            (size % 7 or None, list(range(size)))
            for size in [*range(1, 60), 32, 32, 500]
        ]
        encoded_rows = [(doc_id, token_ids_to_bytes(ids)) for doc_id, ids in rows]
        tokens_df = make_df(
            spark, "doc_id bigint, ids binary", [*encoded_rows, (1, None), (2, b"")]
        )
        pieces = packing.pack(
            tokens_df.withColumn("start", F.lit("x")).repartition(5), None, 32, 3, 2
        ).collect()
        actual = Counter(
            (piece.doc_id, token)
            for piece in pieces
            for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
        assert actual == Counter(
            (doc_id, token) for doc_id, ids in rows for token in ids
        )
        assert all(
            piece.ids
            == token_ids_to_bytes(range(piece.start, piece.start + piece.length))
            for piece in pieces
        )
        assert all(
            30 <= length <= 32 for length in validate_sequence_lengths(pieces)[1:]
        )

    def test_packer_selects_best_fit_and_emits_fullest_window(self):
        packer = packing.BestFitPacker(capacity=10, open_windows=2, max_padding=9)
        pieces = [
            packing.Piece(size, 0, size, memoryview(bytes(4 * size)))
            for size in (5, 7, 2, 6, 4)
        ]
        assert [
            [len(piece) for piece in window.pieces] for window in packer.place(pieces)
        ] == [[7, 2], [6, 4]]
        assert [window.room for window in packer.windows] == [5]

    def test_sequences_are_padded_unless_length_is_power_of_two(self, spark):
        rows = [
            (1, 2, 1, token_ids_to_bytes([3])),
            (1, 0, 2, token_ids_to_bytes([1, 2])),
            (2, 0, 2, token_ids_to_bytes([4, 5])),
        ]
        pieces_df = make_df(
            spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
        )
        sequences = sorted(
            packing.assemble_sequences(pieces_df, capacity=6, pad_id=9).collect()
        )
        assert sequences == [
            (1, 3, token_ids_to_bytes([1, 2, 3, 9, 9, 9])),
            (2, 2, token_ids_to_bytes([4, 5])),
        ]

    def test_empty_input_produces_no_pieces(self, spark):
        assert queries.pack_documents(documents(spark, [])).collect() == []

"""Distributed byte-level BPE tokenisation that encodes each distinct word in a corpus only once.

Texts are split into pre-tokens ("words"), which are pre-aggregated per block of documents into the block's
distinct words and their positions. The words are hash-partitioned into buckets, so each is encoded only once.
The token ids are then joined back to the blocks and reassembled by position. A frequent word is shuffled once
per block rather than once per occurrence, which avoids key skew.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import (
    Batches,
    binary_array,
    bytes_and_offsets,
    concatenate_runs,
    lengths_to_offsets,
    python_values,
    run_starts,
)
from matchframe.llm.frames import select_id_and_text, get_shuffle_partitions
from matchframe.llm.split_patterns import pattern_for_jvm
from matchframe.llm.text import matches

# The pre-tokenisation regex that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Recommended Arrow batch size for encoding. Counting or reassembling a block uses many times its size in memory.
BLOCK_BYTES = 8 * 2**20
# Bounds task memory: a task caches one bucket's distinct words at a time, which can't exceed its share of the text.
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
# One row per (block, bucket), holding a list of bytes or token ids for each word.
_BUCKET_LISTS_SCHEMA = "block binary, bucket bigint, lengths binary, items binary"
_LAYOUT_SCHEMA = "block binary, doc_ids array<bigint>, word_counts binary, positions binary, buckets binary"


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokeniser, defined by a mapping from token bytes to rank (the token id) and a pre-tokenisation regex."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

        Null or empty text gives an empty array. Duplicate rows and rows with a null id are encoded normally. Other
        columns are ignored, so their names can't conflict. Empty input returns no rows.

        Words are hashed into ``num_buckets`` buckets, which by default scales with the total text size. ``docs`` is
        evaluated twice, for the words and for their positions, so its rows and partitioning must be deterministic.
        A block is one Arrow batch, so run the action in :func:`frames.limit_arrow_batch_bytes` with :data:`BLOCK_BYTES`.
        """
        docs, pattern = select_id_and_text(docs), pattern_for_jvm(
            docs.sparkSession, self.pattern
        )
        if not num_buckets:
            text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            num_buckets = max(
                get_shuffle_partitions(docs), text_bytes // _TEXT_BYTES_PER_BUCKET
            )
        # Sort so that both passes, and any task retries, produce the same blocks.
        sorted_df = docs.sortWithinPartitions("doc_id", "text")
        words_df = sorted_df.select(
            "doc_id", matches(F.col("text"), pattern).alias("words")
        )

        def extract_distinct_words(batches: Batches) -> Batches:
            return (
                block.words_by_bucket()
                for block in _build_blocks(batches, num_buckets)
                if len(block.words)
            )

        def extract_layouts(batches: Batches) -> Batches:
            return (block.layout() for block in _build_blocks(batches, num_buckets))

        def encode_bucket(batches: Batches) -> Batches:
            return _encode_words(batches, self.ranks)

        encoded_df = (
            words_df.mapInArrow(extract_distinct_words, _BUCKET_LISTS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(encode_bucket, _BUCKET_LISTS_SCHEMA)
        )
        block_tokens_df = encoded_df.groupBy("block").agg(
            F.collect_list(F.struct("bucket", "lengths", "items")).alias("answers")
        )
        joined_df = words_df.mapInArrow(extract_layouts, _LAYOUT_SCHEMA).join(
            block_tokens_df.hint("merge"), "block", "left"
        )
        return joined_df.mapInArrow(
            _reassemble_documents, "doc_id bigint, ids array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes, returning null if the array is null or contains an unknown id.

        The lookup table is only as large as the vocabulary, so each task uses a local copy.
        """
        token_ids = pa.array(self.ranks.values(), pa.int32())
        token_bytes = pa.array(self.ranks.keys(), pa.binary())

        @F.arrow_udf("binary")
        def join_token_bytes(id_lists: pa.Array) -> pa.Array:
            vocab_indices = pc.index_in(id_lists.flatten(), token_ids)
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            is_invalid = np.array(id_lists.is_null())
            is_invalid[
                offsets.searchsorted(
                    np.flatnonzero(vocab_indices.is_null()), side="right"
                )
                - 1
            ] = True
            return pc.if_else(
                is_invalid,
                None,
                concatenate_runs(token_bytes, vocab_indices.fill_null(0), offsets),
            )

        return join_token_bytes(ids)


def _compress_array(values: np.ndarray, dtype: str = "<u4") -> bytes:
    """Compress integers for a shuffle, splitting them into byte planes first because the high bytes are mostly zero."""
    values = np.ascontiguousarray(values, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes(), 1
    )


def _decompress_array(compressed: bytes, dtype: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)


@dataclass(frozen=True)
class _DocumentBlock:
    """A dictionary-encoded document batch: distinct ``words``, most frequent first, and each position's word index."""

    key: bytes
    doc_ids: pa.Array
    word_counts: np.ndarray
    words: pa.Array
    buckets: np.ndarray
    positions: np.ndarray

    def words_by_bucket(self) -> pa.RecordBatch:
        order = self.buckets.argsort(kind="stable")
        buckets, (data, offsets) = self.buckets[order], bytes_and_offsets(
            self.words.take(order)
        )
        rows = [
            {
                "block": self.key,
                "bucket": int(buckets[start]),
                "lengths": _compress_array(np.diff(offsets[start : stop + 1])),
                "items": _compress_array(data[offsets[start] : offsets[stop]], "u1"),
            }
            for start, stop in pairwise([*run_starts(buckets), len(buckets)])
        ]
        return pa.RecordBatch.from_pylist(rows)

    def layout(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [self.key],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "word_counts": [_compress_array(self.word_counts)],
                "positions": [_compress_array(self.positions)],
                "buckets": [_compress_array(self.buckets)],
            }
        )


def _build_blocks(batches: Batches, num_buckets: int) -> Iterator[_DocumentBlock]:
    """Yield one block per batch, keyed by a hash of its ids and words so it never joins to another block's tokens."""
    for batch in batches:
        dict_array = batch["words"].flatten().dictionary_encode()
        word_indices = dict_array.indices.to_numpy()
        frequency_order = (-np.bincount(word_indices)).argsort(kind="stable")
        words = dict_array.dictionary.take(frequency_order).cast(pa.binary())
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, python_values(words)), np.uint64
        )
        yield _DocumentBlock(
            key=xxhash.xxh3_128_digest(
                batch["doc_id"].fill_null(0).to_numpy().tobytes() + hashes.tobytes()
            ),
            doc_ids=batch["doc_id"],
            word_counts=batch["words"].value_lengths().to_numpy(),
            words=words,
            buckets=hashes % num_buckets,
            positions=frequency_order.argsort().astype(np.uint32)[word_indices],
        )


def _encode_words(batches: Batches, ranks: Mapping[bytes, int]) -> Batches:
    """Replace one bucket's words with their token ids, caching results so each distinct word is encoded once."""
    encoder = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            words = python_values(
                binary_array(
                    _decompress_array(row["items"], "u1"),
                    lengths_to_offsets(_decompress_array(row["lengths"])),
                )
            )
            for word in words:
                if word not in cache:
                    cache[word] = np.array(
                        encoder.encode_ordinary(word.decode()), "<u4"
                    ).tobytes()
            ids, offsets = bytes_and_offsets(pa.array([cache[word] for word in words]))
            row.update(
                lengths=_compress_array(np.diff(offsets) // 4),
                items=_compress_array(ids.view("<u4")),
            )
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _reassemble_documents(batches: Batches) -> Batches:
    """Arrange each block's token ids in the original word order and split them into documents."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        # Identical blocks share a join key, so deduplicate their results by bucket.
        bucket_results = sorted(
            {result["bucket"]: result for result in block["answers"] or []}.items()
        )
        lengths, ids = (
            np.concatenate(
                [
                    np.empty(0, "<u4"),
                    *[_decompress_array(result[field]) for _, result in bucket_results],
                ]
            )
            for field in ("lengths", "items")
        )
        bucket_order = _decompress_array(block["buckets"]).argsort(kind="stable")
        if len(lengths) != len(bucket_order):
            raise RuntimeError(
                "the documents changed between two reads; write them to a table before encoding"
            )
        ids_by_word = binary_array(
            ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
        ).take(bucket_order.argsort())
        ids_by_document = concatenate_runs(
            ids_by_word,
            _decompress_array(block["positions"]),
            lengths_to_offsets(_decompress_array(block["word_counts"])),
        )
        data, offsets = bytes_and_offsets(ids_by_document)
        id_lists = pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))
        yield pa.record_batch(
            {"doc_id": pa.array(block["doc_ids"], pa.int64()), "ids": id_lists}
        )

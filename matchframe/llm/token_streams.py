"""Encode documents as token id sequences with a ``tokenizers`` file, ready for sequence packing."""

import codecs
import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchframe.llm.batches import (
    Batches,
    binary_array,
    bytes_and_offsets,
    concatenate_runs,
    python_values,
    slice_batches,
)
from matchframe.llm.frames import select_id_and_text

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
_CACHE_BYTES = 40 * 2**20
_GET_ID = attrgetter("id")
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenStream:
    """Encodes each text, without truncation, as binary ``ids`` terminated by ``end_id``.

    Null text is treated as empty. No special tokens are added, and any that appear in a text are encoded as plain text.
    """

    definition: str
    by_word: bool
    end_id: int

    @classmethod
    def load(cls, tokenizer_file: str, end_id: int) -> "TokenStream":
        """Load a tokenizer JSON file. The file only needs to exist on the driver."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        return cls(
            definition, _uses_default_byte_level_split(json.loads(definition)), end_id
        )

    def tokenize(
        self,
        docs: DataFrame,
        postprocess: Callable[[Batches], Batches] = iter,
        schema: str = "doc_id bigint, ids binary",
    ) -> DataFrame:
        """Return ``doc_id`` and ``ids`` per row, optionally mapped to ``schema`` by ``postprocess`` in the same task."""
        # Workers reuse a broadcast across tasks, which also keeps the tokenizer and its word cache alive.
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": self.definition}
        )
        by_word = self.by_word
        end_bytes = _ids_to_bytes([self.end_id])

        def encode(batches: Batches) -> Batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _CachingEncoder(
                    broadcast_state.value["definition"]
                )
            encoder = broadcast_state.value["encoder"]
            for batch in slice_batches(batches, "text", 4 * 2**20):
                ids = (
                    encoder.by_word(batch["text"])
                    if by_word
                    else encoder.by_text(batch["text"])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": pc.binary_join_element_wise(ids, end_bytes, b""),
                    }
                )

        texts = select_id_and_text(docs).withColumn(
            "text", F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary")
        )
        return texts.mapInArrow(lambda batches: postprocess(encode(batches)), schema)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _uses_default_byte_level_split(definition: dict) -> bool:
    """Return whether the tokenizer's only preprocessing step is splitting on the default byte-level regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


class _CachingEncoder:
    """An executor-side tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Arrow arrays hold the cache in a fifth of the memory a dict would need.
        self._words = self._ids = pa.array([], pa.binary())

    def by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_ids_to_bytes(self._whole(text)) for text in python_values(texts)]
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Return the same ids as :meth:`by_text`, calling the tokenizer only for uncached words."""
        data, text_offsets = bytes_and_offsets(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        encoded = binary_array(data, split_offsets).dictionary_encode()
        return concatenate_runs(
            self._ids_of(encoded.dictionary),
            encoded.indices,
            split_offsets.searchsorted(text_offsets),
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, self._merged(misses)])
        ids = self._ids.take(cache_indices)
        # Frequent words get cached early, so evict the newest entries first.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode each word. A run of letters is one pre-token, so it goes straight to the model, which is much faster."""
        data, offsets = bytes_and_offsets(words)
        chars = codecs.charmap_decode(data, "strict", _ALPHABET)[0]
        tokenize = self._tokenizer.model.tokenize
        alpha_mask = pc.match_substring_regex(words.cast(pa.string()), r"^ ?\pL+$")
        ids, id_offsets = [], [0]
        for (start, stop), is_alpha in zip(
            pairwise(offsets.tolist()), python_values(alpha_mask)
        ):
            ids += (
                map(_GET_ID, tokenize(chars[start:stop]))
                if is_alpha
                else self._whole(data[start:stop].tobytes())
            )
            id_offsets.append(len(ids))
        return binary_array(
            np.array(ids, ID_TYPE).view(np.uint8),
            np.array(id_offsets) * ID_TYPE.itemsize,
        )

    def _whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets in concatenated UTF-8 texts where the byte-level regex always splits, including text boundaries.

    It splits between an ASCII letter and a following ASCII non-letter, and before a space that is not followed by
    whitespace. Bytes that could start non-ASCII whitespace are conservatively treated as whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_split[:-2] |= (data[:-1] == 0x20) & is_non_whitespace[1:] & ~is_split[1:-1]
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_split)

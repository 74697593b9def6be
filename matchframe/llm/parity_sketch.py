"""Parity sketches of shingle sets, and the two similarity bounds derived from them.

A sketch is an array of segments. Each shingle's hash is XORed into one segment, where it also flips one of four
parity bits. Shingles shared by two sets cancel out, and each remaining shingle changes one segment and one bit:

* the Hamming distance of the parity bits is at most the size of the symmetric difference;
* sets that differ by at most ``d`` shingles match in at least one of any ``d + 1`` segments (pigeonhole principle).

Sketches are comparable within a size band. Band ``b`` covers the pairs whose smaller set has up to ``2^b``
shingles and doesn't fit a lower band.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.llm.batches import python_values, run_starts

# Number of low bits in a segment key that store its band.
BAND_BITS = 6
_MIN_BAND = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


@dataclass(frozen=True)
class Similarity:
    """Exact Jaccard similarity over ``shingle_words``-word shingles. Sets match at or above ``threshold``."""

    threshold: Fraction
    shingle_words: int

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = pc.ascii_split_whitespace(trimmed)
        encoded = words.flatten().dictionary_encode()
        vocabulary = python_values(encoded.dictionary.cast(pa.binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        offsets = words.offsets.to_pylist()
        lengths = pc.binary_length(trimmed).to_pylist()
        return [
            self._shingles(hashes[start:stop]) if length else hashes[:0]
            for start, stop, length in zip(offsets, offsets[1:], lengths)
        ]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets meet the similarity threshold. Empty sets never match."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def widest_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def largest_partner(self, size: Column, max_overlap: Column) -> Column:
        """Return the maximum size of a match that shares at most ``max_overlap`` shingles with a set of ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function(
                "div", max_overlap * (denominator + numerator), F.lit(numerator)
            )
            - size
        )

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size may have a match. The last is the set's own band."""
        min_band, own_band = (
            max(_MIN_BAND, (n - 1).bit_length())
            for n in (math.ceil(self.threshold * size), size)
        )
        return range(min_band, own_band + 1)

    def parity_bits(self, shingles: np.ndarray, band: int) -> bytes:
        width = self._segment_bits(band) + 2
        flip_counts = np.bincount(
            (shingles >> (64 - width)).view(np.int64), minlength=2**width
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()

    def segments(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and shingle counts of the non-empty segments, in segment order."""
        starts = run_starts(shingles >> (64 - self._segment_bits(band)))
        return (
            _band_keys(np.bitwise_xor.reduceat(shingles, starts), band),
            np.append(starts[1:], len(shingles)) - starts,
        )

    def empty_segments(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the keys of the empty segments, in segment order."""
        bits = self._segment_bits(band)
        return _band_keys(
            _mix_bits(
                np.setdiff1d(
                    np.arange(2**bits, dtype=np.uint64), shingles >> (64 - bits)
                )
            ),
            band,
        )

    def segments_needed(self, size: int, band: int) -> int:
        """Return the prefix length, in segments, needed to find every match in a band under a global ordering."""
        max_match_size = (
            2**band if size > 2 ** band else math.floor(size / self.threshold)
        )
        return self.widest_difference(size + max_match_size) + 1

    def _segment_bits(self, band: int) -> int:
        """Return the segment index width, allowing at least three segments per shingle that matches may differ by."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            band
            + max(
                math.ceil(3 * (denominator - numerator) / numerator) - 1, 0
            ).bit_length()
        )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        hashes = np.sort(_mix_bits(hashes))
        return hashes[run_starts(hashes)]


def _band_keys(segment_hashes: np.ndarray, band: int) -> np.ndarray:
    return (segment_hashes.view(np.int64) & -(2**BAND_BITS)) | band

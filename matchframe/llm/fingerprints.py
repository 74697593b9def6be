"""Document fingerprints by one-permutation MinHash, entirely in SQL functions.

Every shingle is hashed once; the hash's top bits choose a bin, and each bin keeps its least hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only a few low-order bits of
each bin are stored, and comparisons correct for bits that agree by chance (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import select_id_and_text
from matchframe.llm.text import WORD_PATTERN, let, matches, windows

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format: ``bins`` values of ``bits`` bits, packed into an array of bigints.

    Shingles are runs of ``shingle_words`` lower-cased words. A text with fewer words is a single shingle, so
    null, empty and blank texts share one fingerprint, which is unlike any other. Texts of any length are read
    whole, and equal texts have equal fingerprints.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits or more, with at most 16 bits"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle has at least one word")

    def fingerprint(self, text: Column) -> Column:
        """The packed fingerprint of a text; never null."""
        return let(let(self._bin_minima(text), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """The estimated Jaccard similarity of two fingerprints' shingle sets, from 0 to 1; null if one is null."""
        lowest_bits = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def unequal_bins(ours: Column, theirs: Column) -> Column:
            smeared = _bitwise_or_all(
                [
                    F.shiftrightunsigned(ours.bitwiseXOR(theirs), shift)
                    for shift in range(self.bits)
                ]
            )
            return F.bit_count(smeared.bitwiseAND(F.lit(lowest_bits)))

        unequal = F.aggregate(
            F.zip_with(left, right, unequal_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        # Bins with different minima still agree in their stored bits one time in 2^bits.
        corrected = 1 - unequal / (self.bins * (1 - 2.0**-self.bits))
        return let(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    @property
    def _bin_shift(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin_minima(self, text: Column) -> Column:
        """Each bin's least hash, or null. Hashes are made even, and every bin gets an odd stand-in that sorts last."""
        shift, half = self._bin_shift, self.bins // 2
        hashes = let(
            matches(F.lower(text), WORD_PATTERN),
            lambda words: windows(
                words,
                self.shingle_words,
                lambda _, run: F.shiftleft(F.xxhash64(*run), 1),
            ),
        )
        stand_ins = F.transform(
            F.sequence(F.lit(-half), F.lit(half - 1)),
            lambda number: F.shiftleft(number.cast("bigint"), shift) + (2**shift - 1),
        )

        def first_of_each_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda value, at: (at == 0)
                | (F.shiftright(value.bitwiseXOR(F.get(ordered, at - 1)), shift) != 0),
            )

        least = let(F.sort_array(F.concat(hashes, stand_ins)), first_of_each_bin)
        return F.transform(least, lambda value: F.when(value.bitwiseAND(1) == 0, value))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first filled one in that bin's own random order, the same for all texts.

        SQL has no open-ended loop. After a few direct probes the filled bins are ranked by a hash instead,
        which picks among them just as evenly as probing on would.
        """

        def donor(number: Column, filled: Column) -> Column:
            def ranked(value: Column) -> Column:
                rank = F.xxhash64(number, F.shiftright(value, self._bin_shift))
                return F.struct(rank.alias("rank"), value.alias("value"))

            probes = [
                F.pmod(F.hash(number, F.lit(attempt)), F.lit(self.bins))
                for attempt in range(_DIRECT_PROBES)
            ]
            return F.coalesce(
                *[minima[probe] for probe in probes],
                F.array_min(F.transform(filled, ranked))["value"]
            )

        def fill(filled: Column) -> Column:
            # Rehashing a borrowed value keeps chance agreements of the stored bits independent between bins.
            return F.transform(
                minima,
                lambda own, number: F.coalesce(
                    F.shiftright(own, 1), F.xxhash64(number, donor(number, filled))
                ),
            )

        return let(F.filter(minima, lambda value: value.isNotNull()), fill)

    def _packed(self, values: Column) -> Column:
        per_word, mask = 64 // self.bits, 2**self.bits - 1

        def word(first: Column) -> Column:
            low_bits = [
                values[first + slot].bitwiseAND(mask) for slot in range(per_word)
            ]
            return _bitwise_or_all(
                [
                    F.shiftleft(part, slot * self.bits)
                    for slot, part in enumerate(low_bits)
                ]
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(per_word)), word
        )


def _bitwise_or_all(words: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(
        F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
    )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, repeated ones and those without an id included. No shuffle.

    A null text counts as empty. No other column is read, so none can clash, and an empty table gives no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", minhash.fingerprint(F.col("text")).alias("fingerprint")
    )

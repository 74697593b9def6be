"""Word tokenization and text metrics, built from native Spark expressions that run in the JVM."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# In JVM regexes, whitespace only covers the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Enough bits to hold any array index.
_START_BITS = 31


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inside a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a pattern in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def windows(
    words: Column, width: int, combine: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``combine(start, words)`` to each n-gram of ``width`` words. Shorter input yields one null-padded n-gram."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.transform(
        starts,
        lambda start: combine(
            start, [F.get(words, start + offset) for offset in range(width)]
        ),
    )


@dataclass(frozen=True)
class Measures:
    """A document's metrics, keyed by name in :data:`MEASURES`. Each is recomputed on use unless it is in ``known``."""

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else MEASURES[name](self).cast("bigint")
        )

    def knowing(
        self, names: Sequence[str], func: Callable[["Measures"], Column]
    ) -> Column:
        """Apply ``func`` to these metrics, precomputing the named ones once."""

        def with_counts(counts: Column) -> Column:
            return func(
                replace(
                    self,
                    known={
                        **self.known,
                        **{name: counts[i] for i, name in enumerate(names)},
                    },
                )
            )

        return let(F.array(*[self[name] for name in names]), with_counts)


def with_text_measures(text: Column, func: Callable[[Measures], Column]) -> Column:
    """Apply ``func`` to a text's metrics, tokenizing the text only once. Null text is treated as empty."""
    return let(
        matches(text, WORD_PATTERN),
        lambda words: func(Measures(F.coalesce(text, F.lit("")), words)),
    )


def _char_counter(char_class: str) -> Callable[[Measures], Column]:
    return lambda doc: F.length(doc.text) - F.length(
        F.regexp_replace(doc.text, f"{char_class}+", "")
    )


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _non_blank_lines(doc: Measures) -> Column:
    return F.filter(F.split(doc.text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _count_repeated_words(doc: Measures) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first encoded as a hash with its start
    index in the low bits. Only n-grams with a duplicate hash are materialized as strings and compared.
    """

    def pack_ngram(start: Column, words: list[Column]) -> Column:
        return F.shiftleft(F.xxhash64(*words), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        phrase = F.concat_ws(
            " ", *[F.get(doc.words, start + offset) for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    candidates = _find_duplicates_by_key(
        windows(doc.words, REPEAT_WINDOW, pack_ngram),
        lambda packed: F.shiftright(packed, _START_BITS),
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


# Blank lines are not counted. The "dup" metrics count every occurrence after the first.
MEASURES: dict[str, Callable[[Measures], Column]] = {
    "n_words": lambda doc: F.size(doc.words),
    "word_chars": lambda doc: F.length(F.array_join(doc.words, "")),
    "n_symbols": _char_counter(SYMBOL_PATTERN),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_non_letters": _char_counter(r"[^\p{L}\p{M}\s]"),
    "n_short_words": lambda doc: F.size(
        F.filter(doc.words, lambda word: F.length(word) <= 3)
    ),
    "n_dup_words": lambda doc: _count_duplicates(doc.words),
    "n_dup_pairs": lambda doc: _count_duplicates(
        windows(doc.words, 2, lambda _, bigram: F.xxhash64(*bigram))
    ),
    "n_lines": lambda doc: F.size(_non_blank_lines(doc)),
    "n_dup_lines": lambda doc: _count_duplicates(_non_blank_lines(doc)),
    "n_repeat_words": _count_repeated_words,
}

"""Translate a tokenizer's split pattern for the JVM, which may use a different Unicode version than tiktoken."""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_UNICODE_PROPERTY_PATTERN = re.compile(r"\\p\{\w+\}")
_SURROGATES = range(0xD800, 0xE000)


@cache
def pattern_for_jvm(spark: SparkSession, pattern: str) -> str:
    """Rewrite ``pattern`` so each Unicode property matches the same characters on the JVM as in tiktoken.

    Both regex engines are tested against every character, and their differences are written into the pattern.
    """
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    chars_df = spark.createDataFrame(pa.table({"characters": [all_chars]}))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    @cache
    def translate_property(property_pattern: str) -> str:
        encoding = tiktoken.Encoding(
            "sieve",
            pat_str=property_pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        jvm_chars = set(
            chars_df.select(
                F.regexp_replace("characters", f"(?U)[^{property_pattern}]+", "")
            ).first()[0]
        )
        char_class = (
            f"[{property_pattern}{_character_class(tiktoken_chars - jvm_chars)}]"
        )
        return (
            f"[{char_class}&&[^{_character_class(jvm_chars - tiktoken_chars)}]]"
            if jvm_chars - tiktoken_chars
            else char_class
        )

    return "(?U)" + _UNICODE_PROPERTY_PATTERN.sub(
        lambda match: translate_property(match.group()), pattern
    )


def _character_class(characters: set[str]) -> str:
    """Build a regex character class that matches ``characters``.

    The JVM checks ranges sequentially, so a bounding range comes first to reject most characters early.
    """
    if not characters:
        return ""
    code_points = np.array(sorted(map(ord, characters)))
    runs = [
        code_points,
        *np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1),
    ]
    bounding_range, *ranges = (rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
    return f"[{bounding_range}&&[{''.join(ranges)}]]"

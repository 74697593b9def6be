"""Divergence between the term distributions of corpus sources, and the most distinctive terms of each source.

A term's *scaled frequency* in a source is its smoothed relative frequency in parts per billion, plus one. For scaled
frequencies ``p`` and ``q``, the divergence of two sources is the sum of ``(p - q)^2 / (p + q)`` over all terms, known
as triangular discrimination (Topsoe, 2000). Integer arithmetic keeps the results independent of summation order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchframe.llm.chunk_counts import count_terms
from matchframe.llm.frames import checkpoint_ids
from matchframe.operators.skew import join_lookup
from matchframe.operators.versions import top_per_group, union_batches

SCALE = 10**9
_GROUP_KEYS = ["lang", "source"]
_PAIRS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "item": pa.string(),
        "value": pa.int64(),
    }
)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    tile_sources: int = 64,
    tile_terms: int = 4096,
) -> DataFrame:
    """Compare each ``source`` with the others in its ``lang``, on terms in at least ``min_documents`` of that language.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lower-cased. ``smoothing`` is added to each
    term count. The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source in the language, with the divergence between the two;
    * part ``term``: the ``top_terms`` that occur in the source at a higher scaled frequency than in the language.

    Ranks start at 1, ordered by descending value and then by the item's UTF-8 bytes. A null text, language or source
    is treated as empty, and long texts are not truncated. Sources without terms are still compared; if a language has
    no terms, all its divergences are 0. Rows with the same id, or with a null id and the same text, count once towards
    document frequency, but each adds to the term counts. Only ``doc_id``, ``text``, ``lang`` and ``source`` are read,
    so other columns can't cause name collisions. Empty input returns no rows.

    Each tile compares two blocks of ``tile_sources`` sources on about ``tile_terms`` terms. Tile sizes don't affect
    the results.
    """
    if min(min_documents, smoothing, top_terms, tile_sources, tile_terms) < 1:
        raise ValueError("every count must be at least 1")
    string_cols = [
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("text", *_GROUP_KEYS)
    ]
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias(
        "doc_id"
    )
    docs = docs.select(doc_id, *string_cols).fillna("")

    def scaled_frequency(count_sql: str, total_sql: str) -> Column:
        numerator = f"{SCALE} * CAST({count_sql} + {smoothing} AS DECIMAL(20, 0))"
        return F.expr(
            f"1 + {numerator} div greatest({total_sql} + {smoothing} * n_terms, 1)"
        )

    terms = count_terms(docs, min_documents)
    lang_term_count = F.aggregate(
        "uses", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    term_counts = terms.withColumn("lang_uses", lang_term_count).select(
        "lang",
        "term",
        "lang_uses",
        F.inline(F.arrays_zip("sources", "uses")).alias("source", "uses"),
    )
    source_stats = checkpoint_ids(
        _compute_source_stats(docs, terms, term_counts).withColumn(
            "unused_share", scaled_frequency("0", "total")
        )
    )
    freqs = join_lookup(
        term_counts, source_stats, ["source", "lang"], ["term"]
    ).withColumn("p", scaled_frequency("uses", "total"))

    rank_order = [F.desc("value"), F.asc("item")]
    pairs = _compute_pairwise_divergences(freqs, source_stats, tile_sources, tile_terms)
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(rank_order))
    )
    overrepresented = freqs.withColumn(
        "q", scaled_frequency("lang_uses", "lang_total")
    ).where("p > q")
    overrepresented = overrepresented.selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )
    parts = {
        "pair": pairs,
        "term": top_per_group(
            overrepresented, _GROUP_KEYS, rank_order, top_terms, "rank"
        ),
    }
    return union_batches(parts, "part").select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def _compute_source_stats(
    docs: DataFrame, terms: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return the index (``number``) and ``total`` term count per language and source, with language-level totals."""
    source_counts = term_counts.select(*_GROUP_KEYS, "uses").union(
        docs.select(*_GROUP_KEYS, F.lit(0))
    )
    totals = source_counts.groupBy(_GROUP_KEYS).agg(F.sum("uses").alias("total"))
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    lang_window = Window.partitionBy("lang")
    return (
        totals.join(vocab_sizes, "lang", "left")
        .fillna(0)
        .withColumns(
            {
                "number": F.row_number().over(lang_window.orderBy("source")) - 1,
                "n_sources": F.count("*").over(lang_window),
                "lang_total": F.sum("total").over(lang_window),
            }
        )
    )


def _compute_pairwise_divergences(
    freqs: DataFrame, source_stats: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Compute the divergence (``value``) between each ``source`` and every other source (``item``), summed over tiles.

    A tile covers two blocks of sources and one shard of terms, which avoids a row per term and source pair. Each tile
    gets a null-term sentinel row for each of its sources, holding the scaled frequency of terms absent from the source.
    """
    n_shards = F.greatest(F.ceil(F.col("n_terms") / tile_terms), F.lit(1))
    sentinels = source_stats.withColumns(
        {
            "p": F.col("unused_share"),
            "shard": F.explode(F.sequence(F.lit(0), n_shards - 1)),
        }
    )
    sharded = freqs.withColumn(
        "shard", F.pmod(F.xxhash64("term"), n_shards)
    ).unionByName(sentinels, True)
    block_ids = F.expr(f"sequence(0, (n_sources - 1) div {tile_sources})")
    replicated = sharded.withColumns(
        {"block": F.expr(f"number div {tile_sources}"), "partner": F.explode(block_ids)}
    )
    block_pair = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    tiles = replicated.select(
        *_GROUP_KEYS, "term", "p", "n_terms", "block", "shard", *block_pair
    )
    partial_sums = tiles.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compare_tile, from_arrow_schema(_PAIRS_SCHEMA)
    )
    unique_pairs = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return unique_pairs.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial divergence for each of its source pairs.

    The first shard adds a baseline that treats all the language's terms as absent from both sources. Every shard
    then corrects that baseline for its own terms.
    """
    lang, shard, low, high, n_terms = (
        tile[name][0].as_py() for name in ("lang", "shard", "low", "high", "n_terms")
    )
    sources, terms = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    rows = sources.indices.to_numpy()
    columns = terms.indices.fill_null(-1).to_numpy()
    values = tile["p"].to_numpy()
    names = sources.dictionary.to_pylist()
    n_tile_terms = len(terms.dictionary)

    # The last column represents any term that is absent from every source.
    freqs = np.empty((len(names), n_tile_terms + 1), np.int64)
    blocks = np.empty(len(names), np.int64)
    freqs[rows[columns < 0]] = values[columns < 0, None]
    freqs[rows, columns], blocks[rows] = values, tile["block"].to_numpy()
    weights = np.append(
        np.ones(n_tile_terms, np.int64), n_terms * (shard == 0) - n_tile_terms
    )

    pairs = []
    for left in np.flatnonzero(blocks == low):
        right_indices = [
            i
            for i in np.flatnonzero(blocks == high)
            if low < high or names[left] < names[i]
        ]
        partial_sums = (
            (freqs[right_indices] - freqs[left]) ** 2
            // (freqs[right_indices] + freqs[left])
            @ weights
        )
        pairs += [
            (lang, names[left], names[right], value)
            for right, value in zip(right_indices, partial_sums.tolist())
        ]
    return pa.Table.from_pylist(
        [dict(zip(_PAIRS_SCHEMA.names, pair)) for pair in pairs], _PAIRS_SCHEMA
    )

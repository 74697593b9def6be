"""Count corpus terms by language and source, tokenising each distinct chunk of text only once.

Terms never span whitespace, so texts can first be split into whitespace-delimited *chunks*. The three stages operate
on *partial counts*, each of which holds the per-source frequencies of one word in one language:

1. count chunks per document and pre-aggregate the counts within each batch;
2. shuffle by chunk, merge the counts, then tokenise each chunk and emit its counts for each of its terms;
3. shuffle by term and merge the counts.

A term can occur in several chunks of one document, so document frequencies are not additive. Instead, each partial
count lists distinct document ids in ``witnesses``, capped at the minimum document frequency. The union of the capped
lists reaches that threshold exactly when the union of the full lists does, so the filter is exact with bounded state.

A frequent word is shuffled once per batch. Spark sorts the partial counts, and tasks aggregate them in a single pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import Batches, lengths_to_offsets
from matchframe.llm.frames import setting, checkpoint_to_storage
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope

# One or more ASCII characters other than letters.
TERM_SEPARATOR = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_PARTIAL_COUNTS_SCHEMA = "word string, lang string, sources array<string>, uses array<bigint>, witnesses array<bigint>"
_MAX_RECORDS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_COUNT_ROWS_PER_BATCH = 50_000


def count_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``sources`` and their counts (``uses``) per ``term`` in at least ``min_documents`` documents of a ``lang``.

    ``docs`` must have non-null ``doc_id``, ``text``, ``lang`` and ``source``. The result is checkpointed to storage.
    """

    def count_chunks(batches: Batches) -> Batches:
        for batch in batches:
            yield from _split_batch(
                _aggregate_counts(_count_chunks_per_document(batch), min_documents)
            )

    def aggregate_by_word(
        counts_df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        def aggregate_partition(batches: Batches) -> Batches:
            for totals in _aggregate_sorted_batches(batches, min_documents):
                yield from _split_batch(transform(totals))

        return (
            counts_df.repartition("word")
            .sortWithinPartitions("word")
            .mapInArrow(aggregate_partition, _PARTIAL_COUNTS_SCHEMA)
        )

    def to_term_counts(chunk_counts: pa.RecordBatch) -> pa.RecordBatch:
        return _aggregate_counts(_explode_chunks_to_terms(chunk_counts), min_documents)

    def drop_rare_terms(term_counts: pa.RecordBatch) -> pa.RecordBatch:
        return term_counts.filter(
            pc.greater_equal(term_counts["witnesses"].value_lengths(), min_documents)
        )

    output_workspace = create_scratch_workspace(docs.sparkSession)
    with scratch_scope(), setting(
        docs.sparkSession, _MAX_RECORDS_CONF, str(_COUNT_ROWS_PER_BATCH)
    ):
        chunks_df = docs.select("doc_id", "text", "lang", "source").mapInArrow(
            count_chunks, _PARTIAL_COUNTS_SCHEMA
        )
        terms_df = checkpoint_to_storage(aggregate_by_word(chunks_df, to_term_counts))
        return checkpoint_to_storage(
            aggregate_by_word(terms_df, drop_rare_terms).select(
                F.col("word").alias("term"), "lang", "sources", "uses"
            ),
            output_workspace,
        )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    dict_array = values.dictionary_encode()
    return dict_array.indices.to_numpy().astype(np.int64), dict_array.dictionary


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    return (
        batch.slice(start, _COUNT_ROWS_PER_BATCH)
        for start in range(0, len(batch), _COUNT_ROWS_PER_BATCH)
    )


def _count_chunks_per_document(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return a partial count for each distinct chunk in each document."""
    chunk_lists = pc.ascii_split_whitespace(docs["text"])
    codes, chunks = _dictionary_encode(chunk_lists.flatten())
    pairs, frequencies = np.unique(
        codes * len(docs) + _list_parent_indices(chunk_lists), return_counts=True
    )
    (codes, doc_indices), ones = np.divmod(pairs, len(docs)), np.ones(
        len(pairs), np.int32
    )
    return pa.record_batch(
        {
            "word": chunks.take(codes),
            "lang": docs["lang"].take(doc_indices),
            "sources": _to_list_array(docs["source"].take(doc_indices), ones),
            "uses": _to_list_array(frequencies, ones),
            "witnesses": _to_list_array(docs["doc_id"].take(doc_indices), ones),
        }
    )


def _explode_chunks_to_terms(counts: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each chunk's partial counts into one row per term occurrence in the chunk."""
    codes, chunks = _dictionary_encode(counts["word"])
    terms = pc.split_pattern_regex(pc.ascii_lower(chunks), TERM_SEPARATOR).take(codes)
    exploded = counts.take(_list_parent_indices(terms)).set_column(
        0, "word", terms.flatten()
    )
    return exploded.filter(pc.not_equal(exploded["word"], ""))


def _aggregate_counts(counts: pa.RecordBatch, max_doc_ids: int) -> pa.RecordBatch:
    """Merge partial counts by word and language, keeping at most ``max_doc_ids`` document ids per group."""
    (word_codes, words), (lang_codes, langs) = _dictionary_encode(
        counts["word"]
    ), _dictionary_encode(counts["lang"])
    keys, group_indices = np.unique(
        word_codes * len(langs) + lang_codes, return_inverse=True
    )

    def union_by_key(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct list values per key, and each input value's index in the flattened result."""
        codes, dictionary = _dictionary_encode(lists.flatten())
        pairs, inverse = np.unique(
            group_indices[_list_parent_indices(lists)] * len(dictionary) + codes,
            return_inverse=True,
        )
        key_indices, codes = np.divmod(pairs, len(dictionary))
        return (
            _to_list_array(
                dictionary.take(codes), np.bincount(key_indices, minlength=len(keys))
            ),
            inverse,
        )

    sources, source_indices = union_by_key(counts["sources"])
    frequencies = np.zeros(len(sources.values), np.int64)
    np.add.at(frequencies, source_indices, counts["uses"].flatten().to_numpy())
    doc_ids, _ = union_by_key(counts["witnesses"])
    within_limit = (
        np.arange(len(doc_ids.values))
        - doc_ids.offsets.to_numpy()[_list_parent_indices(doc_ids)]
        < max_doc_ids
    )
    doc_ids = _to_list_array(
        doc_ids.values.filter(within_limit),
        doc_ids.value_lengths().to_numpy().clip(0, max_doc_ids),
    )
    word_codes, lang_codes = np.divmod(keys, len(langs))
    return pa.record_batch(
        {
            "word": words.take(word_codes),
            "lang": langs.take(lang_codes),
            "sources": sources,
            "uses": pa.ListArray.from_arrays(sources.offsets, frequencies),
            "witnesses": doc_ids,
        }
    )


def _aggregate_sorted_batches(batches: Batches, max_doc_ids: int) -> Batches:
    """Merge partial counts sorted by word. Each batch's last word is buffered because it may continue in the next."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        totals = _aggregate_counts(
            pa.concat_batches([*pending, batch]), max_doc_ids
        ).cast(batch.schema)
        is_last_word = pc.equal(totals["word"], batch["word"][-1])
        pending = [totals.filter(is_last_word)]
        yield totals.filter(pc.invert(is_last_word))
    yield from pending

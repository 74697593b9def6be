"""Queries that run the operators with production settings on the ``documents``, ``labels`` and ``pages`` tables."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import jaccard_join, packing
from matchframe.llm.batches import python_values
from matchframe.llm.bpe import BLOCK_BYTES, BytePairCodec
from matchframe.llm.frames import limit_arrow_batch_bytes, checkpoint_to_storage
from matchframe.llm.language_id import LanguageIdentifier
from matchframe.llm.quality_classifier import score_quality
from matchframe.llm.quality_rules import RULES, Cascade
from matchframe.llm.slack_packing import pack_tightly
from matchframe.llm.source_divergence import audit_sources
from matchframe.llm.token_streams import ID_TYPE, TokenStream
from matchframe.llm.toxicity import score_toxicity
from matchframe.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
URL_RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
    ).alias("held_out")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, 5)
    scored = score_quality(
        read_corpus(spark, data_dir),
        _load_training_labels(spark, data_dir, "quality", held_out),
    )
    return scored.select(
        "doc_id", held_out, "score", _predicted_label(QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a third of the labels from training.

    As evidence, each row includes its most indicative terms, its nearest labelled document and their cosine similarity.
    """
    held_out = _in_fold(1, 3)
    nearest = F.get("neighbours", 0)
    scored = score_toxicity(
        read_corpus(spark, data_dir),
        _load_training_labels(spark, data_dir, "toxic", held_out),
    )
    nearest_cols = [
        nearest[name].alias(f"nearest_{name}") for name in ("doc_id", "cosine")
    ]
    terms = F.array_join("terms", " ").alias("terms")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        terms,
        *nearest_cols,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus(spark, data_dir)
    evaluated = Cascade.plan(docs).judge(docs, BASE_COUNTS)
    base_failed = RULES["too_few_words"](evaluated) | RULES["repeated_phrases"](
        evaluated
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by URL rule, falling back to its host's reputation in the link graph."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.astype(ID_TYPE)).hexdigest()
                for ids in python_values(id_lists)
            ]
        )

    codec = BytePairCodec.load(vocabulary_path(RANKS_FILE, tokenizer_dir))
    digests = codec.encode(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
    with limit_arrow_batch_bytes(spark, BLOCK_BYTES):
        return checkpoint_to_storage(digests)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the pieces with their token ``ids`` and checksums."""
    token_stream = TokenStream.load(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    pieces = packing.pack(docs, token_stream).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def tightly_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences and return their positions. Only longer documents are split."""
    token_stream = TokenStream.load(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_tightly(read_corpus(spark, data_dir), token_stream).drop("ids")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise source divergences within each language, and each source's ten most distinctive terms."""
    return audit_sources(read_corpus(spark, data_dir))

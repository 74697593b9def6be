"""Corpus pipeline from raw documents to training sequences: quality and language filters, deduplication, packing.

Every stage takes ``(spark, docs, sf_dir)`` and depends only on ``docs``. Filter stages preserve all input columns,
regardless of their names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm.frames import checkpoint_to_storage
from matchframe.llm.jaccard_join import drop_near_duplicates
from matchframe.llm.language_id import LanguageIdentifier
from matchframe.llm.quality_rules import Cascade
from matchframe.llm.queries import pack_documents, read_corpus
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail any quality rule, including null or empty text. Duplicates are kept or dropped together."""
    return Cascade.plan(docs).keep(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents in unknown languages or without letters.

    Rows with a null ``lang`` are classified like any other. If all are null, only texts without letters are dropped.
    """
    return LanguageIdentifier.fit(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Rows that share an id are deduplicated to the first one, ordered by text and then by the other columns.
    Otherwise, rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per document chunk. Null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    output_workspace = create_scratch_workspace(spark)
    with scratch_scope():
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = checkpoint_to_storage(
                stage(spark, docs, sf_dir),
                output_workspace if stage_number == len(STAGES) else None,
            )
    return docs

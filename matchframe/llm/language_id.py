"""Language identification using one character-level Kneser-Ney model per language.

Each text is assigned the language whose model gives the lowest cross-entropy. Held-out documents calibrate
each language's baseline cross-entropy and the margin allowed above it; texts exceeding the margin are rejected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import Batches, python_values
from matchframe.llm.frames import (
    limit_arrow_batch_bytes,
    select_id_and_text,
    checkpoint_to_storage,
)
from matchframe.llm.kneser_ney import KneserNey, iter_ngram_chunks, cross_entropies
from matchframe.operators.versions import top_per_group
from matchframe.sources.workspace import scratch_scope

UNDETERMINED = "und"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_TEMPERATURES = 2.0 ** np.arange(-2, 5, 0.5)
# Short texts give weaker evidence for rejection; a text of this many characters gets half weight.
_SHORT_TEXT_LENGTH = 100
# Minimum rejection margin in bits per character, however little the held-out documents vary.
_MIN_MARGIN = 1.0


def _normalize_text(text: Column) -> Column:
    """Return lowercased letter runs separated by single spaces, or an empty string for null or letterless text."""
    text = text.cast("string")
    return F.when(
        text.rlike(r"\p{L}"),
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")),
    ).otherwise("")


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute log posteriors, scaling by the square root of text length because characters aren't independent."""
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropy - baseline) * np.sqrt(lengths / (lengths + _SHORT_TEXT_LENGTH))


@dataclass(frozen=True)
class Calibration:
    """Baseline cross-entropy per language (``usual``), the rejection ``margin`` and the softmax ``temperature``."""

    usual: np.ndarray
    margin: float
    temperature: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        reject_rate: float,
    ) -> "Calibration":
        """Calibrate on held-out documents labeled by language index. Languages with no such documents never reject."""
        baseline = np.full(entropies.shape[1], np.inf)
        if not len(labels):
            return cls(baseline, _MIN_MARGIN, 1.0)
        label_indices = (np.arange(len(labels)), labels)
        for language in np.unique(labels):
            baseline[language] = np.median(entropies[labels == language, language])
        excess = _excess_entropy(
            entropies.min(axis=1), baseline[entropies.argmin(axis=1)], lengths
        )
        margin = np.quantile(excess, 1 - reject_rate, method="higher")
        temperature = max(
            _TEMPERATURES,
            key=lambda t: _log_posteriors(entropies, lengths, t)[label_indices].sum(),
        )
        return cls(baseline, max(float(margin), _MIN_MARGIN), float(temperature))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one model per entry in ``languages``, sorted alphabetically; ties go to the first.

    Predictions depend only on the full text, so duplicate rows get the same result and null ids have no effect.
    Null or letterless texts are labeled ``und`` with score 0 and rejected. If no languages were trained,
    all other texts are also labeled ``und`` but aren't rejected. Other columns are ignored, so their names
    can't conflict. Empty input returns no rows.
    """

    languages: Sequence[str]
    models: Sequence[KneserNey]
    calibration: Calibration | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        order: int = 4,
        documents_per_language: int = 2_500,
        max_languages: int = 10_000,
        reject_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

        Up to ``documents_per_language`` distinct texts are sampled by hash and used untruncated. One in five is
        held out to calibrate the margin so that about ``reject_rate`` of such documents are rejected. The models
        retain every n-gram of the rest. Raises ``ValueError`` if ``lang`` has more than ``max_languages`` distinct
        values, which suggests it isn't a language column.
        """
        if (
            min(order, documents_per_language, max_languages) < 1
            or not 0 <= reject_rate < 1
        ):
            raise ValueError(
                "the order and both bounds must be at least 1, and the rate from 0 to below 1"
            )
        with scratch_scope(), limit_arrow_batch_bytes(examples.sparkSession):
            languages, sample = _sample(examples, documents_per_language, max_languages)
            if not languages:
                return cls([], [], None)
            sample = checkpoint_to_storage(sample)
            models = _train(sample.filter(~F.col("held_out")), languages, order)
            return cls(
                languages,
                models,
                _calibrate(sample.filter("held_out"), languages, models, reject_rate),
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected`` per row."""
        return (
            select_id_and_text(docs)
            .select("doc_id", self._verdict().alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving all columns unchanged."""
        return docs.filter(~self._verdict()["rejected"])

    def _verdict(self) -> Column:
        normalized = _normalize_text(F.col("text"))
        if not self.models:
            return F.struct(
                F.lit(UNDETERMINED), F.lit(0.0), F.lit(None), normalized == ""
            ).cast(f"struct<{_PREDICTION_SCHEMA}>")
        languages = np.array(self.languages, object)
        models = self.models
        calibration = self.calibration

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            entropies = cross_entropies(models, python_values(texts))
            lengths = pc.utf8_length(texts).to_numpy()
            best_indices = entropies.argmin(axis=1)
            min_entropies = entropies.min(axis=1)
            is_blank = lengths == 0
            scores = np.exp(
                _log_posteriors(entropies, lengths, calibration.temperature).max(axis=1)
            )
            is_outlier = (
                _excess_entropy(
                    min_entropies, calibration.usual[best_indices], lengths.clip(1)
                )
                > calibration.margin
            )
            fields = {
                "lang_pred": pa.array(
                    np.where(is_blank, UNDETERMINED, languages[best_indices])
                ),
                "score": pa.array(np.where(is_blank, 0.0, scores)),
                "cross_entropy": pa.array(min_entropies, mask=is_blank),
                "rejected": pa.array(is_blank | is_outlier),
            }
            return pa.StructArray.from_arrays(fields.values(), fields.keys())

        return predict_language(normalized)


def _sample(
    examples: DataFrame, limit: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and each one's lowest-hash distinct texts, normalized. Only sampled texts are shuffled."""
    text = F.col("text").cast("string")
    valid_examples = examples.filter(F.isnotnull("lang") & text.rlike(r"\p{L}"))
    hashed = valid_examples.select(
        F.col("lang").cast("string").alias("lang"),
        F.xxhash64(text).alias("draw"),
        "text",
    )
    sampled_hashes = top_per_group(
        hashed.select("lang", "draw").distinct(),
        ["lang"],
        [F.col("draw")],
        limit,
        "place",
    )
    hash_ranges = checkpoint_to_storage(
        sampled_hashes.groupBy("lang").agg(
            F.min("draw").alias("first"), F.max("draw").alias("last")
        )
    )
    languages = sorted(row.lang for row in hash_ranges.head(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    texts = hashed.join(F.broadcast(hash_ranges), "lang").filter(
        F.col("draw") <= F.col("last")
    )
    held_out = (F.col("draw") % 5 == 0) & (F.col("draw") != F.col("first"))
    deduplicated = texts.dropDuplicates(["lang", "draw"])
    return languages, deduplicated.select(
        "lang",
        held_out.alias("held_out"),
        _normalize_text(F.col("text")).alias("letters"),
    )


def _train(sample: DataFrame, languages: list[str], order: int) -> list[KneserNey]:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in iter_ngram_chunks(
                    python_values(
                        batch["letters"].filter(pc.equal(batch["lang"], language))
                    ),
                    order,
                ):
                    code_points = chunk.grams.astype(np.int32).ravel()
                    ngrams = pa.ListArray.from_arrays(
                        np.arange(0, len(code_points) + 1, order, np.int32), code_points
                    )
                    columns = {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "uses": np.bincount(chunk.uses),
                    }
                    yield pa.record_batch(columns)

    def fit_model(language_counts: pa.Table) -> KneserNey:
        ngrams = (
            pc.list_flatten(language_counts["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, order)
        )
        return KneserNey.fit(ngrams, language_counts["uses"].to_numpy())

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram array<int>, uses bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    return [
        fit_model(totals.filter(pc.equal(totals["lang"], language)))
        for language in languages
    ]


def _calibrate(
    sample: DataFrame, languages: list[str], models: list[KneserNey], reject_rate: float
) -> Calibration:
    @F.arrow_udf("array<double>")
    def compute_entropies(texts: pa.Array) -> pa.Array:
        return pa.array(cross_entropies(models, python_values(texts)).tolist())

    scored = sample.select(
        "lang",
        F.length("letters").alias("size"),
        compute_entropies("letters").alias("bits"),
    ).toArrow()
    entropies = pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, len(languages))
    labels = pc.index_in(scored["lang"], pa.array(languages)).to_numpy()
    return Calibration.fit(entropies, scored["size"].to_numpy(), labels, reject_rate)

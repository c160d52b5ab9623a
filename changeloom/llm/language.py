"""Language identification for multilingual documents, using a mixture model.

The model stores per-language character n-gram likelihoods and assumes each word is drawn from one
of the document's languages. Mixture weights are estimated by expectation-maximisation (EM), and a
language is added only if it improves the log-likelihood by more than a penalty. See Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).

A background component represents languages not seen in training. It is uniform over n-grams, so it
absorbs the words that no trained language explains better than chance.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from changeloom.frames import ensure_parallelism
from changeloom.llm.texts import replace_invalid_utf8

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)
# Limit on model size (languages * buckets), since the model is collected and broadcast.
_MAX_CELLS = 1 << 26
# Smoothing weight. Each language is interpolated with the pooled distribution of all languages,
# so that unseen n-grams favour no language.
_POOLED_SHARE = 0.01
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_CELLS_PER_CHUNK = 1 << 22
_MAX_STEPS, _TOLERANCE = 50, 1e-3


@dataclass(frozen=True)
class NGrams:
    """Hashed character n-grams of lower-cased text, with non-letters treated as word boundaries."""

    orders: tuple[int, ...] = (2, 4)
    bucket_bits: int = 17

    def of(
        self, text: str, letter_table: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each order's hash buckets, indexed by n-gram end position, and the word starts."""
        padded = f"{' ' * max(self.orders)}{text.lower()} "
        code_points = letter_table.take(
            np.frombuffer(padded.encode("utf-32-le"), "<u4")
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        buckets = []
        for order in range(1, max(self.orders) + 1):
            hashes = (hashes[:-1] + code_points[order - 1 :]) * _HASH_MULTIPLIER
            if order in self.orders:
                buckets.append(
                    hashes[max(self.orders) - order + 1 :] >> (32 - self.bucket_bits)
                )
        in_word = code_points[max(self.orders) - 1 :] != ord(" ")
        return buckets, np.flatnonzero(in_word[1:] > in_word[:-1])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    ngrams: NGrams
    # One row per language and one column per bucket.
    log_likelihoods: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, ngrams: NGrams = NGrams()
) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang`.

    Other columns are ignored. Rows with no language or no letters are skipped, and duplicates are
    counted each time. If no rows remain, the model is empty and labels every text `UNDETERMINED`.
    """
    num_buckets = 1 << ngrams.bucket_bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _letter_table()
        counts_by_lang = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                buckets, word_starts = ngrams.of(text.as_py(), letter_table)
                if len(word_starts):
                    np.add.at(
                        counts_by_lang[lang], np.concatenate(buckets, dtype=np.intp), 1
                    )
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": [lang] * len(nonzero), "bucket": nonzero, "n": counts[nonzero]}
            )

    columns = (replace_invalid_utf8(col(name)).alias(name) for name in ("lang", "text"))
    examples = labelled_docs.dropna(subset=["lang", "text"]).select(*columns)
    if examples.select("lang").distinct().count() * num_buckets > _MAX_CELLS:
        raise ValueError(
            "too many languages for a model of this size; lower bucket_bits"
        )
    totals = (
        ensure_parallelism(examples)
        .mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("lang")
    )
    labels = totals["lang"].combine_chunks().dictionary_encode()
    probs = np.zeros((len(labels.dictionary), num_buckets), np.float32)
    probs[labels.indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    pooled = (probs.sum(axis=0) + 1 / num_buckets) / (len(probs) + 1)
    smoothed = (1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled
    return LanguageModel(tuple(labels.dictionary.to_pylist()), ngrams, np.log(smoothed))


def detect_language(
    spark: SparkSession, model: LanguageModel, text: Column, penalty: float = 2.0
) -> Column:
    """Return a struct with the primary `lang`, `score` and language `mixture` of each full text.

    Each additional language must improve the log-likelihood by `penalty * log(num_words + 1)`.
    `mixture` lists each language's share of the words in descending order, with ties broken by name
    and `UNDETERMINED` for words in unknown languages. `score` is the share of `lang` multiplied by
    the probability that its words belong to it rather than to an unselected language.

    Text written entirely in unknown languages gets the closest trained language, with score 0. Text
    that is null or has no letters is `UNDETERMINED`, with score 0 and an empty mixture. Invalid
    UTF-8 bytes are treated as non-letters.
    """
    languages = model.languages
    ngrams = model.ngrams
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    labels = (*languages, UNDETERMINED)
    model_broadcast = spark.sparkContext.broadcast(model.log_likelihoods)
    arrow_type = to_arrow_type(schema)

    def classify_text(text: str | None, letter_table: np.ndarray) -> tuple:
        buckets, word_starts = ngrams.of(text or "", letter_table)
        if not (len(word_starts) and languages):
            return UNDETERMINED, 0.0, []
        # Each character appears in sum(orders) n-grams, so scale down to avoid overcounting.
        log_likelihoods = _word_log_likelihoods(
            model_broadcast.value, buckets, word_starts
        ) / sum(ngrams.orders)
        selected, weights, confidences = infer_mixture(
            log_likelihoods, penalty * np.log(len(word_starts) + 1)
        )
        mixture = [
            (labels[index], weight) for index, weight in zip(selected, weights.tolist())
        ]
        for index, score in zip(selected, (weights * confidences).tolist()):
            if index < len(languages):
                return languages[index], min(1.0, score), mixture
        return languages[log_likelihoods[:-1].sum(axis=1).argmax()], 0.0, mixture

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _letter_table()
        for texts in batches:
            yield pa.array(
                [classify_text(text.as_py(), letter_table) for text in texts],
                arrow_type,
            )

    # Mark as nondeterministic so the optimizer cannot inline the UDF in a filter and run it twice.
    return arrow_udf(classify_batches, schema).asNondeterministic()(
        replace_invalid_utf8(text)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add or replace the `language` column of `docs`. See `detect_language`."""
    language = detect_language(docs.sparkSession, model, col("text"), penalty)
    return ensure_parallelism(docs).withColumn("language", language)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows whose text is in a trained language with a score of at least `min_score`.

    Texts that are null, have no letters or are mostly in unknown languages are dropped. Rows are
    scored independently, so duplicates are all kept or all dropped. Empty input gives empty output.
    """
    score = detect_language(docs.sparkSession, model, col("text"))["score"]
    return ensure_parallelism(docs).where(score >= max(min_score, sys.float_info.min))


def infer_mixture(
    log_likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Greedily select languages from a log-likelihood matrix of shape (languages, words).

    Returns the selected row indices by descending weight, their weights, and their confidences.
    Candidates are tried in descending order of their weight in a mixture of all languages.
    """
    log_likelihoods = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -200, dtype=np.float64
    )
    likelihoods = np.exp(log_likelihoods)
    monolingual_lls = log_likelihoods.sum(axis=1)
    selected, weights, best_ll = (
        [int(monolingual_lls.argmax())],
        np.ones(1),
        monolingual_lls.max(),
    )
    # The log-likelihood is at most 0, reached by picking the best language for every word.
    if best_ll < -penalty:
        for candidate in np.argsort(
            -_estimate_mixture_weights(likelihoods)[0], kind="stable"
        ).tolist():
            if candidate not in selected:
                trial_weights, trial_ll = _estimate_mixture_weights(
                    likelihoods[[*selected, candidate]]
                )
                if trial_ll - best_ll <= penalty:
                    break
                selected, weights, best_ll = (
                    [*selected, candidate],
                    trial_weights,
                    trial_ll,
                )
    order = np.lexsort((selected, -weights))
    selected, weights = [selected[i] for i in order], weights[order]
    responsibilities = (
        weights[:, None] * likelihoods[selected] / (weights @ likelihoods[selected])
    )
    expected_lls = responsibilities @ log_likelihoods.T
    selected_lls = expected_lls[np.arange(len(selected)), selected]
    unselected_lls = np.logaddexp.reduce(
        np.delete(expected_lls, selected, axis=1), axis=1
    )
    return (
        selected,
        weights,
        np.exp(selected_lls - np.logaddexp(selected_lls, unselected_lls)),
    )


def _estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit maximum-likelihood mixture weights by EM and return them with their log-likelihood."""
    num_languages, num_words = likelihoods.shape
    weights = np.full(num_languages, 1 / num_languages)
    for _ in range(_MAX_STEPS):
        prev_weights = weights
        weights = weights * (likelihoods @ (1 / (weights @ likelihoods))) / num_words
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, float(np.log(weights @ likelihoods).sum())


def _word_log_likelihoods(
    log_likelihoods: np.ndarray, buckets: Sequence[np.ndarray], word_starts: np.ndarray
) -> np.ndarray:
    """Compute word log-likelihoods per language, in chunks, plus a final uniform background row."""
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(buckets[0]))
    position_lls = (
        sum(
            log_likelihoods[start : start + chunk_size].take(bucket_ids, axis=1)
            for bucket_ids in buckets
        )
        for start in range(0, len(log_likelihoods), chunk_size)
    )
    background_lls = (
        np.diff(word_starts, append=len(buckets[0]))
        * len(buckets)
        * -np.log(log_likelihoods.shape[1])
    )
    return np.vstack(
        [
            *(np.add.reduceat(chunk, word_starts, axis=1) for chunk in position_lls),
            background_lls,
        ]
    )


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, np.uint32(ord(" "))
    )

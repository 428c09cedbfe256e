"""Identify languages using kernel ridge regression with a string kernel.

A text's blended spectrum is the set of its character n-grams up to a maximum length. The kernel
of two texts is the number of n-grams they share, normalized so that self-similarity is 1. The
Nystroem method represents each text by its kernel values against a small set of landmark texts,
and a one-vs-rest ridge regression is fitted for each language.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.execution import core_count, spread
from drillframe.llm.texts import (
    SPACE,
    TextNormalizer,
    distinct,
    iter_ngram_hashes,
    sanitize_text,
    iter_overlapping_windows,
)
from drillframe.sources.storage import materialize

UNDETERMINED = "und"

# Hashing n-grams to this many bits bounds the spectrum and model sizes regardless of the input.
_NGRAM_HASH_BITS = 20
_WINDOW_CHARS = 1 << 18
_MATRIX_CELLS = 1 << 22
_MAX_FIT_TASKS = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: language labels, landmark n-grams and per-language n-gram weights.

    ``weights`` is the landmarks' presence matrix times their regression coefficients. Precomputing
    this product gives the same outputs as evaluating each text's kernel against every landmark.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``; see ``identify_languages``."""
        labels = pa.array([*self.languages, UNDETERMINED])

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorizer = _SpectrumVectorizer(self.longest_gram, self.grams)
            for texts in batches:
                label_ids = np.full(len(texts), len(self.languages))
                scores = np.zeros(len(texts))
                is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
                if self.languages and is_valid.any():
                    blocks = vectorizer.presence(texts.drop_null())
                    outputs = np.concatenate([block @ self.weights for block in blocks])
                    label_ids[is_valid], scores[is_valid] = outputs.argmax(
                        1
                    ), outputs.max(1)
                columns = [labels.take(label_ids), pa.array(scores.clip(0, 1).round(4))]
                yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        # Mark as nondeterministic so Spark does not reorder or re-evaluate the UDF when filtering
        # on its result.
        return predict_udf.asNondeterministic()(
            F.when(_has_letter(text), sanitize_text(text))
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 2000,
    landmarks_per_language: int = 64,
    max_landmarks: int = 1024,
    max_ngram: int = 4,
    reg_param: float = 0.01,
) -> LanguageModel:
    """Fit a classifier that predicts ``lang`` from the full ``text``, using a bounded sample.

    Uses at most ``texts_per_language`` distinct texts per language, chosen by lowest hash so the
    sample is independent of row order and partitioning. The first of these become the landmarks,
    up to ``max_landmarks`` in total. Rows with a null language or no letters are ignored. If no
    rows remain, the model has no languages and always predicts ``und``.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    row_counts = dict(labelled_df.groupBy("lang").count().take(max_landmarks + 1))
    if len(row_counts) > max_landmarks:
        raise ValueError(
            f"every language needs a landmark, and there are over {max_landmarks}"
        )
    candidates_df, languages = _oversample_by_language(
        labelled_df, row_counts, texts_per_language
    )
    if not languages:
        return LanguageModel(
            (), max_ngram, np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
        )

    n_landmarks = min(
        landmarks_per_language, texts_per_language, max_landmarks // len(languages)
    )
    sample_df, landmarks_df = _select_sample_and_landmarks(
        candidates_df, texts_per_language, n_landmarks
    )
    landmarks = _Landmarks(_collect_spectra(landmarks_df, max_ngram))
    moments = _compute_kernel_moments(sample_df, landmarks, languages, max_ngram)
    gram_matrix, targets = np.hsplit(moments, [len(moments)])
    regularized = gram_matrix + reg_param * landmarks.own_kernel()
    coefficients = np.linalg.lstsq(regularized, targets, rcond=1e-10)[0]
    return LanguageModel(
        languages, max_ngram, landmarks.grams, landmarks.weigh(coefficients)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document's full ``text``.

    The score is the highest one-vs-rest regression output, trained with a target of 1 for its
    language and 0 otherwise. Mixed-language, unknown-language and very short texts score low. Null
    texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts
    first.
    """
    texts_df = spread(documents.select("doc_id", "text"), "doc_id")
    return texts_df.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep documents whose ``text`` contains a letter and scores at least ``min_score``.

    All columns are preserved. A model with no languages cannot score texts, so it drops only those
    without letters.
    """
    valid_df = documents.filter(_has_letter("text"))
    if not model.languages:
        return valid_df
    return spread(valid_df, "doc_id").filter(
        model.predict("text")["score"] >= min_score
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _oversample_by_language(
    labelled_df: DataFrame, row_counts: dict[str, int], n_texts: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Hash-sample at least ``n_texts`` distinct texts per language, or all if there are fewer.

    Sampling fractions are derived from the row counts, so one scan is usually enough. A fraction
    is increased for another scan only when most of a language's rows are duplicates or have no
    letters. Returns the materialized sample and the languages present in it.
    """
    valid_df = labelled_df.filter(_has_letter("text")).select(
        "lang",
        sanitize_text("text").alias("text"),
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot"),
    )
    if not row_counts:
        return valid_df, ()
    target_size = 1.75 * n_texts + 32
    fractions = {lang: target_size / count for lang, count in row_counts.items()}
    while True:
        candidates_df = materialize(
            _up_to(valid_df, fractions).dropDuplicates(["lang", "lot"])
        )
        counts = Counter(dict(candidates_df.groupBy("lang").count().collect()))
        undersampled = [
            lang
            for lang, frac in fractions.items()
            if frac < 1 and counts[lang] < n_texts
        ]
        if not undersampled:
            return candidates_df, tuple(sorted(counts))
        fractions |= {
            lang: fractions[lang] * target_size / (counts[lang] + 1)
            for lang in undersampled
        }


def _select_sample_and_landmarks(
    candidates_df: DataFrame, n_texts: int, n_landmarks: int
) -> tuple[DataFrame, DataFrame]:
    """Select the exact training sample and its landmarks from the oversampled candidates."""
    lowest_hashes = F.slice(F.sort_array(F.collect_list("lot")), 1, n_texts)
    thresholds = candidates_df.groupBy("lang").agg(
        F.array_max(lowest_hashes).alias("sample"),
        F.array_max(F.slice(lowest_hashes, 1, n_landmarks)).alias("landmark"),
    )
    thresholds = thresholds.collect()
    return (
        _up_to(candidates_df, {row.lang: row.sample for row in thresholds}),
        _up_to(candidates_df, {row.lang: row.landmark for row in thresholds}),
    )


def _up_to(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    return df.filter(F.col("lot") <= threshold_map[F.col("lang")])


def _collect_spectra(landmarks_df: DataFrame, max_ngram: int) -> list[np.ndarray]:
    @F.arrow_udf("binary")
    def spectrum_udf(texts: pa.Array) -> pa.Array:
        vectorizer = _SpectrumVectorizer(max_ngram)
        return pa.array(
            [vectorizer.of(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    rows = (
        _repartition_for_fit(landmarks_df)
        .select("lang", "lot", spectrum_udf("text"))
        .collect()
    )
    return [np.frombuffer(ngrams, np.uint32) for _, _, ngrams in sorted(rows)]


def _compute_kernel_moments(
    sample_df: DataFrame,
    landmarks: "_Landmarks",
    languages: Sequence[str],
    max_ngram: int,
) -> np.ndarray:
    """Sum ``K' [K Y]`` over the sample, where K is the landmark kernel and Y the one-hot labels."""
    shape = len(landmarks.spectra), len(landmarks.spectra) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = _SpectrumVectorizer(max_ngram, landmarks.grams)
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.concatenate(
                list(map(landmarks.kernel, vectorizer.presence(batch["text"])))
            )
            one_hot = np.eye(len(languages))[batch["label"].to_numpy()]
            total += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch({"total": [total.tobytes()]})

    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    train_df = _repartition_for_fit(sample_df.select("text", label.alias("label")))
    partial_sums = materialize(
        train_df.mapInArrow(sum_partition, "total binary")
    ).toLocalIterator()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _repartition_for_fit(df: DataFrame) -> DataFrame:
    return df.repartition(min(core_count(df.sparkSession), _MAX_FIT_TASKS))


class _SpectrumVectorizer:
    """Computes blended spectra and their presence matrix over an n-gram vocabulary."""

    def __init__(self, max_ngram: int, vocabulary: Sequence[int] = ()) -> None:
        self._longest_gram = max_ngram
        self._folder = TextNormalizer()
        self._width = len(vocabulary)
        self._column = np.full(1 << _NGRAM_HASH_BITS, self._width, np.int32)
        self._column[np.asarray(vocabulary, np.intp)] = np.arange(self._width)

    def of(self, text: str) -> np.ndarray:
        padding = np.array([SPACE], np.uint32)
        codes = np.concatenate([padding, self._folder.fold(text + " ")[0]])
        ngrams = codes[:0]
        for window in iter_overlapping_windows(
            codes, _WINDOW_CHARS, self._longest_gram - 1
        ):
            hashes = np.concatenate(list(iter_ngram_hashes(window, self._longest_gram)))
            ngrams = distinct(
                np.concatenate([ngrams, hashes >> (32 - _NGRAM_HASH_BITS)])
            )
        return ngrams

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield presence matrix blocks, with each row L2-normalized over its full spectrum."""
        for block in iter_overlapping_windows(
            texts, max(1, _MATRIX_CELLS // (self._width + 1)), 0
        ):
            matrix = np.zeros((len(block), self._width + 1), np.float32)
            for row, text in zip(matrix, block, strict=True):
                ngrams = self.of(text.as_py())
                row[self._column.take(ngrams)] = len(ngrams) ** -0.5
            yield matrix[:, :-1]


class _Landmarks:
    """Landmark spectra, stored as column indices into their combined n-gram vocabulary."""

    def __init__(self, spectra: Sequence[np.ndarray]) -> None:
        self.grams = distinct(np.concatenate(spectra))
        self.spectra = [
            np.searchsorted(self.grams, ngrams).astype(np.int32) for ngrams in spectra
        ]

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        """Compute the kernel between each presence matrix row and each sparse landmark vector."""
        by_ngram = np.ascontiguousarray(presence.T > 0).view(np.uint8)
        overlaps = np.stack(
            [by_ngram[cols].sum(0, np.int32) for cols in self.spectra], axis=1
        )
        scales = np.array([len(cols) for cols in self.spectra]) ** -0.5
        return overlaps * scales * presence.max(1, keepdims=True)

    def own_kernel(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        sizes = np.array([len(cols) for cols in self.spectra])
        all_cols = np.concatenate(self.spectra)
        starts = np.cumsum(sizes) - sizes
        overlaps = []
        for cols in self.spectra:
            is_present = np.bincount(cols, minlength=len(self.grams)).astype(np.int32)
            overlaps.append(np.add.reduceat(is_present[all_cols], starts))
        return np.array(overlaps) / np.sqrt(np.outer(sizes, sizes))

    def weigh(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for cols, row in zip(self.spectra, coefficients, strict=True):
            weights[cols] += row * len(cols) ** -0.5
        return weights.astype(np.float32)

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Each
language's labelled texts are clustered with spherical k-means to support multiple scripts or
styles. A text is rejected if it is farther from its nearest centroid than that language's training
texts of the same length.
"""

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    xxhash64,
)

from eventdock.llm.batches import converted
from eventdock.llm.expressions import once, null_to_empty, unique_column_name
from eventdock.llm.tables import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 500
FEATURE_BITS = 13
N_FEATURES = 1 << FEATURE_BITS

# Rejection threshold, as a multiple of the language's 99th percentile training distance.
DISTANCE_MARGIN = 1.3

# With fewer examples the distance spread can't be estimated, so a fixed minimum cosine is used.
_MIN_EXAMPLES_FOR_SPREAD = 30
_MIN_COSINE = 0.1

# Lower bound on the rejection threshold, however similar a language's examples are.
_MIN_DISTANCE_THRESHOLD = 0.75

_EXAMPLES_PER_CENTROID = 25
_ITERATIONS = 10
_CHUNK_PATTERN = re.compile(r".{1,1000000}\S{0,1000}", re.DOTALL)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_COUNTS_TYPE = pa.struct(
    {
        "n_letters": pa.int64(),
        "features": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class LanguageModel(NamedTuple):
    """Parameters fitted by :func:`train_language_model`.

    All fields except ``idf`` have one entry per centroid.

    Attributes:
        idf: Inverse document frequency weight of each feature.
        languages: Language label of each centroid.
        centroids: Unit vector of each centroid.
        limits: ``(scale, power)`` pairs giving the distance threshold ``scale * n ** power`` for a
            text of n letters. Distance is the tangent of the angle to the centroid.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: list[tuple[float, float]]


def train_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``texts_per_language`` full texts per language.

    Sampling is by text hash, so duplicates count once and the result is independent of partitioning.
    Rows with no label or no letters are ignored; if no rows remain, the model has no languages.
    """
    counts = converted(col("text"), lambda: _count_sparse_features, _COUNTS_TYPE)
    sample = _sample_per_language(labelled_docs, texts_per_language).select(
        "lang", "draw", counts.alias("text")
    )
    examples = stored(sample.select("lang", "draw", "text.*"), "language_examples")

    doc_freq = np.zeros(N_FEATURES)
    for feature, n in (
        examples.select(explode("features")).groupBy("col").count().collect()
    ):
        doc_freq[feature] = n
    idf = (1 + np.log((1 + examples.count()) / (1 + doc_freq))).astype(np.float32)

    def fit_language(group: pa.Table) -> pa.Table:
        return _fit_centroids(group.sort_by("draw"), idf, centroids_per_language)

    schema = "lang string, centroid array<float>, scale double, power double"
    centroid_rows = sorted(
        examples.groupBy("lang").applyInArrow(fit_language, schema).collect()
    )
    centroids = np.array([row.centroid for row in centroid_rows], np.float32)
    limits = [(row.scale, row.power) for row in centroid_rows]
    return LanguageModel(idf, [row.lang for row in centroid_rows], centroids, limits)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its ``text`` alone, adding three columns.

    - ``lang_pred``: the language of the nearest centroid, with ties broken alphabetically.
    - ``score``: the cosine similarity to that centroid, from 0 to 1.
    - ``rejected``: whether the text is too far from the centroid for a reliable prediction.

    Text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is all text
    if the model has no languages. Every row is returned, including duplicates, and text is never
    truncated. Empty input produces empty output. Existing columns with these names are overwritten.
    """
    temp_col = unique_column_name(docs, "language")
    prediction = converted(
        null_to_empty("text"), lambda: partial(_predict_batch, model), _PREDICTION_TYPE
    )
    fields = {field: col(temp_col)[field] for field in _PREDICTION_TYPE.names}
    return (
        docs.withColumn(temp_col, once(prediction)).withColumns(fields).drop(temp_col)
    )


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language.

    Each language is downsampled to slightly more than ``sample_size`` texts before any are shuffled.
    """
    valid_docs = labelled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed_docs = valid_docs.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    fraction = (1.2 * sample_size + 50) / approx_count_distinct("draw")
    fractions = stored(
        hashed_docs.groupBy("lang").agg(fraction.alias("share")), "language_shares"
    )
    if fractions.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampled_docs = (
        hashed_docs.join(broadcast(fractions), "lang")
        .filter("draw <= share")
        .drop("share")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled_docs.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= sample_size)
    )


def _count_features(text: str) -> tuple[int, np.ndarray]:
    """Return the letter count and per-feature counts, processing long texts in chunks."""
    n_letters = 0
    counts = np.zeros(N_FEATURES, np.int64)
    for chunk in _CHUNK_PATTERN.finditer(text):
        n_chunk_letters, features = _extract_features(chunk[0])
        n_letters += n_chunk_letters
        counts += np.bincount(features, minlength=N_FEATURES)
    return n_letters, counts


def _extract_features(text: str) -> tuple[int, np.ndarray]:
    """Return the letter count and hashed n-grams, collapsing non-letter runs to one separator."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(chars.view("<U1"))
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    chars = (chars * is_letter)[keep_mask]
    unigrams = chars * _HASH_MULTIPLIER
    bigrams = ((unigrams[:-1] >> 7) + chars[1:] + 0x110000) * _HASH_MULTIPLIER
    trigrams = ((bigrams[:-1] >> 7) + chars[2:] + 0x220000) * _HASH_MULTIPLIER
    ngrams = np.concatenate([unigrams[chars > 0], bigrams, trigrams]) >> (
        32 - FEATURE_BITS
    )
    return np.count_nonzero(is_letter), ngrams


def _count_sparse_features(texts: pa.Array) -> list[tuple]:
    dense_counts = map(_count_features, texts.to_pylist())
    return [(n, np.flatnonzero(c).tolist(), c[c > 0].tolist()) for n, c in dense_counts]


def _tfidf_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute a unit TF-IDF vector, using square-root counts so no repeated word dominates."""
    return _l2_normalize(np.sqrt(counts.astype(np.float32)) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(min=1e-12)


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.tan(np.arccos(np.clip(cosine, 1e-6, 1 - 1e-6)))


def _fit_centroids(examples: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    vectors = np.zeros((len(examples), N_FEATURES), np.float32)
    for vector, features, counts in zip(
        vectors, examples["features"], examples["counts"]
    ):
        vector[features.values.to_numpy()] = counts.values.to_numpy()
        vector[:] = _tfidf_vector(vector, idf)

    centroids = vectors[
        : min(max(len(vectors) // _EXAMPLES_PER_CENTROID, 1), max_centroids)
    ]
    for _ in range(_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        )

    distances = _cosine_to_distance((vectors @ centroids.T).max(axis=1))
    scale, power = _fit_distance_threshold(examples["n_letters"].to_numpy(), distances)
    common_fields = {
        "lang": examples["lang"][0].as_py(),
        "scale": scale,
        "power": power,
    }
    return pa.Table.from_pylist(
        [{**common_fields, "centroid": centroid} for centroid in centroids]
    )


def _fit_distance_threshold(
    n_letters: np.ndarray, distances: np.ndarray
) -> tuple[float, float]:
    """Fit the threshold as a decreasing power law of text length, since short texts are noisier."""
    if len(distances) < _MIN_EXAMPLES_FOR_SPREAD:
        return float(_cosine_to_distance(_MIN_COSINE)), 0.0
    lengths = n_letters.clip(min=1)
    covariance = np.cov(np.log(lengths), np.log(distances))
    power = float(np.clip(covariance[0, 1] / max(covariance[0, 0], 1e-9), -0.5, -0.25))
    return DISTANCE_MARGIN * float(np.quantile(distances / lengths**power, 0.99)), power


def _predict_batch(model: LanguageModel, texts: pa.Array) -> list[tuple]:
    return [_predict(model, text) for text in texts.to_pylist()]


def _predict(model: LanguageModel, text: str) -> tuple[str, float, bool]:
    n_letters, counts = _count_features(text)
    if not n_letters or not model.languages:
        return UNDETERMINED, 0.0, True
    similarities = model.centroids @ _tfidf_vector(counts, model.idf)
    nearest = int(similarities.argmax())
    score, (scale, power) = (
        min(float(similarities[nearest]), 1.0),
        model.limits[nearest],
    )
    threshold = max(scale * n_letters**power, _MIN_DISTANCE_THRESHOLD)
    return model.languages[nearest], score, bool(_cosine_to_distance(score) > threshold)

"""Language identification with a nearest-centroid classifier on TF-IDF vectors.

Each text is represented as a unit vector of hashed byte n-grams. Spherical k-means fits several
centroids per language to cover different styles, such as prose, lists and very short texts.
A text is rejected if it is farther from its nearest centroid than nearly all training texts were.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from coldframe.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_bounds,
)
from coldframe.llm.texts import (
    uint64_windows,
    normalize_prose,
    map_texts,
    text_or_empty,
    text_slices,
)

UNDETERMINED = "und"

NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS

# Limits the broadcast model to 128 MB.
MAX_CENTROIDS = 1024
DISTANCE_BINS = 1000

COVERAGE = 0.995
MARGIN = 0.25

PREDICTION_SCHEMA = "lang string, score double, centroid int"


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR format: row ``i`` spans ``offsets[i] .. offsets[i + 1] - 1``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, texts: pa.Array) -> "Vectors":
        """Count the occurrences of each hashed n-gram in each text of a slice."""
        offsets, data = normalize_prose(texts)
        windows = uint64_windows(data).astype(np.uint32)
        row_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
        byte_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
        keys = np.empty((len(NGRAM_BYTES), len(data)), np.uint32)
        for ngram_keys, n in zip(keys, NGRAM_BYTES):
            hashes = (windows & (256**n - 1)) * np.uint32(0x9E3779B1)
            ngram_keys[:] = byte_row_keys | hashes >> (32 - FEATURE_BITS)
            # Assign n-grams that cross a text boundary to a sentinel row after the last one.
            ngram_keys[np.maximum(offsets[1:, None] - np.arange(1, n), 0)] = row_keys[
                -1
            ]
        keys = keys.ravel()
        keys.sort()
        bounds = run_bounds(keys[: np.searchsorted(keys, row_keys[-1])])
        keys = keys[bounds[:-1]]
        features = (keys & (N_FEATURES - 1)).astype(np.intp)
        return cls(
            np.searchsorted(keys, row_keys),
            features,
            np.diff(bounds).astype(np.float32),
        )

    @classmethod
    def weighing(cls, texts: pa.Array, idf: np.ndarray) -> "Vectors":
        """Build L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        counts = cls.counting(texts)
        vectors = replace(
            counts, values=(1 + np.log(counts.values)) * idf[counts.features]
        )
        for _, values in vectors.rows():
            values /= math.sqrt(values @ values)
        return vectors

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature indices and values of each row."""
        for start, end in pairwise(self.offsets.tolist()):
            yield self.features[start:end], self.values[start:end]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        return np.array(
            [values @ matrix.take(features, 0) for features, values in self.rows()]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids stored as columns, each with a language and a maximum cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def is_labelled() -> Column:
    """Return a predicate for training rows: ``lang`` is not null and ``text`` contains a letter."""
    # Check a prefix first: a regex decodes its entire input, and the prefix nearly always suffices.
    prefix = col("text").cast("binary").substr(1, 64).cast("string")
    has_letter = prefix.rlike(r"\p{L}") | text_or_empty("text").rlike(r"\p{L}")
    return col("lang").isNotNull() & has_letter


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    coverage: float = COVERAGE,
    margin: float = MARGIN,
    with_radii: bool = True,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Centroids are fitted on at most ``sample_per_language`` distinct texts, sampled by hash.
    Document frequencies and radii are computed from all training rows; see :func:`fit_radii`.

    Fitting the radii requires a prediction for every row. Callers that need those predictions
    anyway can skip that pass with ``with_radii=False`` and pass their own to :func:`fit_radii`.
    """
    labelled = docs.where(is_labelled()).select(
        "lang", text_or_empty("text").alias("text")
    )
    idf = _compute_idf(labelled.select("text"))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"][:sample_per_language]
        lang_centroids = _spherical_kmeans(texts, idf, centroids_per_language)
        return pa.table(
            {
                "lang": [sample["lang"][0]] * len(lang_centroids),
                "centre": list(lang_centroids),
            }
        )

    sample = _sample_by_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    fitted = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centre array<float>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = from_list_array(fitted["centre"])[1].reshape(-1, N_FEATURES).T.copy()
    model = LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), np.ones(len(fitted))
    )
    if not with_radii:
        return model
    return fit_radii(identify_languages(labelled, model), model, coverage, margin)


def fit_radii(
    identified: DataFrame,
    model: LanguageModel,
    coverage: float = COVERAGE,
    margin: float = MARGIN,
) -> LanguageModel:
    """Return the model with radii fitted from the true ``lang`` and the predicted ``language``.

    Each radius is the ``coverage`` quantile of the distances of its centroid's correctly classified
    texts. The resulting cosine similarity threshold is then lowered by the fraction ``margin``,
    because unseen texts vary more than the training data.
    """
    return replace(
        model, radii=margin + (1 - margin) * _compute_radii(identified, model, coverage)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct column, predicted only from the full ``text``.

    The struct holds the nearest ``centroid``, its ``lang``, the cosine similarity as ``score``,
    and whether the text is ``rejected`` as an outlier. Ties go to the first language by name.
    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every
    text if the model is empty. Preserves all rows and requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        undetermined_idx = len(local_model.languages)
        cosines = np.zeros((len(texts), undetermined_idx + 1))
        cosines[:, :undetermined_idx] = Vectors.weighing(texts, local_model.idf).times(
            local_model.centroids
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(has_letter, cosines.argmax(axis=1), undetermined_idx)
        fields = {
            "lang": pa.array([*local_model.languages, UNDETERMINED]).take(nearest),
            "score": cosines[np.arange(len(texts)), nearest].clip(0, 1),
            "centroid": pa.array(nearest, pa.int32(), mask=nearest == undetermined_idx),
        }
        return pa.record_batch(fields).to_struct_array()

    identified = docs.withColumn(
        "language", map_texts("text", predict, PREDICTION_SCHEMA)
    )
    return flag_outliers(identified, model)


def flag_outliers(identified: DataFrame, model: LanguageModel) -> DataFrame:
    """Set ``language.rejected`` by the model's radii. The texts are not needed for that."""
    lang, score, centroid = (
        col(f"language.{name}") for name in ("lang", "score", "centroid")
    )
    radius = coalesce(get(lit(model.radii), centroid), lit(0.0))
    rejected = (1 - score > radius).alias("rejected")
    return identified.withColumn("language", struct(lang, score, rejected, centroid))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF. An extra feature slot holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in text_slices(batch["text"]):
                counts += np.bincount(
                    Vectors.counting(chunk).features, minlength=len(counts)
                )
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen, "n": counts[seen]})

    partial_counts = texts.mapInArrow(count_doc_frequencies, "feature long, n long")
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_by_language(
    labelled: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample up to about ``size`` distinct texts per language. Only sampled texts are shuffled."""
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    )
    fractions = hashed.groupBy("lang").agg((size / count_distinct("draw")).alias("cut"))
    fractions = fractions.limit(max_languages + 1).toArrow()
    if len(fractions) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; ask for fewer centroids per language"
        )
    joined = hashed.join(
        broadcast(labelled.sparkSession.createDataFrame(fractions)), "lang"
    )
    return joined.where(col("draw") <= col("cut")).dropDuplicates(["lang", "draw"])


def _spherical_kmeans(
    texts: pa.Array, idf: np.ndarray, k: int, max_iter: int = 8
) -> np.ndarray:
    """Return up to ``k`` unit centroids as rows. Initial clusters group texts of similar length."""
    chunks = [Vectors.weighing(chunk, idf) for chunk in text_slices(texts)]
    sizes = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    features = np.concatenate([chunk.features for chunk in chunks])
    vectors = Vectors(
        lengths_to_offsets(sizes),
        features,
        np.concatenate([chunk.values for chunk in chunks]),
    )
    row_ids = lengths_to_segment_ids(sizes)
    labels = sizes.argsort(kind="stable").argsort() * k // len(sizes)
    for _ in range(max_iter):
        cluster_ids, labels = np.unique(labels, return_inverse=True)
        flat_indices = labels[row_ids] * N_FEATURES + features
        sums = np.bincount(
            flat_indices, vectors.values, len(cluster_ids) * N_FEATURES
        ).reshape(len(cluster_ids), -1)
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        previous_labels = labels
        labels = vectors.times(centroids.T.copy()).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return centroids


def _compute_radii(
    identified: DataFrame, model: LanguageModel, coverage: float
) -> np.ndarray:
    distance_bin = floor((1 - col("language.score")) * DISTANCE_BINS)
    grouped = identified.groupBy("language.centroid", distance_bin)
    n_correct = count_if(col("language.lang") == col("lang"))
    histogram = np.zeros((len(model.languages), DISTANCE_BINS + 1))
    for centroid, bin_idx, n in grouped.agg(n_correct).collect():
        if centroid is not None:
            histogram[centroid, bin_idx] = n
    cumulative = histogram.cumsum(axis=1)
    return (
        (cumulative >= coverage * cumulative[:, -1:]).argmax(axis=1) + 1
    ) / DISTANCE_BINS

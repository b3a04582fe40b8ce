"""Toxicity severity scoring with cumulative-link ordinal regression.

``P(grade > k) = sigmoid(w . x - threshold[k])``: all grades share the weights ``w`` and differ only
in their ordered thresholds. ``x`` holds binary features for the presence and repetition of words
and word stems. Weights are sparse and non-negative, so benign text neither accumulates a toxic
score nor dilutes one.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    sign,
    xxhash64,
)

from coldframe.llm.arrays import (
    from_list_array,
    lengths_to_segment_ids,
    count_values_per_segment,
    to_list_array,
)
from coldframe.llm.texts import Words, map_texts, ngram_hashes

STEM_BYTES = (4, 5, 7)
# Minimum odds ratio (grade above 0 vs. grade 0) for a feature to be a candidate.
MIN_ODDS_RATIO = 8.0
MIN_THRESHOLD_GAP = 0.01
# Shingle size in words. Examples with the same minimum shingle hash are near-duplicates.
NEAR_DUPLICATE_WORDS = 16

SEVERITY_SCHEMA = "expected double, grade int, probability double, toxic boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a severity model.

    Training samples up to ``max_examples`` labelled documents by ID hash and keeps one per group
    of near-duplicates. It selects the ``max_features`` features most associated with toxicity.
    The L1 penalty is adaptive: it is 1 for a feature whose chi-square statistic equals
    ``telling_chi_square``, and is inversely proportional to the square of that statistic.
    """

    max_examples: int = 30_000
    max_features: int = 2048
    telling_chi_square: float = 15.0
    l2_penalty: float = 0.2
    steps: int = 500
    learning_rate: float = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Hashed features, their shared weights, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


@dataclass(frozen=True)
class _Examples:
    """A sparse binary document-feature matrix in COO format, with each document's grade."""

    features: np.ndarray
    chi_squares: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.grades))


def fit_severity(
    docs: DataFrame, grades: DataFrame, how: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on ``grades``, which has ``doc_id`` and an ordinal ``grade`` (0 is non-toxic).

    Null IDs and null or negative grades are ignored. If a document has several grades, the highest
    is used. If no grade is above 0, the model scores every text as non-toxic.
    """
    return _fit(_build_examples(docs, grades, how), how)


def fit_severity_from_flags(
    docs: DataFrame, labels: DataFrame, how: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a three-grade model from binary ``labels`` with ``doc_id`` and ``toxic`` columns.

    A binary model is fitted first to get feature weights. Toxic documents that score above the
    toxic median are then assigned grade 2 (severe), and the rest grade 1 (mild).
    """
    binary_grades = labels.select(
        "doc_id", sign(col("toxic").cast("int")).alias("grade")
    )
    examples = _build_examples(docs, binary_grades, how)
    binary_model = _fit(examples, how)
    if not len(binary_model.features):
        return binary_model
    weights = pd.Series(binary_model.weights, binary_model.features)
    scores = examples.times(weights.reindex(examples.features, fill_value=0).to_numpy())
    is_severe = scores > np.median(scores[examples.grades > 0])
    return _fit(replace(examples, grades=examples.grades * (1 + is_severe)), how)


def score_severity(
    text: Column | str, model: SeverityModel, cutoff: float = 0.5
) -> Column:
    """Return a struct column of severity scores for each text. Null is treated as empty.

    The fields are the ``expected`` grade, the median ``grade``, the ``probability`` of a grade
    above 0, and ``toxic``, which is true when that probability exceeds ``cutoff``.
    """
    feature_index = pd.Index(model.features)

    def score_batch(texts: pa.Array) -> pa.Array:
        offsets, columns = _extract_known_features(texts, feature_index)
        scores = np.bincount(
            lengths_to_segment_ids(np.diff(offsets)), model.weights[columns], len(texts)
        )
        exceedance_probs = _sigmoid(
            scores[:, None] - np.append(model.thresholds, np.inf)
        )
        fields = {
            "expected": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            "probability": exceedance_probs[:, 0],
            "toxic": exceedance_probs[:, 0] > cutoff,
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(text, score_batch, SEVERITY_SCHEMA)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop rows with toxic ``text`` without a shuffle. Other rows, even duplicates, are unchanged."""
    return docs.where(~score_severity("text", model, cutoff)["toxic"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and distinct feature hashes per text. Repeated features also emit ``~hash``."""
    words = Words.of_prose(texts)
    hash_arrays = [
        words.hashes(),
        *(words.hashes(n) + np.uint64(n) for n in STEM_BYTES),
    ]
    hashes = np.column_stack(hash_arrays).ravel().view(np.int64)
    hashes, counts, offsets = count_values_per_segment(
        hashes, len(hash_arrays) * words.offsets
    )
    repeated = np.flatnonzero(counts > 1)
    return offsets + np.searchsorted(repeated, offsets), np.insert(
        hashes, repeated, ~hashes[repeated]
    )


def _extract_known_features(
    texts: pa.Array, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and ``feature_index`` positions of each text's known features."""
    offsets, features = _extract_features(texts)
    columns = feature_index.get_indexer(features)
    matched = np.flatnonzero(columns >= 0)
    return np.searchsorted(matched, offsets), columns[matched]


def _build_examples(
    docs: DataFrame, grades: DataFrame, how: TrainingConfig
) -> _Examples:
    sample, sample_grades = _sample_graded_texts(docs, grades, how.max_examples)
    n_toxic = int(np.count_nonzero(sample_grades))
    selected = _select_features(sample, n_toxic, len(sample_grades) - n_toxic)
    selected = (
        selected.orderBy(desc("chi_square"), "feature")
        .limit(how.max_features)
        .toArrow()
    )
    features, chi_squares = (column.to_numpy() for column in selected.columns)
    feature_index = pd.Index(features)

    feature_ids = map_texts(
        "text",
        lambda t: to_list_array(*_extract_known_features(t, feature_index)),
        "array<long>",
    )
    matrix = sample.select("doc_id", "grade", feature_ids.alias("columns")).distinct()
    matrix = matrix.orderBy("doc_id", "columns").limit(how.max_examples).toArrow()
    offsets, columns = from_list_array(matrix["columns"])
    rows = lengths_to_segment_ids(np.diff(offsets))
    return _Examples(features, chi_squares, rows, columns, matrix["grade"].to_numpy())


def _sample_graded_texts(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> tuple[DataFrame, np.ndarray]:
    """Sample texts and grades for up to ``max_examples`` IDs without shuffling the text column."""

    def join_texts(ids: pa.Table) -> DataFrame:
        broadcast_ids = broadcast(docs.sparkSession.createDataFrame(ids))
        return docs.select("doc_id", "text").join(broadcast_ids, "doc_id")

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = Words.of_prose(texts)
        offsets, shingle_hashes = ngram_hashes(
            words.hashes(), words.offsets, NEAR_DUPLICATE_WORDS
        )
        hashes_per_doc = np.split(shingle_hashes.view(np.int64), offsets[1:-1])
        return pa.array(
            [hashes.min() if len(hashes) else None for hashes in hashes_per_doc],
            pa.int64(),
        )

    valid_grades = grades.where(col("doc_id").isNotNull() & (col("grade") >= 0))
    max_grades = valid_grades.groupBy("doc_id").agg(
        F.max("grade").cast("long").alias("grade")
    )
    sample = join_texts(
        max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples).toArrow()
    )
    # Deduplicate, or every word in a heavily duplicated toxic document would look toxic.
    dedup_key = coalesce(map_texts("text", compute_minhash, "long"), xxhash64("text"))
    duplicate_groups = sample.withColumn("family", dedup_key).groupBy("family", "grade")
    deduplicated = (
        duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
        .distinct()
        .toArrow()
    )
    return join_texts(deduplicated), deduplicated["grade"].to_numpy()


def _select_features(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return the features strongly associated with toxicity, with their chi-square statistics."""
    features = map_texts(
        "text", lambda texts: to_list_array(*_extract_features(texts)), "array<long>"
    )
    feature = explode(features).alias("feature")
    is_toxic = col("grade") > 0
    counts = (
        sample.select("grade", feature)
        .groupBy("feature")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    )
    # 2x2 contingency table, with 0.5 added to each cell (Haldane-Anscombe correction).
    toxic = least("toxic", lit(n_toxic)) + 0.5
    clean = least("clean", lit(n_clean)) + 0.5
    other_toxic = n_toxic + 1 - toxic
    other_clean = n_clean + 1 - clean
    concordant = toxic * other_clean
    discordant = clean * other_toxic
    marginal_product = (
        (toxic + clean) * (other_toxic + other_clean) * (n_toxic + 1) * (n_clean + 1)
    )
    chi_square = (
        (n_toxic + n_clean + 2) * (concordant - discordant) ** 2 / marginal_product
    )
    selected = counts.where(
        (col("toxic") > 1) & (concordant >= MIN_ODDS_RATIO * discordant)
    )
    return selected.select("feature", chi_square.alias("chi_square"))


def _fit(examples: _Examples, how: TrainingConfig) -> SeverityModel:
    """Minimise the penalised negative log-likelihood with projected Adam."""
    n_weights = len(examples.features)
    n_thresholds = int(examples.grades.max(initial=0))
    # Parameter layout: weights, the first threshold, then the gaps between consecutive thresholds.
    parameters = np.concatenate([np.zeros(n_weights), np.ones(n_thresholds)])
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), np.full(n_thresholds, MIN_THRESHOLD_GAP)]
    )
    lower_bounds[n_weights : n_weights + 1] = -np.inf
    l1_penalty = (how.telling_chi_square / examples.chi_squares) ** 2
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, how.steps + 1):
        gradient = _compute_gradient(
            examples, parameters[:n_weights], parameters[n_weights:]
        )
        gradient[:n_weights] += l1_penalty + how.l2_penalty * parameters[:n_weights]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        learning_rate = how.learning_rate * (1 - step / how.steps)
        parameters = np.maximum(parameters - learning_rate * update, lower_bounds)
    weights, gaps = np.split(parameters, [n_weights])
    return SeverityModel(
        examples.features[weights > 0], weights[weights > 0], gaps.cumsum()
    )


def _compute_gradient(
    examples: _Examples, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the gradient of the summed negative log-likelihood w.r.t. weights, then gaps."""
    thresholds = np.concatenate([[-np.inf], gaps.cumsum(), [np.inf]])
    scores = examples.times(weights)
    grades = examples.grades
    # A grade's probability is sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
    gap_term = (1 / np.expm1(np.diff(thresholds)))[grades]
    grad_upper = -_sigmoid(scores - thresholds[grades + 1]) - gap_term
    grad_lower = _sigmoid(thresholds[grades] - scores) + gap_term
    grad_thresholds = np.bincount(
        grades + 1, grad_upper, len(thresholds)
    ) + np.bincount(grades, grad_lower, len(thresholds))
    grad_weights = np.bincount(
        examples.columns, -(grad_upper + grad_lower)[examples.rows], len(weights)
    )
    return np.concatenate(
        [grad_weights, grad_thresholds[-2:0:-1].cumsum()[::-1]], dtype=float
    )

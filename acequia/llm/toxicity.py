"""Toxicity scoring with FTRL-Proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards are
trained in parallel and their weights averaged. L1 regularisation keeps the model sparse, so it is
serialised with the scoring tasks and the corpus is scored in one pass without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.errors import ModelError
from acequia.llm.batches import (
    Words,
    split_batch_by_bytes,
    distinct,
    ngram_hashes,
    compute_text_metrics,
)
from acequia.llm.corpus import sample_labelled_documents, select_texts
from acequia.llm.logistic import sigmoid
from acequia.sources.storage import materialize

# Word offsets for each feature type: unigrams, bigrams, trigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# A coordinate is a 32-bit feature hash whose lowest bit distinguishes multi-word features from unigrams.
COORDINATE_BITS = 32
INTERCEPT_COORDINATE = -1
MAX_WEIGHTS = 2_000_000
FILTER_BITS = 22


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL training.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A feature is used if
    it occurs in at least `min_documents` documents of a shard. Its value is the toxic to non-toxic log-count
    ratio (Wang and Manning, 2012), with `smoothing` added to both counts and a floor of `least_value`.
    This lets a rare insult pass the L1 threshold before a frequent neutral word does. Multi-word features are
    scaled by `phrase_value`, so they are selected only where unigrams do not explain the labels.
    Only the few features that occur in at least `common_share` of the documents may have negative weights;
    otherwise a long harmless text would mask any toxic passage in it.
    Training uses at most `max_rows` labelled documents, in shards of about `shard_bytes` of text.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 8
    min_documents: int = 2
    smoothing: float = 10.0
    least_value: float = 0.1
    phrase_value: float = 0.3
    common_share: float = 0.05
    max_rows: int = 50_000
    shard_bytes: int = 16 * 2**20


class ToxicityModel(NamedTuple):
    """A sparse linear model: the intercept and the non-zero log-odds weights, sorted by coordinate."""

    intercept: float
    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from text alone. With no labelled documents, it scores 0.5.

    Sharding and example order are determined by document id, so the model does not depend on cluster size.
    """
    sample_df = materialize(
        sample_labelled_documents(docs, labels, "toxic", config.max_rows),
        "toxicity-sample",
    )
    n_shards = math.ceil(
        (sample_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / config.shard_bytes
    )

    def train(examples: pa.Table) -> pa.Table:
        return _train_shard(examples, config)

    sharded_df = sample_df.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
    ).repartition(4 * n_shards, "shard")
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        train, "coordinate bigint, weight double"
    )
    averaged_df = shard_weights_df.groupBy("coordinate").agg(
        F.round(F.sum("weight") / n_shards, 9).alias("weight")
    )
    weight_table = averaged_df.limit(MAX_WEIGHTS + 1).toArrow().sort_by("coordinate")
    if weight_table.num_rows > MAX_WEIGHTS:
        raise ModelError(f"the model has more than {MAX_WEIGHTS} weights; raise l1")
    coordinates = weight_table["coordinate"].to_numpy()
    weights = weight_table["weight"].to_numpy()
    is_feature = coordinates != INTERCEPT_COORDINATE
    return ToxicityModel(
        float(weights[~is_feature].sum()), coordinates[is_feature], weights[is_feature]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for each row.

    The full text is scored, and each feature counts once however often it occurs. Null or empty text gets the
    intercept-only score. Rows are scored independently, including those with null or duplicate ids.
    """
    scored_df = compute_text_metrics(
        select_texts(docs), lambda: _Scorer(model), "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_ftrl(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    allow_negative: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Fit FTRL-Proximal weights, constrained to be non-negative except where `allow_negative` is set.

    Each example is an array of active feature indices. Active features take their `feature_values`; others are 0.
    """
    z = np.zeros(len(feature_values))
    grad_sq_sums = np.zeros(len(feature_values))

    def compute_weights(
        z_values: np.ndarray, grad_norms: np.ndarray, may_be_negative: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = (
            np.minimum(z_values + config.l1, 0)
            + np.maximum(z_values - config.l1, 0) * may_be_negative
        )
        return -soft_thresholded / (
            (config.beta + grad_norms) / config.alpha + config.l2
        )

    for epoch in range(config.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            active = examples[i].astype(np.intp)
            x = feature_values[active]
            active_z = z[active]
            active_sq_sums = grad_sq_sums[active]
            grad_norms = np.sqrt(active_sq_sums)
            weights = compute_weights(active_z, grad_norms, allow_negative[active])
            gradient = (sigmoid(weights @ x) - labels[i]) * x
            active_sq_sums += gradient**2
            z[active] = (
                active_z
                + gradient
                - (np.sqrt(active_sq_sums) - grad_norms) / config.alpha * weights
            )
            grad_sq_sums[active] = active_sq_sums
    return compute_weights(z, np.sqrt(grad_sq_sums), allow_negative)


def _train_shard(examples: pa.Table, config: FtrlConfig) -> pa.Table:
    examples = examples.sort_by("doc_id")
    features = []
    for batch in examples.to_batches():
        for chunk in split_batch_by_bytes(batch):
            coordinates, doc_indices = _deduplicate_features(
                *_extract_features(chunk["text"])
            )
            features += np.split(
                coordinates, np.searchsorted(doc_indices, np.arange(1, len(chunk)))
            )
    frequent, common = _find_frequent_features(
        features, config.min_documents, math.ceil(config.common_share * len(features))
    )
    for i, coordinates in enumerate(features):
        indices, found = _search_sorted(frequent, coordinates)
        features[i] = np.append(indices[found], len(frequent)).astype(np.int32)
    labels = examples["label"].to_numpy()
    feature_values = _compute_feature_values(features, labels, frequent, config)
    allow_negative = np.append(np.isin(frequent, common), True)
    weights = feature_values * fit_ftrl(
        features, labels, feature_values, allow_negative, config
    )
    coordinates = np.append(frequent.astype(np.int64), INTERCEPT_COORDINATE)
    return pa.table(
        {"coordinate": coordinates[weights != 0], "weight": weights[weights != 0]}
    )


def _compute_feature_values(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    coordinates: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Return the floored and scaled log-count ratio of each coordinate, followed by 1 for the intercept."""
    counts = np.zeros((2, len(coordinates) + 1))
    for active, label in zip(examples, labels):
        counts[label, active] += 1
    non_toxic_counts, toxic_counts = counts[:, :-1]
    toxic_share = (toxic_counts.sum() + 1) / (
        non_toxic_counts.sum() + toxic_counts.sum() + 2
    )
    log_ratios = np.log(
        (toxic_counts / toxic_share + config.smoothing)
        / (non_toxic_counts / (1 - toxic_share) + config.smoothing)
    )
    scales = np.where(coordinates & 1, config.phrase_value, 1.0)
    return np.append(np.maximum(log_ratios, config.least_value) * scales, 1.0)


class _Scorer:
    """Scores batches of texts. A lookup table of the model's hash prefixes filters out most features up front."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.may_count = np.zeros(2**FILTER_BITS, bool)
        self.may_count[model.coordinates >> (COORDINATE_BITS - FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        coordinates, doc_indices = _extract_features(texts)
        is_candidate = self.may_count[coordinates >> (COORDINATE_BITS - FILTER_BITS)]
        coordinates, doc_indices = _deduplicate_features(
            coordinates[is_candidate], doc_indices[is_candidate]
        )
        indices, found = _search_sorted(self.model.coordinates, coordinates)
        weight_sums = np.bincount(
            doc_indices[found], self.model.weights[indices[found]], len(texts)
        )
        return [sigmoid(self.model.intercept + weight_sums)]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinate and document index of every feature, ignoring case and punctuation."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    hashes = words.hashes()
    coordinates, doc_indices = [], []
    for offsets in NGRAM_OFFSETS:
        ngrams, ngram_doc_indices = ngram_hashes(hashes, words.owners, offsets)
        coordinates.append((ngrams.astype(np.uint32) << 1) | (len(offsets) > 1))
        doc_indices.append(ngram_doc_indices)
    return np.concatenate(coordinates), np.concatenate(doc_indices)


def _deduplicate_features(
    coordinates: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = distinct((doc_indices << COORDINATE_BITS) | coordinates)
    return packed_keys.astype(np.uint32), packed_keys >> COORDINATE_BITS


def _find_frequent_features(
    features: Sequence[np.ndarray], *min_counts: int
) -> list[np.ndarray]:
    """For each of `min_counts`, return the coordinates that occur in at least that many examples."""
    coordinates = np.concatenate(features)
    coordinates.sort()
    shifted_arrays = (coordinates[min_count - 1 :] for min_count in min_counts)
    return [
        distinct(shifted[shifted == coordinates[: len(shifted)]])
        for shifted in shifted_arrays
    ]


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each query in `sorted_values` and a mask of exact matches."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )
    return indices, found

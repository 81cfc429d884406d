"""Document quality scoring with hierarchical empirical Bayes.

A classifier over word-shape features gives each document a likelihood ratio. The prior is the rate of
good documents under the same path, shrunk towards the host rate, which is in turn shrunk towards the
corpus rate. The shrinkage strength at each level is estimated from the between-group variance.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.llm.batches import Words, distinct, compute_text_metrics
from acequia.llm.corpus import sample_labelled_documents, null_as_empty, select_texts
from acequia.llm.logistic import fit_logistic, sigmoid_column
from acequia.llm.spread import salted_join
from acequia.sources.storage import materialize

# Word shapes whose relative frequencies in a text are used as classifier features.
WORD_SHAPE_PATTERNS = {
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_symbols": r"[#$%&*|<>{}^~\\]|[!?]{2}",
    "with_digits": r"\pN",
    "ending_a_sentence": r"[\pL\pN][.!?]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^\C{30}",
}
FEATURE_COUNT = 2 * (len(WORD_SHAPE_PATTERNS) + 3) + 2
# Bounds on the weight of the parent level's rate, as a pseudo-count of documents.
PRIOR_WEIGHT_RANGE = (1.0, 1e6)


class ShapeClassifier(NamedTuple):
    """A logistic regression on `shape_features`, with the log-odds of a good document in its training set."""

    intercept: float
    weights: np.ndarray
    training_log_odds: float


def shape_features(words: Words) -> np.ndarray:
    """Build one feature row per text: word-shape and repetition ratios, their square roots, and length features."""
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_SHAPE_PATTERNS.values()
    )
    shape_counts = [
        words.totals(mask.to_numpy(zero_copy_only=False)) for mask in shape_masks
    ]
    ratios = np.column_stack([*shape_counts, *_count_repetitions(words)]) / (
        words.counts[:, None] + 1
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(words.counts) / 10,
            (words.counts + 1) ** -0.5,
        ]
    )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, penalty: float = 0.01
) -> ShapeClassifier:
    """Fit a classifier for `labels.quality` on at most `max_rows` labelled documents. With none, it is neutral."""
    sample_df = sample_labelled_documents(docs, labels, "quality", max_rows)
    feature_table = (
        compute_text_metrics(
            sample_df, lambda: _compute_feature_column, "features array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    )
    is_good = feature_table["label"].to_numpy()
    intercept, weights = fit_logistic(features, is_good, np.ones(len(is_good)), penalty)
    return ShapeClassifier(
        intercept,
        weights,
        math.log((is_good.sum() + 1) / (len(is_good) - is_good.sum() + 1)),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host, without a leading www, and the first directory of the path. Both are null for invalid URLs."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    classifier: ShapeClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row, returning `doc_id`, `text_hash`, `text_score`, `site_prior`, `score` and `kept`.

    `text_score` is the classifier's probability, `site_prior` is estimated from the site's other documents,
    and `score` is the posterior that combines them. A row is `kept` if its score is at least `threshold`.

    A text without words (null, empty or blank) scores 0, is not kept and does not affect its site's prior.
    A null host or path is treated as a regular site. IDs are ignored, and duplicate rows each count.
    """

    def classify(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        return [
            classifier.intercept + shape_features(words) @ classifier.weights,
            words.counts > 0,
        ]

    keyed_df = select_texts(
        docs,
        F.xxhash64(null_as_empty(host)).alias("host"),
        F.xxhash64(null_as_empty(path)).alias("path"),
    )
    classified_df = compute_text_metrics(
        keyed_df, lambda: classify, "log_odds double, has_words boolean"
    )
    text_score = F.when(
        F.col("has_words"), sigmoid_column(F.col("log_odds"))
    ).otherwise(0.0)
    scored_df = materialize(
        classified_df.withColumns(
            {"text_score": text_score, "row": F.monotonically_increasing_id()}
        ),
        "quality",
    )

    prior = F.col("site_prior")
    posterior = sigmoid_column(
        F.col("log_odds") - classifier.training_log_odds + F.log(prior / (1 - prior))
    )
    score = F.when(F.col("has_words"), F.round(posterior, 9)).otherwise(0.0)
    is_kept = F.col("has_words") & (score >= threshold)
    return _with_site_prior(scored_df).select(
        "doc_id",
        "text_hash",
        "text_score",
        "site_prior",
        score.alias("score"),
        is_kept.alias("kept"),
    )


def _with_site_prior(df: DataFrame) -> DataFrame:
    """Add `site_prior`, the leave-one-out posterior mean for the row's path, so the row is not counted twice."""
    agg_exprs = F.count_if("has_words").alias("size"), F.sum("text_score").alias("good")
    path_stats = materialize(df.groupBy("host", "path").agg(*agg_exprs), "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("size").alias("size"), F.sum("good").alias("good")
    )
    total_size, total_good = path_stats.agg(F.sum("size"), F.sum("good")).first()
    corpus_rate = F.lit(((total_good or 0) + 1) / ((total_size or 0) + 2))
    corpus_weight = _estimate_prior_weight(host_stats, corpus_rate)

    def host_rate(excluded_good: Column | float, excluded_size: Column | int) -> Column:
        return _smoothed_rate(
            F.col("host_good") - excluded_good,
            F.col("host_size") - excluded_size,
            corpus_rate,
            corpus_weight,
        )

    site_stats = materialize(
        salted_join(
            path_stats,
            host_stats.toDF("host", "host_size", "host_good"),
            ["host"],
            "path",
        ),
        "sites",
    )
    host_weight = _estimate_prior_weight(site_stats, host_rate(0.0, 0))
    row_good = F.col("text_score")
    row_size = F.col("has_words").cast("int")
    prior = _smoothed_rate(
        F.col("good") - row_good,
        F.col("size") - row_size,
        host_rate(row_good, row_size),
        host_weight,
    )
    clipped_prior = F.least(F.greatest(F.round(prior, 9), F.lit(1e-9)), F.lit(1 - 1e-9))
    return salted_join(df, site_stats, ["host", "path"], "row").withColumn(
        "site_prior", clipped_prior
    )


def _smoothed_rate(
    good_count: Column, total_count: Column, parent_rate: Column, parent_weight: float
) -> Column:
    return (good_count + parent_weight * parent_rate) / (total_count + parent_weight)


def _estimate_prior_weight(group_stats: DataFrame, parent_rate: Column) -> float:
    """Estimate the weight of the parent rate as a pseudo-count, using the beta-binomial method of moments."""
    size = F.col("size")
    variance = parent_rate * (1 - parent_rate)
    overdispersion = size * (F.col("good") / size - parent_rate) ** 2 - variance
    excess, max_excess = (
        group_stats.filter(size > 1)
        .agg(F.sum(overdispersion), F.sum(variance * (size - 1)))
        .first()
    )
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    return (
        min(max(max_excess / excess - 1, min_weight), max_weight)
        if excess and excess > 0
        else max_weight
    )


def _compute_feature_column(texts: pa.Array) -> list[list]:
    return [list(shape_features(Words.of(texts)).astype(np.float32))]


def _count_repetitions(words: Words) -> list[np.ndarray]:
    """Count consecutive duplicate words, repeated unigrams and repeated bigrams in each text."""
    num_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    unigrams = words.owners * vocab_size + words.places
    bigrams = (unigrams[:-1] * vocab_size + words.places[1:])[
        words.owners[:-1] == words.owners[1:]
    ]
    return [
        np.bincount(
            words.owners[1:][unigrams[1:] == unigrams[:-1]], minlength=num_texts
        ),
        words.counts
        - np.bincount(distinct(unigrams) // vocab_size, minlength=num_texts),
        np.maximum(words.counts - 1, 0)
        - np.bincount(distinct(bigrams) // vocab_size**2, minlength=num_texts),
    ]

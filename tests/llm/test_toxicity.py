"""Tests for the toxicity model: FTRL updates, weight sparsity, and predictions on held-out texts."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from acequia.llm import queries
from acequia.llm.corpus import corpus_table
from acequia.llm.toxicity import (
    FtrlConfig,
    fit_toxicity_model,
    fit_ftrl,
    score_toxicity,
)
from acequia.operators.frames import create_literal_df
from acequia.sources.readers import get_table_path
from tests.llm.texts import documents, edge_case_rows, random_prose, random_words


def reference_train(examples, labels, values, config):
    """Train with per-coordinate FTRL updates, as specified in the paper."""
    z, n = [0.0] * len(values), [0.0] * len(values)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for epoch in range(config.epochs):
        for example_index in np.random.default_rng(epoch).permutation(len(examples)):
            weights = {i: compute_weight(i) for i in examples[example_index]}
            error = (
                1 / (1 + math.exp(-sum(w * values[i] for i, w in weights.items())))
                - labels[example_index]
            )
            for i, w in weights.items():
                g = error * values[i]
                z[i] += (
                    g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / config.alpha * w
                )
                n[i] += g * g
    return [compute_weight(i) for i in range(len(values))]


def make_example(doc_id):
    """Build a synthetic text that is toxic if it has a made-up insult, or "go" and "away" with one word between."""
    filler = " ".join(random_words(doc_id, 6))
    phrase = [
        "Grumpkin!",
        f"go {filler.split()[0]} away",
        f"go {filler} away",
        f"away {filler} go",
    ][doc_id % 4]
    return f"{random_prose(doc_id, 20)} {phrase} {random_prose(-doc_id - 1, 20)}"


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(600)]
    docs_df = documents(spark, {doc_id: make_example(doc_id) for doc_id in range(600)})
    return docs_df, create_literal_df(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training, FtrlConfig(shard_bytes=100_000))


def test_ftrl_matches_reference_implementation():
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    labels = np.array([3 in example for example in examples])
    values = rng.choice([0.5, 1.0], 12)
    config = FtrlConfig(l1=1.5, l2=0.3, epochs=2)
    weights = fit_ftrl(examples, labels, values, np.ones(12, bool), config)
    assert list(weights) == pytest.approx(
        reference_train(examples, labels, values, config)
    )
    assert weights.argmax() == 3 and (weights == 0).any()


def test_sparse_model_detects_words_and_skip_grams_in_unseen_texts(spark, model):
    unseen_texts = {doc_id: make_example(doc_id) for doc_id in range(1000, 1100)}
    unseen_texts[2000] = f"{random_prose(2000, 40_000)} grumpkin"
    scored_rows = score_toxicity(documents(spark, unseen_texts), model).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        doc_id for doc_id in unseen_texts if doc_id % 4 < 2
    }
    assert len(model.weights) < 500


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_toxicity_model(
        *(df.repartition(7) for df in training), FtrlConfig(shard_bytes=100_000)
    )
    assert (list(retrained.coordinates), list(retrained.weights)) == (
        list(model.coordinates),
        list(model.weights),
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = corpus_table(spark, sample_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out_scores = scores[scores.held_out].merge(labels_df.toPandas())
    assert (held_out_scores.predicted == held_out_scores.toxic).mean() >= 0.9

    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(
        get_table_path(str(tmp_path), "labels")
    )
    corpus_table(spark, sample_dir, "documents").write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    assert scores.equals(
        queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    blank_scores = [row.score for row in scored_rows if row.doc_id in (900, 901, 902)]
    assert blank_scores == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 3)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_scores_are_one_half_without_labels(spark, training):
    untrained = fit_toxicity_model(training[0], training[1].limit(0))
    assert {
        row.score
        for row in score_toxicity(
            documents(spark, edge_case_rows()), untrained
        ).collect()
    } == {0.5}


def test_scores_are_calibrated_to_label_frequency(spark):
    # Both synthetic phrases use the same words, so only word order separates the 75% toxic one from the 25% one.
    docs_df = documents(
        spark,
        {doc_id: "go away" if doc_id % 2 else "away go" for doc_id in range(2000)},
    )
    labels = [(doc_id, int(doc_id % 8 in (0, 1, 3, 5))) for doc_id in range(2000)]
    model = fit_toxicity_model(
        docs_df, create_literal_df(spark, labels, "doc_id bigint, toxic int")
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs_df, model).collect()}
    assert [scores[0], scores[1]] == pytest.approx([0.25, 0.75], abs=0.08)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(training, label):
    docs_df, labels_df = training
    model = fit_toxicity_model(docs_df, labels_df.withColumn("toxic", F.lit(label)))
    assert {row.predicted for row in score_toxicity(docs_df, model).collect()} == {
        label
    }

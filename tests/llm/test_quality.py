"""Tests that quality scoring separates junk from prose and uses site-level priors for borderline documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from acequia.llm.corpus import corpus_table, sample_labelled_documents
from acequia.llm.quality import (
    FEATURE_COUNT,
    WORD_SHAPE_PATTERNS,
    ShapeClassifier,
    fit_quality_classifier,
    score_quality,
    parse_host_and_path,
)
from acequia.operators.frames import create_literal_df
from tests.llm.texts import documents, sort_rows, edge_case_rows

GOOD = "fine. good. well."
BAD = "BUY NOW CHEAP"
DOUBTFUL = "neither here nor there"


def make_simple_classifier():
    """Build a classifier that rewards sentence endings, penalises all-caps words and ignores all other features."""
    weights = np.zeros(FEATURE_COUNT)
    weights[
        [
            list(WORD_SHAPE_PATTERNS).index(name)
            for name in ("ending_a_sentence", "shouted")
        ]
    ] = (40, -40)
    return ShapeClassifier(0.0, weights, 0.0)


def score_borderline_pages(spark, sites):
    """Return the score of one borderline page per URL prefix, given each prefix's (good, bad) page counts."""
    rows = [
        (site_index if text == DOUBTFUL else -1, text, f"https://{site}/page.html")
        for site_index, (site, (num_good, num_bad)) in enumerate(sites.items())
        for text in [DOUBTFUL, *[GOOD] * num_good, *[BAD] * num_bad]
    ]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, url string")
    scored_rows = score_quality(
        docs_df, make_simple_classifier(), *parse_host_and_path(F.col("url"))
    ).collect()
    assert all(
        row.kept == (row.text_score > 0.5) for row in scored_rows if row.doc_id < 0
    )
    return {
        list(sites)[row.doc_id]: row.score for row in scored_rows if row.doc_id >= 0
    }


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df, labels_df = (
        corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs_df,
        fit_quality_classifier(docs_df, labels_df.where(~is_held_out)),
        F.col("source"),
        F.col("lang"),
    )
    predictions_pdf = scored_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert predictions_pdf.kept[predictions_pdf.quality == 1].mean() >= 0.99
    assert predictions_pdf.kept[predictions_pdf.quality == 0].mean() <= 0.1


def test_host_and_path_priors_shift_borderline_scores_by_evidence_strength(spark):
    sites = {
        "www.good.example/a": (60, 0),
        "good.example/new": (0, 0),
        "spam.example/a": (0, 60),
        "sparse.example/a": (0, 1),
        "unknown.example/a": (0, 0),
        "mixed.example/news": (30, 0),
        "mixed.example/ads": (0, 30),
    }
    good, new_path, spam, sparse, unknown, news, ads = map(
        score_borderline_pages(spark, sites).get, sites
    )
    assert spam < 0.05 < sparse < unknown < new_path <= good
    assert unknown == pytest.approx(0.5, abs=0.01)
    assert ads < 0.1 and news > 0.9 and new_path > 0.9


def test_sites_within_sampling_noise_shrink_to_corpus_mean(spark):
    sites = {
        f"site{index}.example/a": (14 + index % 3, 6 - index % 3) for index in range(6)
    }
    assert np.ptp(list(score_borderline_pages(spark, sites).values())) < 1e-4


def test_scores_all_edge_case_rows_and_rejects_blank_texts(spark):
    docs_df = documents(spark, edge_case_rows())
    neutral_classifier = fit_quality_classifier(
        docs_df,
        create_literal_df(
            spark, [(903, None), (None, 0), (904, 7)], "doc_id bigint, quality int"
        ),
    )
    scored_df = score_quality(docs_df, neutral_classifier, F.lit(None), F.lit(None))
    assert sort_rows(scored_df.select("doc_id", "kept")) == sort_rows(
        (doc_id, bool(text and text.strip())) for doc_id, text in edge_case_rows()
    )
    assert (
        score_quality(
            documents(spark, []), neutral_classifier, F.lit("a"), F.lit("b")
        ).collect()
        == []
    )


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs_df = documents(spark, [(doc_id % 50, "text") for doc_id in range(100)])
    labels_df = docs_df.select("doc_id", F.lit(1).alias("quality"))
    sample = sort_rows(sample_labelled_documents(docs_df, labels_df, "quality", 10))
    assert len(set(sample)) == len(sample) == 10
    assert (
        sort_rows(
            sample_labelled_documents(
                docs_df.repartition(5), labels_df.repartition(3), "quality", 10
            )
        )
        == sample
    )

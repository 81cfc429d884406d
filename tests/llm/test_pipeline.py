"""Tests that each pipeline stage drops exactly the expected rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acequia.llm.corpus import corpus_table
from acequia.llm.spread import salted_join
from acequia.sources.storage import materialize
from tests.llm.texts import LARGE_INPUT_CONF, documents, sort_rows
from tests.tables import settings
from tests.together import run_cases_concurrently

FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])
EXPECTED_DROPPED_IDS = {
    "quality": [20, 21, 22],
    "exact_dedup": [2, 22, 5],
    "near_dedup": [3, 4],
    "decontamination": [6],
}


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return clean corpus documents plus synthetic duplicates, low-quality rows, a benchmark leak and edge cases."""
    docs_df, labels_df, benchmark_df = (
        corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    items = [row.text for row in benchmark_df.collect()]
    high_quality_rows = (
        docs_df.join(labels_df, "doc_id")
        .where("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .collect()
    )
    uncontaminated_texts = (
        row.text
        for row in high_quality_rows
        if not any(item[:40] in row.text for item in items)
    )
    clean_texts = list({text[200:240]: text for text in uncontaminated_texts}.values())
    duplicate_rows = [
        (2, clean_texts[1]),
        (3, f"{clean_texts[1]}\n"),
        (4, f"{clean_texts[1]} And more."),
        (5, clean_texts[2]),
        (5, clean_texts[2]),
    ]
    low_quality_rows = [(20, "BUY!! NOW!! " * 50), (21, None), (22, "")]
    return [
        (1, clean_texts[0]),
        *duplicate_rows,
        (6, f"{clean_texts[3]} {items[0]}"),
        (None, clean_texts[4]),
        (7, "\n".join(clean_texts[5:40])),
        *low_quality_rows,
    ]


def with_null_lang_and_source(docs_df):
    return docs_df.withColumns(
        dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    )


@pytest.fixture(scope="module")
def filtered(request, spark, sample_dir, planted):
    docs_df = with_null_lang_and_source(documents(spark, planted))
    return run_cases_concurrently(
        request,
        "name",
        lambda name: FILTER_STAGES[name](spark, docs_df, sample_dir).collect(),
    )


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_stage_drops_only_expected_rows_and_keeps_all_columns(
    spark, planted, filtered, name
):
    expected = with_null_lang_and_source(documents(spark, planted)).collect()
    for doc_id in EXPECTED_DROPPED_IDS[name]:
        expected.remove(next(row for row in expected if row.doc_id == doc_id))
    assert sort_rows(filtered[name].result()) == sort_rows(expected)


@pytest.mark.parametrize("is_empty", [False, True], ids=["planted", "empty"])
def test_pipeline_packs_documents_that_pass_all_stages(
    spark, sample_dir, planted, monkeypatch, is_empty
):
    docs_df = materialize(
        with_null_lang_and_source(documents(spark, [] if is_empty else planted)),
        "documents",
    )

    def fake_corpus_table(session, data_dir, name):
        return docs_df if name == "documents" else corpus_table(session, data_dir, name)

    monkeypatch.setattr(corpus_pipeline, "corpus_table", fake_corpus_table)
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    assert packed_ids == (set() if is_empty else {1, 3, 5, 7, None})


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2900, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "16"}):
        joined_pdf = (
            salted_join(skewed_df, lookup_df, ["key"], "id")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert len(joined_pdf) == 3000 and (joined_pdf.value == joined_pdf.key + 1).all()
    assert joined_pdf.task.value_counts().max() < 1000

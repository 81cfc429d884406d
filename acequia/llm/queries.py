"""Queries that run each operator on a data directory's full corpus, as `(spark, data_dir) -> DataFrame`.

Where a result can be expressed in plain SQL, a constant holds the DuckDB reference query that tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import corpus_table, null_as_empty
from acequia.llm.decontamination import find_leaks
from acequia.llm.exact_duplicates import CopyLedger
from acequia.llm.labelers import PII_KINDS
from acequia.llm.near_duplicates import group_near_duplicates
from acequia.llm.packing import tokenize_into_pieces, pack_pieces
from acequia.llm.personal_data import find_personal_data
from acequia.llm.quality import fit_quality_classifier, score_quality
from acequia.llm.sharding import assign_shard, write_shards
from acequia.llm.shingles import SimilarityConfig
from acequia.llm.token_counts import count_tokens
from acequia.llm.toxicity import fit_toxicity_model, score_toxicity
from acequia.llm.vocabulary import Vocabulary
from acequia.sources.readers import get_table_path
from acequia.sources.storage import new_temp_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 40
NUM_FOLDS = 5

EXACT_DUPLICATES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER by_preference AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER by_preference = 1 AS kept,
       sha256(body) AS text_sha256
FROM bodies
WINDOW by_preference AS (PARTITION BY body ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose, and whether it is kept."""
    return fit_and_score_quality(
        corpus_table(spark, data_dir, "documents"), data_dir
    ).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are `held_out` from training for evaluation."""
    docs = corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_toxicity_model(
        docs, corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        corpus_table(spark, data_dir, "documents"), Vocabulary.read(COUNTING_VOCABULARY)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles."""
    docs = corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    ledger = CopyLedger(
        spark, get_table_path(data_dir, "documents"), new_temp_path(spark, "copies")
    )
    return (
        ledger.catch_up()
        .verdicts()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a checksum of each document's base PII spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    return find_personal_data(
        corpus_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.base),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return a manifest, including each row's shard if one more were added."""
    sharded_df = write_shards(
        corpus_table(spark, data_dir, "documents"),
        new_temp_path(spark, "shards"),
        NUM_SHARDS,
    )
    text = null_as_empty(F.col("text"))
    row_overhead = 16
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + row_overhead).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(sharded_df, NUM_SHARDS + 1).alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_manifest(corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark passages that each contains."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_hash")


def fit_and_score_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labelled documents in `data_dir` and score `docs`, using `source` as host and `lang` as path."""
    training_docs, labels = (
        corpus_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    return score_quality(
        docs,
        fit_quality_classifier(training_docs, labels),
        host=F.col("source"),
        path=F.col("lang"),
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_into_pieces(
        docs, Vocabulary.read(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )

"""Corpus table schemas and helpers for reading, filtering and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.spread import broadcast_keys_if_small
from acequia.sources.readers import get_table_path, read_parquet_raw
from acequia.sources.storage import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return read_parquet_raw(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def null_as_empty(text: Column) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text_hash`, a non-null `text` and any `extra_cols`.

    `text_hash` lets results be joined back to their source rows even if IDs are null or duplicated.
    """
    text = null_as_empty(F.col("text"))
    return docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def document_join_condition(docs_df: DataFrame, results_df: DataFrame) -> Column:
    """Build the condition for joining documents to staged results on `doc_id` (null-safe) and `text_hash`."""
    same_text = F.xxhash64(null_as_empty(docs_df["text"])) == results_df["text_hash"]
    return docs_df["doc_id"].eqNullSafe(results_df["doc_id"]) & same_text


def drop_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents against `rejected_df` on `doc_id` and `text_hash`, keeping all document columns."""
    rejected_keys_df = broadcast_keys_if_small(
        rejected_df.select("doc_id", "text_hash")
    )
    return docs_df.join(
        rejected_keys_df, document_join_condition(docs_df, rejected_keys_df), "anti"
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by ID hash, returning `doc_id`, `text` and `label`.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by ID, keeping the maximum label and text.
    """
    valid_df = labels_df.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    deduped_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label")),
        "labels",
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    # Pre-filter so that each task does not send its own `max_rows` rows to the global limit.
    candidates_df = deduped_df.filter(
        sample_key < 2 * max_rows / max(deduped_df.count(), 1)
    )
    sampled_df = broadcast_keys_if_small(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    return (
        select_texts(docs_df)
        .join(sampled_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

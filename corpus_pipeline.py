"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage but the last is a filter that returns rows unchanged and with all their columns,
regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import corpus_table, drop_documents
from acequia.llm.decontamination import find_leaks
from acequia.llm.exact_duplicates import CopyLedger
from acequia.llm.near_duplicates import group_near_duplicates
from acequia.llm.queries import fit_and_score_quality, build_packing_manifest
from acequia.sources.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicate rows get the same result."""
    return drop_documents(
        docs, fit_and_score_quality(docs, sf_dir).filter(~F.col("kept"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per whitespace-normalized text, even among identical rows. Null text is treated as empty."""
    return CopyLedger.of(docs).catch_up().survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 80% five-word shingle similarity, plus rows with no id or no words."""
    return drop_documents(docs, group_near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark passage. Null and empty texts are kept."""
    return drop_documents(
        docs,
        find_leaks(docs, corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row a position in a sequence. A null or empty text yields only its end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

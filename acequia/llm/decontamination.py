"""Benchmark contamination detection using approximate passage matching."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.llm.batches import compute_text_metrics, per_worker
from acequia.llm.corpus import null_as_empty, select_texts
from acequia.llm.qgrams import PassageIndex, SearchConfig
from acequia.operators.frames import union_all
from acequia.sources.storage import materialize

LEAKS_FIELD = (
    "leaks array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `contaminated` and `leaks` (sorted by item and start) for each row.

    Each leak has the benchmark `item_id`, `start` and `end` (exclusive) offsets in code points, and `edits`,
    the edit distance of its best-matching window. `SearchConfig` defines the match criteria.

    The benchmark is sent to the workers in blocks of about `block_chars` characters and indexed there.
    Each block requires one full scan of the documents, and document text is never shuffled.

    Null or empty documents and benchmark items never match. Benchmark items are deduplicated. Each row
    is searched independently, including rows with null or duplicate ids.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), null_as_empty(F.col("text")).alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = per_worker(
            docs.sparkSession,
            partial(PassageIndex, search=search),
            list(map(tuple, block.collect())),
        )
        return compute_text_metrics(select_texts(docs), index, LEAKS_FIELD)

    has_leaks = F.size("leaks") > 0
    results = search_block(0)
    if extra_results := [
        materialize(search_block(block_id).filter(has_leaks), "leaks")
        for block_id in range(1, num_blocks)
    ]:
        results = _append_leaks(results, union_all(extra_results))
    sorted_leaks = F.sort_array("leaks").alias("leaks")
    return results.select(
        "doc_id", "text_hash", has_leaks.alias("contaminated"), sorted_leaks
    )


def _append_leaks(results: DataFrame, extra_results: DataFrame) -> DataFrame:
    doc_key = F.struct("doc_id", "text_hash").alias("document")
    leaks_by_doc = (
        extra_results.distinct()
        .groupBy(doc_key)
        .agg(F.flatten(F.collect_list("leaks")).alias("more"))
    )
    joined = results.select("*", doc_key).join(leaks_by_doc, "document", "left")
    return joined.withColumn("leaks", F.coalesce(F.concat("leaks", "more"), "leaks"))

"""Tests for jump consistent hashing, minimal data movement on resharding, and contiguous row numbering."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from acequia.llm import queries
from acequia.llm.corpus import corpus_table
from acequia.llm.sharding import (
    jump_hash,
    find_rows_to_reshard,
    assign_shard,
    write_shards,
)
from acequia.operators.frames import create_literal_df
from tests.llm.texts import LARGE_INPUT_CONF, documents, sort_rows, edge_case_rows
from tests.tables import settings


def reference_shard(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(Random(seed).randrange(-(2**63), 2**63) for seed in range(500)),
    ]
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    result_df = create_literal_df(spark, zip(keys), "key bigint").select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert sort_rows(result_df) == sort_rows(
        (key, *(reference_shard(key, n) for n in shard_counts)) for key in keys
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_resharding_moves_only_a_proportional_share_to_new_shards(spark, kind):
    ids_df = spark.range(20_000).select(F.col("id").cast(kind).alias("doc_id"))
    moved_counts = (
        find_rows_to_reshard(ids_df.withColumn("shard", assign_shard(ids_df, 8)), 10)
        .groupBy("new_shard")
        .count()
        .collect()
    )
    assert dict(moved_counts) == pytest.approx({8: 2000, 9: 2000}, rel=0.1)


def test_manifest_lists_shard_and_slot_for_every_document(spark, sample_dir):
    expected, rows_per_shard = [], Counter()
    for row in corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        text_bytes = row.text.encode()
        shard = reference_shard(row.doc_id, 40)
        new_shard = reference_shard(row.doc_id, 41)
        expected.append(
            (
                row.doc_id,
                len(text_bytes) + 16,
                zlib.crc32(text_bytes),
                "key",
                shard,
                rows_per_shard[shard],
                new_shard,
            )
        )
        rows_per_shard[shard] += 1
    assert sort_rows(queries.shard_manifest(spark, sample_dir)) == sort_rows(expected)


def test_writes_all_edge_case_and_hot_key_rows_using_multiple_tasks(spark, tmp_path):
    docs_df = documents(spark, [*edge_case_rows(), *[(None, "hot")] * 300]).repartition(
        6
    )
    with settings(spark, LARGE_INPUT_CONF):
        written_df = write_shards(docs_df, str(tmp_path / "shards"), 4)
    assert sort_rows(written_df.drop("shard", "slot")) == sort_rows(
        docs_df.drop("shard", "slot")
    )
    for _, slots in written_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) > 1


def test_empty_table_returns_no_rows_and_zero_shards_raises(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 4).collect() == []
    )
    with pytest.raises(ValueError, match="positive"):
        jump_hash(F.lit(1), 0)

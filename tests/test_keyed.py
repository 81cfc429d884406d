"""Tests that keyed tables keep the correct version of each key across commits, compactions and interruptions."""

import shutil
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from acequia.operators.frames import create_literal_df
from acequia.plans.retention import list_superseded
from acequia.sources import keyed
from acequia.sources.keyed import KeyedTable, TableSpec
from tests.tables import collect_sorted_tuples

SCHEMA = "key int, value int"


def by_key():
    return F.date_add(F.lit(date(2025, 1, 1)), F.col("key") % 2)


def rows(spark, data):
    return create_literal_df(
        spark, data.items() if isinstance(data, dict) else data, SCHEMA
    )


def content(df):
    return collect_sorted_tuples(df, "key", "value")


@pytest.mark.parametrize("period", [None, by_key], ids=["plain", "partitioned"])
def test_every_commit_is_readable_after_compaction(
    spark, tmp_path, monkeypatch, period
):
    monkeypatch.setattr(keyed, "FOLD", 3)
    table = KeyedTable(spark, str(tmp_path), TableSpec(SCHEMA, ["key"], period))
    rng, snapshots = Random(1), []
    for commit in range(11):
        snapshots.append(
            {
                key: rng.randrange(2)
                for key in rng.sample(range(6), rng.choice([0, 3, 5]))
            }
        )
        table.replace(commit, table.read(commit - 1), rows(spark, snapshots[-1]))

    for commit, (before, after) in enumerate(zip([{}, *snapshots], snapshots)):
        assert content(table.read(commit)) == sorted(after.items())
        assert content(table.changes(commit)) == sorted(after.items() - before.items())
    versions_read = {
        path.partition("version=")[2].partition("/")[0]
        for path in table.read().inputFiles()
    }
    assert versions_read <= {"8", "9", "10"}


def test_repeated_commit_is_a_noop(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableSpec(SCHEMA, ["key"]))
    table.upsert(0, rows(spark, {1: 1}))
    table.upsert(0, rows(spark, {1: 2, 2: 2}))
    assert content(table.read()) == [(1, 1)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableSpec(SCHEMA, ["key"]))
    table.upsert(0, rows(spark, {1: 1}))
    table.upsert(1, rows(spark, {1: 9, 9: 9}))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert content(table.read()) == [(1, 1)]
    table.upsert(1, rows(spark, {2: 2}))
    assert content(table.read()) == [(1, 1), (2, 2)]


def test_precedence_overrides_commit_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), TableSpec(SCHEMA, ["key"], precedence=["value"])
    )
    table.upsert(0, rows(spark, [(1, 5), (1, 3), (2, 1)]))
    table.upsert(1, rows(spark, {1: 4, 2: 2}))
    assert content(table.read()) == [(1, 5), (2, 2)]


def test_append_skips_duplicates_and_prunes_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), TableSpec(SCHEMA, ["key"], by_key, append_only=True)
    )
    table.append(0, rows(spark, [(1, 1), (1, 1), (2, 2)]))
    (even_keys_file,) = (tmp_path / "version=0" / "period=2025-01-01").glob("*.parquet")
    # Corrupt the file on purpose so that the next commit fails if it reads this partition.
    even_keys_file.write_bytes(b"not parquet")
    table.append(1, rows(spark, [(1, 1), (3, 3)]))
    assert content(table.changes(1)) == [(3, 3)]


def test_compaction_skips_unchanged_partitions_and_superseded_versions_can_be_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD", 2)
    table = KeyedTable(spark, str(tmp_path), TableSpec(SCHEMA, ["key"], by_key))
    table.upsert(0, rows(spark, {1: 0, 2: 0}))
    for commit in range(1, 19):
        table.upsert(commit, rows(spark, {1: commit}))
    assert {path.parent.name for path in tmp_path.glob("*/period=2025-01-01")} == {
        "version=0",
        "version=1",
    }

    for (superseded_dir,) in list_superseded(spark, str(tmp_path)).table.collect():
        shutil.rmtree(superseded_dir)
    assert {path.name for path in tmp_path.glob("version=*")} == {
        f"version={commit}" for commit in (1, 15, 17, 18)
    }
    table.upsert(19, rows(spark, {3: 19}))
    # Make directory listing fail to verify that the read does not need it.
    monkeypatch.delattr(keyed.storage, "matching_names")
    assert content(table.read()) == [(1, 18), (2, 0), (3, 19)]

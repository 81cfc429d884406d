"""Tests that exact deduplication stays correct across restarts, failures and hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from acequia.llm import queries
from acequia.llm.corpus import corpus_table
from acequia.llm.exact_duplicates import CopyLedger
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    LARGE_INPUT_CONF,
    documents,
    sort_rows,
    edge_case_rows,
    run_duckdb,
)
from tests.tables import settings, collect_sorted_tuples


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def deliver(input_dir, texts):
    table = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def collect_duplicate_groups(ledger):
    return collect_sorted_tuples(
        ledger.catch_up().verdicts(), "doc_id", "keep_id", "group_size"
    )


def test_corpus_deduplication_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(
        queries.EXACT_DUPLICATES_SQL,
        documents=corpus_table(spark, sample_dir, "documents"),
    )
    assert_same_rows(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


def test_checkpointed_state_persists_across_runs_and_failures(
    spark, inbox, tmp_path, monkeypatch
):
    ledger = CopyLedger(spark, str(inbox), str(tmp_path / "ledger"))
    deliver(inbox, {5: "a b", 6: "other"})
    deliver(inbox, {7: "never copied"})
    assert collect_duplicate_groups(ledger) == [(5, 5, 1), (6, 6, 1), (7, 7, 1)]
    assert list(tmp_path.glob("ledger/checkpoints/state/state/0/*/*.zip"))

    def simulate_outage(*_):
        raise OSError("an outage made up for the test")

    deliver(inbox, {1: "ab", 9: "a \n b"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CopyLedger, "_collisions", simulate_outage)
        ledger.catch_up()
    # Deliberately corrupt a file that no hash match refers to: it must not be read again.
    (inbox / "1.parquet").write_bytes(b"not parquet")
    assert collect_duplicate_groups(ledger) == [
        (1, 9, 3),
        (5, 9, 3),
        (6, 6, 1),
        (7, 7, 1),
        (9, 9, 3),
    ]


def test_hash_collisions_do_not_merge_different_texts(spark, inbox, tmp_path):
    deliver(
        inbox,
        {
            1: "ab",
            2: "cd",
            3: "c d",
            4: "a b",
            5: "ef",
            6: "",
            **dict.fromkeys(range(10, 110), "cd"),
        },
    )
    ledger = CopyLedger(
        spark,
        str(inbox),
        str(tmp_path / "ledger"),
        lambda text: F.unhex(F.hex(F.length(text) % 2)),
    )
    with settings(spark, LARGE_INPUT_CONF):
        groups = collect_duplicate_groups(ledger)
    assert groups[:7] == [
        (1, 4, 2),
        (2, 3, 102),
        (3, 3, 102),
        (4, 4, 2),
        (5, 5, 1),
        (6, 6, 1),
        (10, 3, 102),
    ]


def test_keeps_one_row_per_text_with_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (2, "tie"),
        (1, "tie"),
        (None, "tie"),
        (3, "Tie"),
        (4, "t\xa0ie"),
    ]
    docs_df = documents(spark, rows)
    ledger = CopyLedger.of(docs_df).catch_up()
    deduplicated_df = ledger.survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 3, 4, 902, 903, 904, 906, 906)
    ]
    results = collect_sorted_tuples(
        ledger.verdicts(), "doc_id", "keep_id", "group_size", "kept"
    )
    assert len(results) == len(rows)
    assert {
        (900, 902, 4, False),
        (904, 904, 2, False),
        (904, 904, 2, True),
        (None, 1, 3, False),
    } <= set(results)


def test_empty_table_or_directory_returns_no_rows(spark, inbox, tmp_path):
    assert CopyLedger.of(documents(spark, [])).catch_up().survivors().collect() == []
    assert (
        collect_duplicate_groups(
            CopyLedger(spark, str(inbox), str(tmp_path / "ledger"))
        )
        == []
    )


def test_only_full_parquet_directory_is_streamed_in_place(spark, inbox):
    deliver(inbox, {1: "a", 2: "b"})
    deliver(inbox, {3: "c"})
    full_df = spark.read.parquet(str(inbox))
    assert CopyLedger.of(full_df).source.endswith(str(inbox))
    for subset_df in (
        full_df.filter("doc_id > 1"),
        spark.read.parquet(str(inbox / "0.parquet")),
    ):
        assert sort_rows(
            spark.read.parquet(CopyLedger.of(subset_df).source)
        ) == sort_rows(subset_df)

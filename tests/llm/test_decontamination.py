"""Tests that the q-gram filter matches brute-force alignment, with no false negatives or false positives."""

import re
from random import Random

import pyarrow as pa
import pytest

from acequia.llm import qgrams, queries
from acequia.llm.corpus import TABLE_SCHEMAS, corpus_table
from acequia.llm.decontamination import find_leaks
from acequia.llm.qgrams import PassageIndex, SearchConfig
from acequia.operators.frames import create_literal_df
from tests.llm.texts import documents, sort_rows, edge_case_rows, random_prose


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def brute_force_alignment(passages, text, search):
    min_edits_by_item = {}
    for item_id, passage in passages:
        starts = (
            range(max(len(passage) - search.window, 0) + 1)
            if len(passage) >= search.min_chars
            else []
        )
        windows = [passage[start : start + search.window] for start in starts]
        edits = min(
            (min_substring_edit_distance(window, text) for window in windows),
            default=None,
        )
        if windows and edits <= search.budget(len(windows[0])):
            min_edits_by_item[item_id] = edits
    return min_edits_by_item


def add_typos(text, num_edits, rng):
    """Return the text with random synthetic insertions, deletions and substitutions."""
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choices(
            "abcd", k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [qgrams.HITS_AT_ONCE, 200])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    search = SearchConfig(window=30, edit_rate=0.15, gram=4, min_chars=12)

    def random_text(length):
        return "".join(rng.choices("abcd", k=length))

    passages = list(enumerate(map(random_text, (11, 12, 21, 30, 50))))
    leaked_passages = (
        add_typos(rng.choice(passages)[1], rng.randint(0, 9), rng) for _ in range(200)
    )
    texts = [
        random_text(rng.randint(0, 20)) + passage + random_text(rng.randint(0, 5))
        for passage in leaked_passages
    ]
    (leaks_per_text,) = PassageIndex(passages, search)(pa.array(texts))
    min_edits = [
        {
            leak.item_id: leak.edits
            for leak in sorted(leaks, key=lambda leak: -leak.edits)
        }
        for leaks in leaks_per_text
    ]
    assert min_edits == [
        brute_force_alignment(passages, text, search) for text in texts
    ]
    assert 50 < sum(map(bool, min_edits)) < 150


@pytest.mark.parametrize(
    "length, edits", [(71, None), (72, 8), (79, 1), (80, 0), (95, 0), (102, 0)]
)
def test_excerpt_detection_is_independent_of_offset_in_item(length, edits):
    item = "".join(Random(length).choices("abcdefghijklmnop", k=250))
    texts = [
        f"{'x' * 20}{item[start : start + length]}{'y' * 21}"
        for start in range(len(item) - length + 1)
    ]
    (leaks_per_text,) = PassageIndex([(1, item)], SearchConfig())(pa.array(texts))
    assert [[leak.edits for leak in leaks] for leaks in leaks_per_text] == [
        [] if edits is None else [edits]
    ] * len(texts)
    assert all(
        leak.start <= 20 and leak.end >= 20 + length
        for leaks in leaks_per_text
        for leak in leaks
    )


@pytest.mark.parametrize(
    "error", ["z", "", "{}z"], ids=["replaced", "deleted", "inserted"]
)
def test_window_at_max_edit_distance_is_found_at_every_offset(error):
    item = "".join(Random(1).choices("abcdefghijklmnop", k=250))
    windows = [item[start : start + 80] for start in range(len(item) - 79)]
    # Inject a synthetic error at every ninth character.
    texts = [
        "".join(
            char if position % 9 else error.format(char)
            for position, char in enumerate(window, 1)
        )
        for window in windows
    ]
    (leaks_per_text,) = PassageIndex([(1, item)], SearchConfig())(pa.array(texts))
    assert [[leak.edits for leak in leaks] for leaks in leaks_per_text] == [[8]] * len(
        texts
    )


def test_flags_documents_containing_benchmark_items_but_not_unrelated_ones(
    spark, sample_dir
):
    items = [
        normalise_text(row.text)
        for row in corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    substrings = {
        item[start : start + 30] for item in items for start in range(len(item) - 30)
    }
    flags = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert any(flags.values())
    for row in corpus_table(spark, sample_dir, "documents").collect():
        text = normalise_text(row.text)
        assert (
            any(
                candidate in text
                for candidate in (substrings if flags[row.doc_id] else items)
            )
            == flags[row.doc_id]
        )


@pytest.mark.parametrize(
    "block_chars", [10_000, 150], ids=["one block", "several blocks"]
)
def test_leak_offsets_refer_to_original_text_with_edge_case_rows(spark, block_chars):
    first = random_prose(1, 30).rstrip(".")
    second = random_prose(2, 30).rstrip(".")
    long_text = random_prose(3, 40_000)
    uppercased = first.upper().replace(" ", " -- ")
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    expected_leaks = {
        (1, f"😀 {uppercased}!"): [(1, 2, 2 + len(uppercased), 0)],
        (2, f"{long_text} {second}"): [
            (None, len(long_text) + 1, len(long_text) + 1 + len(second), 0)
        ],
        (None, f"{second}\n{first}"): [
            (None, 0, len(second), 0),
            (1, len(second) + 1, len(second + first) + 1, 0),
        ],
        (3, f"too short {first[:50]}"): [],
        (4, first[50:100]): [],
    }
    rows = [*expected_leaks, *expected_leaks, *edge_case_rows()]
    benchmark_df = create_literal_df(spark, items, TABLE_SCHEMAS["benchmark"])
    result_df = find_leaks(
        documents(spark, rows), benchmark_df, block_chars=block_chars
    )
    expected = ((row, expected_leaks.get(row, [])) for row in rows)
    actual = (
        (row.doc_id, row.contaminated, list(map(tuple, row.leaks)))
        for row in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], bool(leaks), leaks) for row, leaks in expected
    )


def test_empty_tables_have_no_leaks(spark):
    empty_df, single_item_df = (
        create_literal_df(spark, items, TABLE_SCHEMAS["benchmark"])
        for items in ([], [(1, random_prose(1))])
    )
    assert [
        row.contaminated
        for row in find_leaks(
            documents(spark, {1: random_prose(1)}), empty_df
        ).collect()
    ] == [False]
    assert find_leaks(documents(spark, []), single_item_df).collect() == []

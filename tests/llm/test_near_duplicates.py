"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import re
import string
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from acequia.llm import near_duplicates, queries
from acequia.llm.components import connected_components
from acequia.llm.corpus import corpus_table
from acequia.llm.near_duplicates import group_near_duplicates
from acequia.llm.shingles import SimilarityConfig
from acequia.operators.frames import create_literal_df
from tests.llm.texts import (
    LARGE_INPUT_CONF,
    documents,
    sort_rows,
    edge_case_rows,
    random_words,
)
from tests.tables import settings

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}

    def is_similar(a, b):
        return (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 5 * len(a & b) >= 4 * len(a | b)
        )

    roots = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sort_rows(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(base_words, seed, num_edits):
    edited_words = list(base_words)
    for position in Random(seed).sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{seed}at{position}"
    return " ".join(edited_words)


def test_corpus_groups_match_brute_force(spark, sample_dir):
    texts = {
        row.doc_id: row.text
        for row in corpus_table(spark, sample_dir, "documents").collect()
    }
    assert sort_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 2)


def test_skewed_group_with_outliers_keeps_all_edges(spark, monkeypatch):
    base_words = random_words(1, 200)
    # The smallest IDs represent the buckets but match no other document, so tiled comparison must also find edges.
    texts = {
        doc_id: apply_random_edits(
            base_words, doc_id, 5 if doc_id < 60 else 2 + doc_id % 3
        )
        for doc_id in range(120)
    }
    texts |= {200 + copy_index: texts[117] for copy_index in range(100)}
    confirmed_dfs = []
    original_confirmed = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: confirmed_dfs.append(original_confirmed(*args))
        or confirmed_dfs[-1],
    )
    with settings(spark, LARGE_INPUT_CONF):
        grouped = sort_rows(
            group_near_duplicates(documents(spark, texts), tile_rows=16).drop(
                "text_hash"
            )
        )
    assert grouped == brute_force_near_duplicates(texts, 5)
    assert confirmed_dfs[1].count() > 0


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    texts = {
        1: "a b c d e",
        2: "A  b\nc d e f",
        3: "p q r s",
        4: "p q r s t",
        5: "One",
        6: " oNE ",
        7: "É",
        8: "é",
    }
    rows = [*texts.items(), *edge_case_rows(), (None, texts[1])]
    grouped = (
        group_near_duplicates(documents(spark, rows), SimilarityConfig(shingle_words=2))
        .drop("text_hash")
        .collect()
    )
    assert sort_rows(
        row for row in grouped if row.doc_id in texts
    ) == brute_force_near_duplicates(texts, 2)
    assert sorted(row.doc_id for row in grouped if not row.kept) == [2, 6]
    expected_edge_cases = [
        (doc_id, len(shingle_set(text, 2)), doc_id, True)
        for doc_id, text in rows
        if doc_id not in texts
    ]
    assert sort_rows(row for row in grouped if row.doc_id not in texts) == sort_rows(
        expected_edge_cases
    )


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_half_key_match_rate_follows_theoretical_distribution():
    config = SimilarityConfig(shingle_words=1)
    paired_texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    half_keys = np.array(config.signatures(pa.array(paired_texts))[1])
    match_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.04)
    assert match_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.2)
    assert match_counts.min() >= 2 and config.miss_chance(0.8) < 1e-5


def test_connected_components_of_chains_hubs_and_random_edges(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((999, leaf) for leaf in range(100, 300)),
    ]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(70)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert sort_rows(components_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "links",
    [[], [(4, 4)], [(1, 2), (3, 1), (7, 8)], [(1, 2), (2, 1)], [(3, 1), (3, 2)]],
    ids=["none", "loop", "stars", "repeated", "two_roots"],
)
def test_connected_components_of_star_and_near_star_graphs(spark, links):
    expected = reference_connected_components(
        {node for edge in links for node in edge}, links
    )
    components_df = connected_components(
        create_literal_df(spark, links, "a bigint, b bigint")
    )
    assert sort_rows(components_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )

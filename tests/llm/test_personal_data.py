"""Tests that base PII spans match reference regexes and that weak supervision adds labeler-supported spans.

All names, addresses, numbers and keys in this file are synthetic.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from acequia.llm import queries
from acequia.llm.corpus import corpus_table
from acequia.llm.personal_data import estimate_reliabilities, find_personal_data, redact
from tests.llm.texts import documents, sort_rows, edge_case_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def spans_by_id(spark, texts):
    return {
        row.doc_id: row.spans
        for row in find_personal_data(documents(spark, texts)).documents.collect()
    }


def test_corpus_base_spans_match_reference_and_clean_texts_have_no_spans(
    spark, sample_dir
):
    texts = {
        row.doc_id: row.text
        for row in corpus_table(spark, sample_dir, "documents").collect()
    }
    results = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        expected = reference_spans(texts[row.doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in expected)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert row.spans.count("secret") >= len(
            re.findall('password=|token = "|AKIA', texts[row.doc_id])
        )
        assert not row.spans or re.search("[0-9]{2}|@|AKIA", texts[row.doc_id])


def test_base_spans_match_reference_regexes_on_fuzzed_texts(spark):
    fragments = [*"0012..- +@a😀\n(", "255", "256", "x@y.z", "1.2.3", "+1 555"]
    fragments += ["4111 1111 1111 1111", "4111111111111112"]
    texts = {
        seed: "".join(Random(seed).choices(fragments, k=40)) for seed in range(1500)
    }
    actual = spans_by_id(spark, texts)
    assert {span.kind for spans in actual.values() for span in spans} >= set(
        REFERENCE_DETECTORS
    )
    for doc_id, text in texts.items():
        assert [span[:3] for span in actual[doc_id] if span.base] == reference_spans(
            text
        )


def test_labelers_add_spans_without_false_positives(spark):
    cases = {
        "Please call me at (212) 555-0187 today": [("local_phone", "(212) 555-0187")],
        "Or +1 (212) 555-0187.": [("phone", "+1 (212) 555-0187")],
        "SSN: 123-45-6789": [("social_security", "123-45-6789")],
        "pay DE89 3704 0044 0532 0130 00 now": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "password=made4thetest99": [("secret", "made4thetest99")],
        "Dear Mr. Quorn Vexley, we met Maria Blenk.": [
            ("name", "Quorn Vexley"),
            ("name", "Maria Blenk"),
        ],
        "She lives at 12 Nowhere Street": [("street", "12 Nowhere Street")],
        "commit 3adc290f8f2f06a42b99 of the General Public License": [],
        "password=xxxxxxxx1 in Old Town, part 000-12-3456": [],
    }
    actual = spans_by_id(spark, dict(enumerate(cases)))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in actual[doc_id]
        ] == expected


def test_expectation_maximisation_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (200_000, 1))
    votes = np.where(
        rng.random((200_000, 5)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((200_000, 5)) < 0.8)
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, posteriors = estimate_reliabilities(patterns, counts)
    assert list(reliabilities) == pytest.approx(true_reliabilities, abs=0.02)
    is_personal = true_labels[:, 0] > 0
    assert ((posteriors[pattern_indices] > 0.5) == is_personal).mean() > (
        (votes.sum(axis=1) > 0) == is_personal
    ).mean() + 0.05


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark):
    pathological_texts = {
        1: "a" * 300_000 + " b@c.de",
        2: "1" * 300_000,
        3: "1 " * 100_000,
        4: "a@b.cd " * 20_000,
    }
    rows = [*edge_case_rows(), *pathological_texts.items()]
    span_counts_df = find_personal_data(documents(spark, rows)).documents.selectExpr(
        "doc_id", "size(spans)"
    )
    assert sort_rows(span_counts_df) == sort_rows(
        (doc_id, {1: 1, 4: 20_000}.get(doc_id, 0)) for doc_id, _ in rows
    )
    assert find_personal_data(documents(spark, [])).documents.collect() == []


def test_redaction_replaces_spans_and_keeps_all_rows_and_columns(spark):
    rows = [
        (1, "😀 a@b.org or 10.0.0.1!"),
        (None, "x 10.0.0.1@b.org y"),
        (2, None),
        (3, "clean"),
        (3, "clean"),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, find_personal_data(docs_df))
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "😀 [EMAIL] or [IP]!"), (None, "x [IP] y"), *rows[2:]]
    assert sort_rows(redacted_df.select("doc_id", "text")) == sort_rows(expected)

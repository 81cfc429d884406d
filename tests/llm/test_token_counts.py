"""Tests that token counts match the reference tokenizer libraries regardless of splitting and batching."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from acequia.llm import queries
from acequia.llm.batches import slice_by_size
from acequia.llm.corpus import corpus_table
from acequia.llm.token_counts import count_tokens, split_into_signed_parts
from acequia.llm.vocabulary import Vocabulary
from tests.llm.texts import documents, sort_rows, edge_case_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\r\t\v\x1f\xa0▁.'sΣİ漢字😀7",
    "  ",
    "the",
    "Ing",
    "é",
    "́",
    "</s>",
    "<|endoftext|>",
]
FRAGMENTS += ["<|ENDOFTEXT|>", "Éß", "ǅ", ",", "!!", "$"]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def library(name):
    content = Vocabulary.read(name).content
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Vocabulary.read(name).encoder()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(text=text_strategy, part_chars=st.integers(1, 5))
def test_splitting_preserves_token_count(name, text, part_chars):
    parts, signs = zip(
        *split_into_signed_parts(text, encoder(name).always_parts, part_chars)
    )
    assert np.dot(encoder(name).lengths(list(parts)), signs) == len(library(name)(text))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None)
@given(batch=st.lists(text_strategy, min_size=1, max_size=3))
@example(batch=["İ."])
def test_token_ids_match_library_including_cached_words(name, batch):
    assert encoder(name).ids(pa.array(batch)).to_pylist() == [
        library(name)(text) for text in batch
    ]


@pytest.mark.parametrize(
    "text", ["some words " * 5000, "中文字" * 5000], ids=["with spaces", "without"]
)
def test_long_texts_are_split_into_bounded_parts(text):
    assert (
        max(
            len(part)
            for part, _ in split_into_signed_parts(
                text, encoder(TOKENIZER_FILES[0]).always_parts, 100
            )
        )
        < 120
    )


def test_batches_are_balanced_by_bytes():
    sizes = [4, 4, 3, 50, 0, 1, 9, 1]
    assert [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes), 10)
    ] == [[4, 4], [3], [50], [0, 1, 9], [1]]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_for_all_edge_case_rows(spark, name):
    counts_df = count_tokens(
        documents(spark, edge_case_rows()),
        Vocabulary.read(name),
        part_chars=50,
        batch_bytes=500,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(counts_df) == sort_rows(expected)
    assert count_tokens(documents(spark, []), Vocabulary.read(name)).collect() == []


def test_corpus_token_counts_match_unsplit_tokenization(spark, sample_dir):
    docs = corpus_table(spark, sample_dir, "documents").collect()
    expected_counts = {
        row.doc_id: len(library(TOKENIZER_FILES[0])(row.text)) for row in docs
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (count, count > 4096) for doc_id, count in expected_counts.items()
    }

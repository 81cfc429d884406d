"""A common interface for pretrained tokenizers. Tokenizer files are read once and distributed with the job."""

import os
import re
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from acequia.llm.batches import Words, sizes_to_offsets, per_worker

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
WORDS_PER_CALL = 256
MAX_CACHE_BYTES = 32 * 2**20
# A plain word is Latin letters with optional trailing punctuation. İ is excluded: its lowercase form ends in
# a combining dot, which attaches to the punctuation after it.
LETTERS, PUNCTUATION = "A-Za-zÀ-ÖØ-öø-įı-ɏ", "!#$%&*,.:;?"


class Vocabulary(NamedTuple):
    """The contents of a SentencePiece `.model` file or a Hugging Face tokenizers `.json` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json file")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> "PieceEncoder | JsonEncoder":
        """Create an encoder with special tokens, truncation and padding disabled."""
        return (
            PieceEncoder(self.content)
            if self.suffix == ".model"
            else JsonEncoder(self.content)
        )

    def per_worker(
        self, spark: SparkSession
    ) -> Callable[[], "PieceEncoder | JsonEncoder"]:
        """Return a function that tasks call to get an encoder, which is built once per worker."""
        return per_worker(spark, lambda *fields: Vocabulary(*fields).encoder(), *self)


class PieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = set(
            self.model.id_to_piece(list(range(self.model.get_piece_size())))
        )
        self.joined = {pair for piece in self.pieces for pair in pairwise(piece)}

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(
            self.model.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.uint32())
        )

    def always_parts(self, left: str, right: str) -> bool:
        """Return whether two adjacent characters always form a token boundary because no piece contains the pair."""
        escaped_right = right.replace(" ", SPACE_MARKER)
        if (
            not left.isalnum()
            or left not in self.pieces
            or (left, escaped_right) in self.joined
        ):
            return False
        return self.model.normalize(left + right + left).endswith(
            left + escaped_right + left
        )


class JsonEncoder:
    """An encoder backed by the Hugging Face tokenizers library.

    If the tokenizer discards whitespace, each distinct word is encoded once. If it is also case-insensitive
    and splits off punctuation, "Word," and "word" share a cache entry.
    """

    def __init__(self, content: bytes):
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.splits_at_spaces = (
            bool(pre_tokenizer) and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
        )
        self.splits_at_spaces &= all(token.split() == [token] for token in added_tokens)
        spaced_ids, a_ids, b_ids = self._whole([" a\t\n\v\f\r b ", "a", "b"])
        self.drops_spaces = self.splits_at_spaces and spaced_ids == a_ids + b_ids
        sample_words = pa.array(
            [
                f"a{letter}{mark}{mark}"
                for letter in string.ascii_uppercase
                for mark in PUNCTUATION
            ]
        )
        self.may_simplify = self._whole(sample_words.to_pylist()) == self._whole(
            _normalise_words(sample_words).to_pylist()
        )
        self.may_simplify &= not any(
            re.fullmatch(f"[{LETTERS}{PUNCTUATION}]+", token) for token in added_tokens
        )
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [
            len(encoded)
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.drops_spaces:
            return pa.array(self._whole(texts.to_pylist()), pa.list_(pa.uint32()))
        words = Words.of(texts)
        distinct_words = words.vocabulary.cast(pa.string())
        word_parts = Words.of(
            _normalise_words(distinct_words) if self.may_simplify else distinct_words
        )
        return _concat_token_ids(
            words, _concat_token_ids(word_parts, self._recall(word_parts.vocabulary))
        )

    def always_parts(self, left: str, right: str) -> bool:
        """Return whether two adjacent characters always form a token boundary because a word ends between them."""
        return self.splits_at_spaces and right == " " and left.isalpha()

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching new ones until the cache is full; frequent words appear early."""
        indices = pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        is_new = indices < 0
        new_words = words.filter(is_new)
        indices[is_new] = len(self.known_words) + np.arange(len(new_words))
        encoded = [
            self._encode(new_words[start : start + WORDS_PER_CALL])
            for start in range(0, len(new_words), WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self.known_ids, *encoded])
        if self.known_words.nbytes + self.known_ids.nbytes < MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(encoded.ids, pa.uint32())
        )


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in plain words and insert a space before their punctuation. Other words are unchanged."""
    parts = pc.extract_regex(
        words, f"^(?P<letters>[{LETTERS}]+)(?P<marks>[{PUNCTUATION}]*)$"
    ).flatten()
    return pc.coalesce(pc.ascii_lower(pc.binary_join_element_wise(*parts, " ")), words)


def _concat_token_ids(words: Words, vocab_token_ids: pa.ListArray) -> pa.ListArray:
    """Build the token ids of each text by concatenating the ids of its words' vocabulary entries."""
    word_token_ids = vocab_token_ids.take(words.places)
    return pa.ListArray.from_arrays(
        word_token_ids.offsets.take(sizes_to_offsets(words.counts)),
        word_token_ids.values,
    )

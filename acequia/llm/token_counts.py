"""Single-pass token counting without a shuffle. Python workers return only the counts, not the tokens."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.llm.batches import (
    BATCH_BYTES,
    TextMetricsFn,
    slice_by_size,
    compute_text_metrics,
)
from acequia.llm.corpus import select_texts
from acequia.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    part_chars: int = 4096,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` for each row, as if its whole text were encoded at once.

    Long texts are split into parts of about `part_chars` characters, at boundaries that cannot change the count,
    and encoded in batches of `batch_bytes`. A span with no safe boundary is not split.

    Null text is treated as empty. Each row is counted separately, including rows with null or duplicate IDs.
    """
    get_encoder = vocabulary.per_worker(docs.sparkSession)

    def make_token_counter() -> TextMetricsFn:
        encoder = get_encoder()

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            parts_by_text = (
                split_into_signed_parts(text, encoder.always_parts, part_chars)
                for text in texts.to_pylist()
            )
            text_idx, parts, signs = zip(
                *(
                    (i, *signed_part)
                    for i, text_parts in enumerate(parts_by_text)
                    for signed_part in text_parts
                )
            )
            batches = slice_by_size(
                np.array([len(part.encode()) for part in parts]), batch_bytes
            )
            lengths = np.concatenate(
                [encoder.lengths(list(parts[batch])) for batch in batches]
            )
            return [np.bincount(text_idx, lengths * signs).astype(np.int64)]

        return count_batch

    texts_df = select_texts(docs).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text"
    )
    return compute_text_metrics(
        texts_df, make_token_counter, "n_tokens bigint", batch_bytes
    )


def split_into_signed_parts(
    text: str, is_token_boundary: Callable[[str, str], bool], part_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield (part, sign) pairs whose signed token counts sum to the token count of the whole text.

    Tokenizers treat the start of a text specially, so each part after the first also includes the character
    before its split point. That character is yielded separately with sign -1 to subtract its tokens.
    """
    start, split_at = 0, part_chars
    while split_at < len(text):
        if is_token_boundary(text[split_at - 1], text[split_at]):
            yield text[start:split_at], 1
            yield text[split_at - 1], -1
            start = split_at - 1
            split_at = split_at + part_chars
        else:
            split_at += 1
    yield text[start:], 1

"""Utilities for processing text on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

TextMetricsFn = Callable[[pa.Array], Sequence]
BatchIterator = Iterator[pa.RecordBatch]
Built = TypeVar("Built")


def per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily evaluates `factory(*args)` once per Python worker.

    Only `args` is broadcast; each worker caches the result in its copy of the broadcast. The caller must bound its size.
    """
    broadcast_var = spark.sparkContext.broadcast({"values": args})

    def get_or_create() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = factory(*broadcast_var.value["values"])
        return broadcast_var.value["built"]

    return get_or_create


def map_text_batches(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to text rows while limiting off-heap memory usage.

    Each batch is buffered several times in transit to a worker, so the session's Arrow batch size limit is set to
    `ARROW_BATCH_BYTES` unless already configured. Workers are reused, so unused memory is released after each task.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def compute_text_metrics(
    df: DataFrame,
    metrics_fn_factory: Callable[[], TextMetricsFn],
    metrics_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the metric columns declared in `metrics_ddl`.

    `metrics_fn_factory` is called once per non-empty partition. The function it returns receives
    about `batch_bytes` of text per call and returns one sequence of values per metric column.
    """
    passthrough_schema = df.drop("text").schema
    metrics_schema = StructType.fromDDL(metrics_ddl)
    passthrough_cols = passthrough_schema.names
    metric_types = to_arrow_schema(metrics_schema).types
    schema = StructType(passthrough_schema.fields + metrics_schema.fields)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        metrics_fn = None
        for batch in batches:
            metrics_fn = metrics_fn or metrics_fn_factory()
            for chunk in split_batch_by_bytes(batch, batch_bytes):
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        metrics_fn(chunk["text"]), metric_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*(chunk[name] for name in passthrough_cols), *columns],
                    names=schema.names,
                )

    return map_text_batches(df, process_partition, schema)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most `max_bytes` of `text`. An oversized row gets its own chunk."""
    return (
        batch[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as indices (`places`) into `vocabulary`."""

    vocabulary: pa.Array
    places: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. `owners` holds each word's text index, `counts` each text's word count."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.places]

    def totals(self, vocab_weights: np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.owners, vocab_weights[self.places], len(self.counts))


def ngram_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram within a text. `offsets` (0, 1) gives bigrams, (0, 2) skip-grams."""
    count = max(len(hashes) - offsets[-1], 0)
    ngrams = np.full(count, sum(1 << offset for offset in offsets) % 2**64, np.uint64)
    for offset in offsets:
        ngrams = mix_hashes(ngrams + hashes[offset : offset + count])
    within_text = text_indices[:count] == text_indices[offsets[-1] :]
    return ngrams[within_text], text_indices[:count][within_text]

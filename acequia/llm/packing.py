"""Split tokenized documents into pieces and pack them into sequences using bulk-synchronous best fit.

Each step range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest
first. In that order, each piece takes its successor: the smallest preceding gap that is still free. This is
equivalent to bracket matching, so a piece and its gap have the same nesting depth and each depth can be
processed independently. Equal-sized pieces competing for a gap get consecutive depths by rank. Gaps shrink
by the tokens placed in them, and steps repeat until no pieces are pending. Only counts per size are
collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES,
    split_batch_by_bytes,
    map_text_batches,
    sizes_to_offsets,
)
from acequia.llm.corpus import select_texts
from acequia.llm.spread import range_sort, rank_in_groups, unique_column_name
from acequia.llm.vocabulary import Vocabulary
from acequia.operators.frames import union_all
from acequia.sources.storage import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Large enough for an Arrow batch plus the row that pushed it over its size limit.
ENCODE_BATCH_BYTES = ARROW_BATCH_BYTES + BATCH_BYTES
MIN_BUNDLE_PIECES = 4
PLACED_RUN = 0


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into pieces of `capacity` tokens (the last may be shorter).

    Output rows have `doc_id`, a zero-based `piece` index, `start` (token offset), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `eos_id`.
    Each row is processed independently, including rows with null or duplicate ids.
    """
    get_encoder = vocabulary.per_worker(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch, ENCODE_BATCH_BYTES):
                yield _build_piece_batch(
                    sub_batch["doc_id"],
                    get_encoder().ids(sub_batch["text"]),
                    capacity,
                    eos_id,
                )

    return map_text_batches(
        select_texts(docs).select("doc_id", "text"), tokenize_batches, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, laying out each sequence contiguously from 0.

    Pieces need a `doc_id` and a `length` from 1 to `capacity`; any other length fails the job. Among pieces
    of equal length, the smaller id (nulls first) gets the smaller gap. Duplicate rows are placed separately.
    All input columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    """
    key_col = unique_column_name(pieces, "key")
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    length = F.col("length")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    items = keyed.select(
        *_item_columns(_piece_run_id(size), F.col("doc_id"), F.col(key_col))
    )
    placements, num_sequences = [], 0
    while True:
        sorted_items = materialize(
            range_sort(items, [F.desc("run"), "tie", "key"], "rank"), "packing"
        )
        ranked, run_counts = rank_in_groups(
            sorted_items.filter(F.col("run") != PLACED_RUN), "run", "rank"
        )
        placements.append(
            sorted_items.filter(F.col("run") == PLACED_RUN).select(
                F.col("key").alias(key_col), "sequence_id", "offset"
            )
        )
        piece_counts, gap_counts = (
            np.array([run_counts[run_id(size)] for size in range(capacity + 1)])
            for run_id in (_piece_run_id, _gap_run_id)
        )
        if not piece_counts.any():
            return keyed.join(union_all(placements), key_col).drop(key_col)
        step = plan_step(piece_counts, gap_counts)
        sequence_id = F.col("id") + num_sequences
        new_gaps = pieces.sparkSession.range(step.fresh).select(
            *_item_columns(F.lit(_gap_run_id(capacity)), sequence_id, sequence_id),
            (F.col("id") + int(gap_counts[capacity])).alias("rank"),
        )
        items = _apply_packing_step(ranked.unionByName(new_gaps), step, capacity)
        num_sequences += step.fresh


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    array_cols = (
        F.col(f"members.{name}").alias(f"{name}s") for name in ("doc_id", "offset")
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids.alias("ids"), *array_cols)
    )


class BundleConfig(NamedTuple):
    """Pieces of up to `longest` tokens are grouped into bundles of about `tokens`, each needing a gap of size `claim`."""

    longest: int = 0
    tokens: int = 1
    claim: int = 0


class PackingStep(NamedTuple):
    """The execution plan for one packing step. Arrays are indexed by size."""

    fresh: int
    shortest: int
    depth_above: np.ndarray
    gaps: np.ndarray
    bundling: BundleConfig
    first_bundle_depth: int
    bundled_before: np.ndarray


def plan_step(piece_counts: np.ndarray, gap_counts: np.ndarray) -> PackingStep:
    """Plan a packing step from the number of pending pieces and open gaps of each size."""
    sizes = np.arange(len(piece_counts))
    min_length = int(np.flatnonzero(piece_counts)[0])
    num_new_sequences = _min_new_sequences(piece_counts, gap_counts)
    gap_counts = gap_counts + num_new_sequences * (sizes == sizes[-1])

    bundling = _choose_bundling(piece_counts, gap_counts * (sizes >= min_length))
    bundled_counts = piece_counts * (sizes <= bundling.longest)
    unbundled_counts = piece_counts - bundled_counts
    num_bundles = (
        int(bundled_counts @ sizes - min_length) // bundling.tokens + 1
        if bundled_counts.any()
        else 0
    )

    depth_deltas = (
        gap_counts - unbundled_counts - num_bundles * (sizes == bundling.claim)
    )
    depth_above = _reverse_cumsum(depth_deltas) - depth_deltas
    first_bundle_depth = int(
        (depth_above + gap_counts - unbundled_counts)[bundling.claim]
    )
    bundled_before = _reverse_cumsum(bundled_counts * sizes) - bundled_counts * sizes
    return PackingStep(
        num_new_sequences,
        min_length,
        depth_above,
        gap_counts,
        bundling,
        first_bundle_depth,
        bundled_before,
    )


def _choose_bundling(piece_counts: np.ndarray, gap_counts: np.ndarray) -> BundleConfig:
    """Choose the bundle size that places the most pieces in the gaps left by longer pieces.

    Bundling is disabled unless it places more than one piece per gap. A gap accepts only one piece or bundle
    per step, so without bundling a corpus of short texts would need hundreds of steps.
    """
    sizes = np.arange(len(piece_counts))
    max_lengths = np.maximum.accumulate(sizes * (piece_counts > 0))[
        sizes // MIN_BUNDLE_PIECES
    ]
    required_sizes = sizes + max_lengths - 1
    num_pieces = np.cumsum(piece_counts)[max_lengths]
    num_tokens = np.cumsum(piece_counts * sizes)[max_lengths]
    spare_gaps = np.append(_reverse_cumsum(gap_counts), 0).take(
        required_sizes, mode="clip"
    ) - (piece_counts.sum() - num_pieces)
    num_placed = num_pieces * np.clip(
        sizes * spare_gaps / np.maximum(num_tokens, 1), 0, 1
    )
    best_size = int(num_placed.argmax())
    return (
        BundleConfig(
            int(max_lengths[best_size]), best_size, int(required_sizes[best_size])
        )
        if num_placed[best_size] > gap_counts.sum()
        else BundleConfig()
    )


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from the token and piece counts at or above each size."""
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lengths = np.flatnonzero(piece_counts)
    excess_tokens = _reverse_cumsum((piece_counts - gap_counts) * sizes)[lengths]
    cumulative_gaps = _reverse_cumsum(gap_counts)
    excess_pieces = _reverse_cumsum(piece_counts)[lengths] - [
        cumulative_gaps[length::length].sum() for length in lengths
    ]
    return int(
        max(
            0,
            *-(-excess_tokens // capacity),
            *-(-excess_pieces // (capacity // lengths)),
        )
    )


def _apply_packing_step(
    ranked: DataFrame, step: PackingStep, capacity: int
) -> DataFrame:
    """Return the items after one step. Each depth has at most one gap and one piece per size, and one bundle."""
    size = F.shiftright("run", 1)
    is_gap = F.col("run") % 2 == 1
    rank = F.col("rank")

    def lookup_by_size(values: np.ndarray) -> Column:
        return F.from_json(F.lit(str(values.tolist())), "array<bigint>")[size]

    is_bundled = ~is_gap & (size <= step.bundling.longest)
    bundle_index = F.floor(
        (lookup_by_size(step.bundled_before) + rank * size) / step.bundling.tokens
    )
    depth = (
        F.when(is_gap, lookup_by_size(step.depth_above) + rank + 1)
        .when(is_bundled, step.first_bundle_depth - bundle_index)
        .otherwise(lookup_by_size(step.depth_above + step.gaps) - rank)
    )
    effective_run_id = F.when(is_bundled, _piece_run_id(step.bundling.claim)).otherwise(
        F.col("run")
    )
    sort_cols = F.desc("claim"), F.desc("run"), "rank"
    last_gap = F.last(
        F.when(is_gap, F.struct("key", size.alias("size"))), ignorenulls=True
    )
    matched = ranked.withColumns(
        {
            "depth": depth,
            "claim": effective_run_id,
            "tokens": F.when(is_gap, 0).otherwise(size),
        }
    )
    matched = matched.withColumn(
        "gap", last_gap.over(Window.partitionBy("depth").orderBy(*sort_cols))
    )

    gap_window = Window.partitionBy("depth", "gap").orderBy(*sort_cols)
    full_gap_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = capacity - F.col("gap.size") + F.sum("tokens").over(gap_window) - size
    with_offsets = matched.withColumns(
        {"offset": offset, "left": size - F.sum("tokens").over(full_gap_window)}
    )

    is_placed = ~is_gap & F.col("gap").isNotNull()
    run_id = (
        F.when(is_gap, _gap_run_id(F.col("left")))
        .when(is_placed, PLACED_RUN)
        .otherwise(F.col("run"))
    )
    placement_cols = F.when(is_placed, F.col("gap.key")), F.when(
        is_placed, F.col("offset")
    )
    usable = with_offsets.filter(~is_gap | (F.col("left") >= step.shortest))
    return usable.select(
        *_item_columns(run_id, F.col("tie"), F.col("key"), *placement_cols)
    )


def _item_columns(
    run_id: Column,
    tiebreaker: Column,
    key: Column,
    sequence_id: Column | None = None,
    offset: Column | None = None,
) -> list[Column]:
    """Build the columns for a piece or gap. `run_id` is `PLACED_RUN`, or encodes the item's size and type."""
    bigint_cols = {
        "tie": tiebreaker,
        "key": key,
        "sequence_id": sequence_id,
        "offset": offset,
    }
    return [
        run_id.cast("int").alias("run"),
        *(
            F.lit(value).cast("bigint").alias(name)
            for name, value in bigint_cols.items()
        ),
    ]


def _piece_run_id(size: Column | int) -> Column | int:
    return 2 * size


def _gap_run_id(size: Column | int) -> Column | int:
    return 2 * size + 1


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype(TOKEN_ID_DTYPE, copy=False)
    pieces_per_text = token_counts // capacity + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_text)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(pieces_per_text)[doc_indices]
    )
    lengths = np.minimum(
        token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    byte_offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": binary_ids,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})

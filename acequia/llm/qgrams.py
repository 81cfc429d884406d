"""Approximate substring matching of passages within a maximum edit distance, run on executors.

Uses the filter from Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a
given length" (2006). By the q-gram lemma, a match of m characters with at most k edits preserves at least
m + 1 - (k + 1) q of its q-grams, on at most k + 1 adjacent diagonals. Only diagonal bands with that many
hits need to be aligned, and the filter has no false negatives.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acequia.llm.batches import slice_by_size, distinct, sizes_to_offsets

# Unicode has no letters or digits at or above this code point.
FOLDED_CODE_POINTS = 0x40000
SPACE, OUTSIDE = ord(" "), 0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HITS_AT_ONCE = 2**20
ALIGNMENT_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SearchConfig:
    """Parameters that define an approximate match.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Passages are matched with a sliding window of `window` characters (about 13 words) and stride 1;
    a shorter passage is a single window. A window matches if at most `edit_rate` of its characters need
    an edit, capped so that at least one q-gram of `gram` characters stays intact. Passages shorter than
    `min_chars` characters are skipped because they would match by chance.
    """

    window: int = 80
    edit_rate: float = 0.1
    gram: int = 8
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not (2 < self.gram <= self.min_chars <= self.window and self.edit_rate >= 0):
            raise ValueError(
                "needs 2 < gram <= min_chars <= window, and an edit rate that is not negative"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance for a window of the given length."""
        return min(int(self.edit_rate * length), length // self.gram - 1)


class Leak(NamedTuple):
    """A text span, in code points, that matches windows of a passage; `edits` is their minimum edit distance."""

    item_id: int | None
    start: int
    end: int
    edits: int


class Stretches(NamedTuple):
    """Candidate spans of the concatenated passages, each with the lowest diagonal of the band it may match in."""

    passages: np.ndarray
    diagonals: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indexer: np.ndarray) -> "Stretches":
        """Select spans by index array or boolean mask."""
        return Stretches(*(column[indexer] for column in self))


class PassageIndex:
    """An inverted q-gram index over concatenated passages."""

    def __init__(
        self, passages: Sequence[tuple[int | None, str]], search: SearchConfig
    ):
        self.search = search
        self.folding = np.array(
            [_fold_char(chr(code)) for code in range(FOLDED_CODE_POINTS)], np.uint32
        )
        normalised = ((item_id, self._normalise(text)[0]) for item_id, text in passages)
        searchable = [
            (item_id, chars)
            for item_id, chars in normalised
            if len(chars) >= search.min_chars
        ]
        self.item_ids = [item_id for item_id, _ in searchable]
        self.chars = np.concatenate(
            [np.empty(0, np.uint32), *(chars for _, chars in searchable)]
        )
        self.bounds = sizes_to_offsets([len(chars) for _, chars in searchable])
        self.window_lengths = np.minimum(np.diff(self.bounds), search.window)
        self.budgets = np.array(
            [search.budget(length) for length in self.window_lengths], np.int64
        )
        self.needed_hits = self.window_lengths + 1 - (self.budgets + 1) * search.gram
        # A hit's band is packed above these bits, so hits in different bands are more than a window apart.
        self.place_bits = (len(self.chars) + search.window).bit_length()
        self.max_edits = search.budget(search.window)
        # A band spans two cells of diagonals, so any `max_edits + 1` adjacent diagonals fall within one band.
        self.cell_bits = max(self.max_edits - 1, 0).bit_length()
        self._index_grams()

    def __call__(self, texts: pa.Array) -> list[list[list[Leak]]]:
        """Find the leaks in each text, ordered by passage and start offset."""
        texts = texts.to_pylist()
        # Long enough that alignments within the edit budget cannot cross it or meet in it from adjacent texts.
        separator = np.full(2 * self.max_edits + 1, OUTSIDE, np.uint32)
        normalised = [self._normalise(text)[0] for text in texts]
        stream = np.concatenate(
            [separator, *(part for chars in normalised for part in (chars, separator))]
        )
        starts = len(separator) + sizes_to_offsets(
            [len(chars) + len(separator) for chars in normalised]
        )

        match_batches = [
            batch
            for candidates in self._promising(stream)
            for batch in self._matches(stream, candidates)
        ]
        matches = np.concatenate([np.empty((0, 4), np.int64), *match_batches])
        midpoints = (matches[:, 1] + matches[:, 2]) // 2
        matches, bounds = matches[np.argsort(midpoints)], np.searchsorted(
            np.sort(midpoints), starts
        )
        per_text = zip(texts, starts, pairwise(bounds))
        return [
            [
                self._leaks(text, start, matches[lo:hi]) if lo < hi else []
                for text, start, (lo, hi) in per_text
            ]
        ]

    def _normalise(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised characters and a mask of the original code points that were kept."""
        chars = self.folding.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        keep_mask = chars != SPACE
        end = len(chars) - int(keep_mask[::-1].argmax()) if len(chars) else 0
        keep_mask[1:end] |= keep_mask[: max(end - 1, 0)].copy()
        return chars[keep_mask], keep_mask

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only add false positives, which alignment rejects."""
        num_grams = max(len(chars) - self.search.gram + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self.search.gram):
            hashes += chars[offset : offset + num_grams]
            hashes *= HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _index_grams(self) -> None:
        """Index q-gram positions by hash slot, skipping q-grams that cross a passage boundary."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        positions = np.flatnonzero(
            np.arange(len(self.chars)) + self.search.gram <= ends
        )
        self.slot_bits = min(len(positions).bit_length() + 4, 22)
        slots = self._slots(self.chars)[positions]
        self.entries = positions[np.argsort(slots)]
        self.slot_sizes = np.bincount(slots, minlength=2**self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = sizes_to_offsets(self.slot_sizes).astype(np.int32)

    def _promising(self, stream: np.ndarray) -> Iterator[Stretches]:
        """Yield candidate spans to align. Hits are counted in chunks that overlap by the maximum match length."""
        slots = self._slots(stream)
        positions = np.flatnonzero(self.slot_sizes.take(slots) > 0)
        slots = slots[positions]
        sizes = self.slot_sizes.take(slots)
        for chunk in slice_by_size(sizes, HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions,
                    positions[chunk.stop - 1] + self.search.window + self.max_edits,
                ),
            )
            offsets = sizes_to_offsets(sizes[chunk])
            entry_idx = np.arange(offsets[-1]) + np.repeat(
                self.slot_starts.take(slots[chunk]) - offsets[:-1], sizes[chunk]
            )
            passage_positions = self.entries[entry_idx]
            diagonals = np.repeat(positions[chunk], sizes[chunk]) - passage_positions
            for shift in (0, 1 << self.cell_bits):
                yield self._dense_stretches(passage_positions, diagonals, shift)

    def _dense_stretches(
        self, places: np.ndarray, diagonals: np.ndarray, shift: int
    ) -> Stretches:
        """Find spans where every window meets the q-gram lemma threshold, in contiguous bands offset by `shift`."""
        band_bits = self.cell_bits + 1
        hits = ((diagonals - shift) >> band_bits << self.place_bits) + places
        hits.sort()
        lookahead = hits[self.needed_hits.min() - 1 :]
        first_idx = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.search.window - self.search.gram
        )
        bands = hits[first_idx] >> self.place_bits
        band_offsets = bands << self.place_bits
        passages = (
            np.searchsorted(self.bounds, hits[first_idx] - band_offsets, side="right")
            - 1
        )
        lengths = self.window_lengths[passages]
        last_idx = first_idx + self.needed_hits[passages] - 1

        # Windows starting between `min_start` and `max_start` contain all hits from `first_idx` to `last_idx`.
        hit_ends = hits.take(last_idx, mode="clip") - band_offsets + self.search.gram
        min_start = np.maximum(hit_ends - lengths, self.bounds[passages])
        max_start = np.minimum(
            hits[first_idx] - band_offsets, self.bounds[passages + 1] - lengths
        )
        valid = np.flatnonzero((last_idx < len(hits)) & (min_start <= max_start))
        is_new_span = np.ones(len(valid), bool)
        is_new_span[1:] = (np.diff(bands[valid]) != 0) | (
            min_start[valid[1:]] > max_start[valid[:-1]] + 1
        )
        span_first = valid[is_new_span]
        span_last = valid[np.roll(is_new_span, -1)]
        starts = min_start[span_first]
        ends = max_start[span_last] + lengths[span_last]
        return Stretches(
            passages[span_first],
            (bands[span_first] << band_bits) + shift,
            starts,
            ends - starts,
        )

    def _matches(
        self, stream: np.ndarray, candidates: Stretches
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (passage, start, end, edits) for the matching windows of the candidate spans.

        Adjacent windows share an overlap whose edit distance is a lower bound for each of them. Aligning
        the overlap once can prune the whole group, so only the remaining windows are aligned individually.
        """
        for groups in self._split(candidates, self.search.window // 2):
            slack = groups.lengths - self.window_lengths[groups.passages]
            overlaps = groups._replace(
                starts=groups.starts + slack, lengths=groups.lengths - 2 * slack
            )
            for windows in self._split(
                groups.take(self._align(stream, overlaps)[:, 0]), 1
            ):
                matches = self._align(stream, windows)
                matches[:, 0] = windows.passages[matches[:, 0]]
                yield _joined(matches, len(stream))

    def _split(self, spans: Stretches, max_windows: int) -> Iterator[Stretches]:
        """Split spans into sub-spans of at most `max_windows` windows each, and yield them in batches."""
        lengths = self.window_lengths[spans.passages]
        counts = (spans.lengths - lengths) // max_windows + 1
        offsets = sizes_to_offsets(counts)
        for start in range(0, offsets[-1], ALIGNMENT_BATCH_SIZE):
            indices = np.arange(start, min(start + ALIGNMENT_BATCH_SIZE, offsets[-1]))
            parent_idx = np.searchsorted(offsets, indices, side="right") - 1
            parents = spans.take(parent_idx)
            sub_offsets = (indices - offsets[parent_idx]) * max_windows
            sub_lengths = np.minimum(
                parents.lengths - sub_offsets, lengths[parent_idx] + max_windows - 1
            )
            yield parents._replace(
                starts=parents.starts + sub_offsets, lengths=sub_lengths
            )

    def _align(self, stream: np.ndarray, spans: Stretches) -> np.ndarray:
        """Return (span index, start, end, edits) for each span whose best alignment is within the edit budget.

        Computes a banded edit distance, vectorised over all spans, one character per step. Each cost is
        encoded as the edit count times the band width, plus the diagonal on which the alignment started.
        """
        width = (2 << self.cell_bits) + 2 * self.max_edits
        diagonal_idx = np.arange(width, dtype=np.int32)[:, None]
        span_idx = np.arange(len(spans.starts))
        band_starts = spans.starts + spans.diagonals - self.max_edits
        costs = np.tile(diagonal_idx, len(span_idx))
        text_chars = stream.take(band_starts + diagonal_idx, mode="clip")
        # Power-of-two gap sizes can sum to any number of insertions within the edit budget.
        gaps = [2**power for power in range(self.max_edits.bit_length())]
        matches, row = [], 0
        while len(span_idx):
            next_costs = costs + (
                text_chars != self.chars[spans.starts + row]
            ) * np.int32(width)
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            for gap in gaps:
                np.minimum(
                    next_costs[gap:],
                    next_costs[:-gap] + gap * width,
                    out=next_costs[gap:],
                )
            text_chars[:-1], text_chars[-1] = text_chars[1:], stream.take(
                band_starts + row + width, mode="clip"
            )
            costs, row = next_costs, row + 1
            min_costs = costs.min(axis=0)
            active = min_costs // width <= self.budgets[spans.passages]
            finished = spans.lengths == row
            if (matched := active & finished).any():
                edits, start_diagonals = np.divmod(min_costs[matched], width)
                ends = band_starts[matched] + costs[:, matched].argmin(axis=0) + row
                matches.append(
                    np.column_stack(
                        [
                            span_idx[matched],
                            band_starts[matched] + start_diagonals,
                            ends,
                            edits,
                        ]
                    )
                )
            active &= ~finished
            if not active.all():
                spans = spans.take(active)
                span_idx = span_idx[active]
                band_starts = band_starts[active]
                costs = costs.compress(active, axis=1)
                text_chars = text_chars.compress(active, axis=1)
        return np.concatenate([np.empty((0, 4), np.int64), *matches])

    def _leaks(self, text: str, text_start: int, matches: np.ndarray) -> list[Leak]:
        """Map matches to code point offsets in the original text, merging overlapping or adjacent ones per passage."""
        original_offsets = np.flatnonzero(self._normalise(text)[1])
        leaks, prev_passage = [], None
        for passage, match_start, match_end, edits in sorted(matches.tolist()):
            start, last = original_offsets.take(
                [match_start - text_start, match_end - 1 - text_start], mode="clip"
            ).tolist()
            if passage == prev_passage and start <= leaks[-1].end:
                leaks[-1] = leaks[-1]._replace(
                    end=max(leaks[-1].end, last + 1), edits=min(leaks[-1].edits, edits)
                )
            else:
                leaks.append(Leak(self.item_ids[passage], start, last + 1, edits))
            prev_passage = passage
        return leaks


def _joined(matches: np.ndarray, stream_length: int) -> np.ndarray:
    """Merge overlapping or adjacent matches of the same passage, keeping the minimum edit distance."""
    passages, starts, ends, edits = matches[
        np.lexsort((matches[:, 1], matches[:, 0]))
    ].T
    passage_offsets = passages * stream_length
    is_new_span = np.ones(len(matches), bool)
    is_new_span[1:] = (passage_offsets + starts)[1:] > np.maximum.accumulate(
        passage_offsets + ends
    )[:-1]
    span_first = np.flatnonzero(is_new_span)
    ends = np.maximum.reduceat(ends, span_first)
    edits = np.minimum.reduceat(edits, span_first)
    return np.column_stack([passages[span_first], starts[span_first], ends, edits])


def _fold_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE

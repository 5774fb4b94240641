"""Approximate passage search using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with the text, on no more than ``k + 1`` adjacent diagonals. Shared q-grams
are counted in a sliding window over overlapping diagonal bands, and only windows that reach this
threshold are aligned (Rasmussen, Stoye and Myers, 2006). The filter has no false negatives, regardless
of where the passage starts within its item.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skerry.llm.arrays import split_by_weight, concat_ranges, find_run_starts
from skerry.llm.characters import SPACE, NormalizedTexts, TextNormalizer, hash_ngrams

_POSITION_BITS = 32
_HITS_AT_ONCE = 2**19
# A tile is a segment of a band that covers this many consecutive passage start positions in one item.
_TILE_STARTS = 64
_TILES_PER_BLOCK = 128


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a benchmark item. Lengths are in characters after normalizing case and punctuation.

    A passage is any substring of an item from ``excerpt_chars`` to ``passage_chars`` long, or the whole
    item if it is shorter. Items shorter than ``min_chars`` never match, because they could occur
    anywhere by chance. ``error_rate`` is the number of edits allowed per q-gram.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 128
    min_chars: int = 32
    excerpt_chars: int = 64

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_rate * self.q < 1
            and 2 <= self.q <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "the q-gram lemma needs error_rate * q < 1 and 2 <= q <= min_chars <= passage_chars"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return np.floor((lengths - self.q + 1) * self.error_rate + 1e-9).astype(
            np.int64
        )

    def least_shared(self, lengths: np.ndarray, q: int) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return lengths - q + 1 - self.edit_budget(lengths) * q

    def window_lengths(self) -> np.ndarray:
        """Return the minimum excerpt length per edit budget. Every match has a matching prefix of one such length."""
        lengths = np.arange(
            np.clip(self.excerpt_chars, self.min_chars, self.passage_chars),
            self.passage_chars + 1,
        )
        return lengths[find_run_starts(self.edit_budget(lengths))]


class Match(NamedTuple):
    """A match of item index ``item`` in text index ``row``, spanning code points ``[start, end)``."""

    row: int
    item: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in the items."""

    def __init__(self, items: Sequence[bytes], settings: MatchSettings) -> None:
        self._settings = settings
        self._folder = TextNormalizer()
        self._chars, offsets, _ = self._folder.fold(items)
        self._starts = offsets[:-1] + 1
        self._lengths = np.diff(offsets) - 2
        searchable = self._lengths >= settings.min_chars
        self._windows = np.minimum(settings.window_lengths()[:, None], self._lengths)
        self._least_shared = settings.least_shared(self._windows, settings.q)
        self._fewest_hits = int(
            self._least_shared[:, searchable].min(initial=settings.passage_chars)
        )

        # Bands overlap by the maximum edit budget, so every alignment is fully contained in one band.
        self._slack = int(settings.edit_budget(np.int64(settings.passage_chars)))
        self._band_bits = self._slack.bit_length() + 1
        self._width = 2**self._band_bits + self._slack
        self._gap = settings.passage_chars + _TILE_STARTS + self._width

        qgram_counts = np.where(searchable, self._lengths - settings.q + 1, 0)
        positions = concat_ranges(self._starts, qgram_counts)
        self._hash_bits = min(len(positions).bit_length() + 4, 24)
        buckets = self._buckets(self._chars)[positions]
        order = np.argsort(buckets)
        self._spots, self._depths = (
            positions[order],
            (positions - np.repeat(self._starts, qgram_counts))[order],
        )
        self._sizes = np.bincount(buckets, minlength=2**self._hash_bits).astype(
            np.int32
        )
        self._firsts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def search(self, texts: Sequence[bytes]) -> list[Match]:
        """Return all matches, sorted. Overlapping matches of an item are merged, keeping the lowest edit count.

        An alignment can use its edit budget to extend past an excerpt, so a span may be a few words too long.
        """
        normalized = self._folder.fold(texts)
        matches = [
            _merge_overlapping_matches(self._align(normalized, tiles))
            for tiles in _split_tiles(self.candidates(normalized))
        ]
        return (
            list(
                map(
                    Match._make,
                    _merge_overlapping_matches(np.concatenate(matches)).tolist(),
                )
            )
            if matches
            else []
        )

    def candidates(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return the row, item, item offset and text start position of every tile that may contain a match."""
        buckets = self._buckets(normalized.chars)
        sizes = self._sizes.take(buckets)
        text_positions = np.flatnonzero(sizes != 0)
        sizes = sizes[text_positions]
        posting_starts = self._firsts[buckets[text_positions]]
        # Pad the texts and align each to a band boundary so that adjacent texts cannot affect each other.
        strides = (
            (np.diff(normalized.offsets) + self._gap >> self._band_bits) + 1
        ) << self._band_bits
        shifts = np.cumsum(strides) - strides - normalized.offsets[:-1]
        text_positions += np.repeat(
            shifts, np.diff(np.searchsorted(text_positions, normalized.offsets))
        )

        tile_keys = [np.empty(0, np.int64)]
        for block in split_by_weight(sizes, _HITS_AT_ONCE):
            chunk = slice(
                block.start,
                np.searchsorted(
                    text_positions, text_positions[block.stop - 1] + self._gap
                ),
            )
            postings = concat_ranges(posting_starts[chunk], sizes[chunk])
            diagonals = np.repeat(
                text_positions[chunk], sizes[chunk]
            ) - self._depths.take(postings)
            tile_keys.append(self._full_tiles(diagonals, self._spots.take(postings)))
        bands, item_positions = np.divmod(
            np.unique(np.concatenate(tile_keys)), 2**_POSITION_BITS
        )
        items, item_offsets = self._locate(item_positions)
        text_starts = (bands << self._band_bits) + item_offsets
        rows = np.searchsorted(
            normalized.offsets[1:] + shifts, text_starts, side="right"
        )
        tiles = np.column_stack([rows, items, item_offsets, text_starts - shifts[rows]])
        filtered_tiles = (
            batch[
                self._hopeful_starts(batch, self._compare(normalized, batch)[-1]).any(
                    axis=1
                )
            ]
            for batch in _split_tiles(tiles)
        )
        return np.concatenate([tiles[:0], *filtered_tiles])

    def _buckets(self, chars: np.ndarray) -> np.ndarray:
        return hash_ngrams(chars, [self._settings.q])[0] >> (32 - self._hash_bits)

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated items to item indices and offsets within those items."""
        items = np.searchsorted(self._starts, positions, side="right") - 1
        return items, positions - self._starts[items]

    def _full_tiles(self, diagonals: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return packed (band, start position) keys of the tiles in which a window with enough hits starts."""
        hits = (diagonals >> self._band_bits << _POSITION_BITS) + positions
        in_overlap = diagonals & 2**self._band_bits - 1 < self._slack
        hits = np.sort(np.concatenate([hits, hits[in_overlap] - 2**_POSITION_BITS]))
        shifted_hits = hits[self._fewest_hits - 1 :]
        first_indices = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] < self._settings.passage_chars
        )
        first_hits = hits[first_indices]
        items, offsets = self._locate(first_hits % 2**_POSITION_BITS)

        # Find how far before its first hit a window can start and still cover the last required hit.
        lookback = np.full(len(first_indices), -1)
        for lengths, min_shared in zip(self._windows, self._least_shared):
            last_indices = first_indices + min_shared[items] - 1
            margin = (
                lengths[items]
                - self._settings.q
                - (hits.take(last_indices, mode="clip") - first_hits)
            )
            np.maximum(lookback, margin, out=lookback, where=last_indices < len(hits))
        base_keys, offsets, lookback = (
            array[lookback >= 0] for array in (first_hits - offsets, offsets, lookback)
        )
        first_tiles = np.maximum(offsets - lookback, 0) // _TILE_STARTS
        counts = offsets // _TILE_STARTS - first_tiles + 1
        return np.unique(
            np.repeat(base_keys, counts)
            + concat_ranges(first_tiles, counts) * _TILE_STARTS
        )

    def _compare(
        self, normalized: NormalizedTexts, tiles: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each tile's item characters, text characters and per-diagonal equality mask."""
        rows, items, item_offsets, text_starts = tiles.T[..., None]
        span = _TILE_STARTS + self._settings.passage_chars
        patterns = self._chars.take(
            self._starts[items] + item_offsets + np.arange(span), mode="clip"
        )
        positions = text_starts + np.arange(span + self._width)
        in_bounds = (positions > normalized.offsets[rows]) & (
            positions < normalized.offsets[rows + 1] - 1
        )
        texts = normalized.chars.take(positions, mode="clip") * in_bounds
        return (
            patterns,
            texts,
            sliding_window_view(texts[:, :-1], span, axis=1) == patterns[:, None],
        )

    def _hopeful_starts(self, tiles: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
        """Flag passage starts that also satisfy the lemma for half-length q-grams, which random hits rarely do."""
        _, items, item_offsets, _ = tiles.T[..., None]
        q = self._settings.q // 2
        starts = np.arange(_TILE_STARTS)
        hits = reduce(
            np.logical_and, (match_mask[..., shift : shift - q] for shift in range(q))
        )
        cum_hits = _running_totals(hits.any(axis=1))
        is_candidate = np.zeros((len(tiles), _TILE_STARTS), bool)
        for lengths in self._windows[:, items]:
            window_hits = (
                np.take_along_axis(cum_hits, starts + lengths - q + 1, axis=1)
                - cum_hits[:, :_TILE_STARTS]
            )
            in_bounds = item_offsets + starts + lengths <= self._lengths[items]
            is_candidate |= in_bounds & (
                window_hits >= self._settings.least_shared(lengths, q)
            )
        return is_candidate

    def _align(self, normalized: NormalizedTexts, tiles: np.ndarray) -> np.ndarray:
        """Return ``Match`` fields for each start in ``tiles`` from which a passage aligns within its edit budget."""
        patterns, texts, match_mask = self._compare(normalized, tiles)
        tile_idx, tile_offsets = np.nonzero(self._hopeful_starts(tiles, match_mask))
        rows, items, item_offsets, text_starts = tiles[tile_idx].T
        passage_chars = self._settings.passage_chars
        max_lens = np.minimum(
            self._lengths[items] - item_offsets - tile_offsets, passage_chars
        )

        # Skip alignment for passages that match exactly on their tile's best-matching diagonal.
        best_diag = match_mask.sum(axis=2).argmax(axis=1)
        cum_equal = _running_totals(match_mask[np.arange(len(tiles)), best_diag])
        edits = np.zeros(len(tile_idx), np.int64)
        starts = best_diag[tile_idx]
        ends = best_diag[tile_idx] + max_lens
        inexact = np.flatnonzero(
            cum_equal[tile_idx, tile_offsets + max_lens]
            - cum_equal[tile_idx, tile_offsets]
            < max_lens
        )
        if len(inexact):
            lengths = np.arange(1, passage_chars + 1)
            window_idx = (tile_idx[inexact], tile_offsets[inexact])
            allowed = (lengths >= self._windows[0, items[inexact], None]) & (
                lengths <= max_lens[inexact, None]
            )
            edits[inexact], starts[inexact], ends[inexact] = banded_alignment(
                sliding_window_view(patterns, passage_chars, axis=1)[window_idx],
                np.where(allowed, self._settings.edit_budget(lengths), -1),
                sliding_window_view(texts, passage_chars + self._width, axis=1)[
                    window_idx
                ],
            )

        aligned = np.stack(
            [rows, items, text_starts + tile_offsets, starts, ends, edits]
        )
        rows, items, text_starts, starts, ends, edits = aligned[:, edits >= 0]
        starts = np.maximum(text_starts + starts, normalized.offsets[rows])
        last_positions = (
            np.minimum(text_starts + ends, normalized.offsets[rows + 1]) - 1
        )
        starts = normalized.original_position(
            rows, starts + (normalized.chars[starts] == SPACE)
        )
        ends = (
            normalized.original_position(
                rows, last_positions - (normalized.chars[last_positions] == SPACE)
            )
            + 1
        )
        return np.column_stack([rows, items, starts, ends, edits])


def banded_alignment(
    patterns: np.ndarray, budgets: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Align every pattern prefix to a substring of the text, row by row. ``budgets`` holds each prefix's edit limit.

    Among the prefixes within budget, return the minimum edit count and the longest prefix's start and end in
    the text, or -1 if none qualifies. Alignments are restricted to the first ``width`` diagonals, where
    ``width`` is the difference in column count between ``texts`` and ``patterns``.
    """
    patterns, budgets, texts = (
        np.ascontiguousarray(array.T) for array in (patterns, budgets, texts)
    )
    width = len(texts) - len(patterns)
    num_patterns = patterns.shape[1]
    # Each cell encodes edits * width + start, so minimizing the edit count also propagates the start position.
    cells = np.tile(np.arange(width, dtype=np.int32)[:, None], num_patterns)
    edits, starts, ends = result = np.full((3, num_patterns), -1)
    for i, (chars, budget) in enumerate(zip(patterns, budgets)):
        prev_cells = cells
        cells = cells + (texts[i : i + width] != chars) * np.int32(width)
        np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
        for insertions in (2**power for power in range((width - 1).bit_length())):
            np.minimum(
                cells[insertions:],
                cells[:-insertions] + insertions * width,
                out=cells[insertions:],
            )
        min_edits, start = np.divmod(cells.min(axis=0), width)
        in_budget = min_edits <= budget
        np.copyto(edits, min_edits, where=in_budget & (edits < 0))
        starts[in_budget], ends[in_budget] = start[in_budget], i + 1 + cells[
            :, in_budget
        ].argmin(axis=0)
    return result


def _split_tiles(tiles: np.ndarray) -> list[np.ndarray]:
    return [
        tiles[start : start + _TILES_PER_BLOCK]
        for start in range(0, len(tiles), _TILES_PER_BLOCK)
    ]


def _running_totals(flags: np.ndarray) -> np.ndarray:
    return np.pad(np.cumsum(flags, axis=1), ((0, 0), (1, 0)))


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Sort an array of ``Match`` fields and merge overlapping spans that have the same row and item."""
    rows, items, starts, ends, edits = matches[np.lexsort(matches.T[2::-1])].T
    group_keys = (
        np.cumsum((np.diff(rows, prepend=-1) != 0) | (np.diff(items, prepend=-1) != 0))
        << _POSITION_BITS
    )
    run_starts = np.flatnonzero(
        group_keys + starts
        > np.append(0, np.maximum.accumulate(group_keys + ends))[:-1]
    )
    ends = np.maximum.reduceat(ends, run_starts)
    edits = np.minimum.reduceat(edits, run_starts)
    return np.column_stack(
        [rows[run_starts], items[run_starts], starts[run_starts], ends, edits]
    )

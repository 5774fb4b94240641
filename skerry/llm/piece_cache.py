"""A bounded cache mapping short byte strings to byte strings, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skerry.llm.arrays import concat_ranges, segment_sums

MAX_CACHED_PIECE_BYTES = 64

_SLOTS_PER_ENTRY = 8
_HASH_WEIGHTS = np.random.default_rng(0).integers(
    0, 2**64, MAX_CACHED_PIECE_BYTES, np.uint64
)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_binary_array(
    strings: pa.LargeBinaryArray | pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets delimiting each one."""
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class PieceCache:
    """LRU cache that holds up to ``2 * capacity`` pieces, then evicts all but the ``capacity`` most recently used.

    Lookups compare the full key bytes, so a hash collision causes a cache miss and never returns a wrong value.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity, self._clock = capacity, 0
        self._bits = (2 * capacity * _SLOTS_PER_ENTRY).bit_length()
        self._clear()

    def __len__(self) -> int:
        return len(self._pieces.strings)

    def get(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the cached value of each piece, or null on a miss."""
        self._clock += 1
        entries = self._entries[self._slots_of(pieces)]
        candidates = self._pieces.strings.take(pa.array(entries, mask=entries < 0))
        is_hit = (
            pc.equal(candidates, pieces).fill_null(False).to_numpy(zero_copy_only=False)
        )
        self._last_use[entries[is_hit]] = self._clock
        return self._values.strings.take(pa.array(entries, mask=~is_hit))

    def add(self, pieces: pa.LargeBinaryArray, values: pa.LargeBinaryArray) -> None:
        """Cache up to ``capacity`` pieces, skipping any longer than ``MAX_CACHED_PIECE_BYTES``."""
        cacheable = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() <= MAX_CACHED_PIECE_BYTES
        )[: self._capacity]
        if len(self) + len(cacheable) > 2 * self._capacity:
            recent = np.argsort(self._last_use[: len(self)], kind="stable")[
                -self._capacity :
            ]
            retained = (
                self._pieces.strings.take(recent),
                self._values.strings.take(recent),
                self._last_use[recent],
            )
            self._clear()
            self._append(*retained)
        self._append(pieces.take(cacheable), values.take(cacheable), self._clock)

    def _clear(self) -> None:
        self._entries = np.full(2**self._bits, -1, np.int32)
        self._pieces, self._values = _ByteStringBuffer(
            2 * self._capacity
        ), _ByteStringBuffer(2 * self._capacity)
        self._last_use = np.zeros(2 * self._capacity, np.int64)

    def _append(
        self,
        pieces: pa.LargeBinaryArray,
        values: pa.LargeBinaryArray,
        last_use: np.ndarray | int,
    ) -> None:
        entries = len(self) + np.arange(len(pieces))
        self._entries[self._slots_of(pieces)] = entries
        self._last_use[entries] = last_use
        self._pieces.extend(pieces)
        self._values.extend(values)

    def _slots_of(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        data, offsets = flatten_binary_array(pieces)
        lengths = np.minimum(np.diff(offsets), MAX_CACHED_PIECE_BYTES)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        terms = (
            data.take(np.repeat(offsets[:-1], lengths) + positions) + np.uint64(1)
        ) * _HASH_WEIGHTS.take(positions)
        hashes = segment_sums(terms, np.append(0, np.cumsum(lengths)))
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class _ByteStringBuffer:
    """Append-only storage for up to ``capacity`` byte strings, backed by a buffer that doubles when full."""

    def __init__(self, capacity: int) -> None:
        self._data = np.empty(0, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int64)
        self.strings = to_binary_array(self._data, self._bounds[:1])

    def extend(self, new_strings: pa.LargeBinaryArray) -> None:
        data, offsets = flatten_binary_array(new_strings)
        count = len(self.strings)
        start = self._bounds[count]
        end = self._bounds[count] + len(data)
        if end > len(self._data):
            self._data = np.pad(self._data[:start], (0, 2 * end - start))
        self._data[start:end] = data
        self._bounds[count : count + len(offsets)] = start + offsets
        self.strings = to_binary_array(self._data, self._bounds[: count + len(offsets)])

"""Text normalization and feature hashing of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import regex

from skerry.llm.arrays import compute_offsets, value_counts
from skerry.llm.logistic import SparseRows

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NormalizedTexts(NamedTuple):
    """Concatenated code points of a batch of normalized texts. Each text begins and ends with a space."""

    chars: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def original_position(
        self, row_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map each position in ``chars`` to a code point offset in its original text."""
        return self.origins[positions] - self.origins[self.offsets[row_indices]] - 1


class TextNormalizer:
    """Lowercases letters, keeps marks and digits, and collapses each run of other characters into one space."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._table = np.full(len(code_points), SPACE, np.uint32)
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            self._table[match.start() : match.end()] = code_points[
                match.start() : match.end()
            ]
        for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
            self._table[ord(upper_char)] = ord(upper_char.lower()[0])

    def fold(self, texts: Sequence[bytes]) -> NormalizedTexts:
        """Normalize UTF-8 texts, treating invalid byte sequences as spaces."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        offsets = compute_offsets(padded)
        chars = self._table.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        keep_mask = chars != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        source_indices = np.flatnonzero(keep_mask)
        return NormalizedTexts(
            chars.take(source_indices),
            np.searchsorted(source_indices, offsets),
            source_indices,
        )


def hash_ngrams(chars: np.ndarray, orders: Sequence[int]) -> list[np.ndarray]:
    """Return the character n-gram hashes for each order, ascending. The high bits are the best distributed."""
    hashes = (chars + np.uint32(1)) * _HASH_MULTIPLIER
    hashes_by_order = []
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = (hashes[:-1] ^ chars[order - 1 :]) * _HASH_MULTIPLIER
        if order in orders:
            hashes_by_order.append(hashes)
    return hashes_by_order


class NgramHasher:
    """Vectorizes texts as counts of normalized character n-grams, hashed into ``2 ** bits`` buckets."""

    def __init__(self, orders: Sequence[int], bits: int) -> None:
        self._orders = sorted(set(orders))
        self._bits = bits
        self._folder = TextNormalizer()

    def counts(
        self, texts: Sequence[bytes], bucket_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Return one sparse row of counts per text. Buckets that are false in ``bucket_mask`` are skipped for speed."""
        chars, offsets, _ = self._folder.fold(texts)
        key_dtype = np.uint32 if len(texts) << self._bits < 2**32 else np.uint64
        row_keys = np.arange(len(texts) + 1, dtype=key_dtype) << self._bits
        char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
        keys = []
        for order, hashes in zip(self._orders, hash_ngrams(chars, self._orders)):
            buckets = hashes >> (32 - self._bits)
            start_row_keys = char_row_keys[: len(hashes)]
            keep_mask = start_row_keys == char_row_keys[order - 1 :]
            if bucket_mask is not None:
                keep_mask &= bucket_mask.take(buckets)
            keys.append((start_row_keys | buckets)[keep_mask])
        unique_keys, counts = value_counts(np.concatenate(keys))
        buckets = (unique_keys & (2**self._bits - 1)).astype(np.int32)
        return SparseRows(
            np.searchsorted(unique_keys, row_keys), buckets, counts.astype(np.float32)
        )

"""Pre-token-level encoding, so the tokenizer encodes each distinct pre-token only once.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. This module splits
only at boundaries that hold in every Unicode version: before ASCII whitespace that follows
non-whitespace, and between an ASCII letter or digit and ASCII punctuation. Each piece is therefore one
or more adjacent pre-tokens, and concatenating the pieces' token IDs gives the token IDs of the text.
For any other kind of tokenizer, each whole text is treated as a single piece.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skerry.llm.arrays import compute_offsets
from skerry.llm.piece_cache import PieceCache, to_binary_array, flatten_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SLICE_BYTES = 2**20

_PIECE_CACHE_CAPACITY = 400_000
_PIECES_PER_CALL = 1024
_PIECES_PER_RUN = 32
_SUBWORD_AFFIX_KEYS = ("continuing_subword_prefix", "end_of_word_suffix")
# All non-ASCII characters classified as whitespace in any Unicode version.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200C))
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: text ``i`` is ``distinct[j]`` for ``j`` in ``uses[offsets[i]:offsets[i + 1]]``."""

    distinct: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray


class PieceEncoder:
    """A tokenizer with a bounded cache of recent pieces. Never adds special tokens, pads or truncates."""

    def __init__(
        self, tokenizer_json: str, cached_pieces: int = _PIECE_CACHE_CAPACITY
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            np.uint16 if max(vocabulary.values()) < 2**16 else np.uint32
        )
        self._cuts = _build_safe_split_table(config).ravel()
        self._token_bytes = _token_bytes(config, vocabulary)
        self._space_endings = [
            int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
        ]
        self._cache = PieceCache(cached_pieces)

    def cut(self, texts: list[bytes]) -> Pieces:
        """Split UTF-8 texts into pieces."""
        pieces, offsets = self._cut(texts)
        return Pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False),
            pieces.indices.to_numpy(),
            offsets,
        )

    def encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token IDs of each piece, packed as ``id_type``."""
        cached_ids = self._cache.get(pieces)
        if not cached_ids.null_count:
            return cached_ids
        miss_mask = cached_ids.is_null()
        uncached_pieces = pieces.filter(miss_mask)
        new_ids = self._ask_tokenizer(uncached_pieces)
        self._cache.add(uncached_pieces, new_ids)
        return pc.replace_with_mask(cached_ids, miss_mask, new_ids)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pieces, offsets = self._cut(texts)
        packed, bounds = flatten_binary_array(
            self.encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return packed.view(self.id_type), bounds[offsets] // self.id_type.itemsize

    def _cut(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        buffer = b"".join(texts)
        text_offsets = compute_offsets(texts)
        is_piece_start = self._may_cut(buffer)
        is_piece_start[text_offsets] = True
        bounds = np.flatnonzero(is_piece_start)
        return to_binary_array(buffer, bounds).dictionary_encode(), np.searchsorted(
            bounds, text_offsets
        )

    def _may_cut(self, text: bytes) -> np.ndarray:
        """Return a mask of safe split positions: one entry before each byte, plus one for the end of the text."""
        padded = b"".join([b"  ", text, b" "])
        byte_pairs = np.ndarray(len(padded) - 1, ">u2", padded, strides=(1,)).astype(
            np.uint16
        )
        is_safe = self._cuts.take(byte_pairs[1:])
        candidates = np.flatnonzero(is_safe)
        is_safe[candidates[np.isin(byte_pairs[candidates], self._space_endings)]] = (
            False
        )
        return is_safe

    def _ask_tokenizer(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Tokenize pieces in concatenated runs, since the per-string overhead costs as much as encoding a word.

        Pieces are concatenated only at safe split positions. Token byte lengths map the IDs back to their pieces.
        """
        data, bounds = flatten_binary_array(_decode_pieces(pieces))
        buffer = data.tobytes()
        if self._token_bytes is None:
            return pa.array(self._encode_between(buffer, bounds), pa.large_binary())
        is_run_start = ~self._may_cut(buffer)[bounds]
        is_run_start[::_PIECES_PER_RUN] = is_run_start[-1] = True
        packed = b"".join(self._encode_between(buffer, bounds[is_run_start]))
        token_ends = np.cumsum(
            self._token_bytes.take(np.frombuffer(packed, self.id_type))
        )
        return to_binary_array(
            packed,
            np.searchsorted(token_ends, bounds, side="right") * self.id_type.itemsize,
        )

    def _encode_between(self, buffer: bytes, bounds: np.ndarray) -> list[bytes]:
        runs = (buffer[start:end].decode() for start, end in pairwise(bounds.tolist()))
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for batch in batched(runs, _PIECES_PER_CALL // _PIECES_PER_RUN)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _decode_pieces(pieces: pa.LargeBinaryArray) -> pa.LargeStringArray:
    try:
        return pieces.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [piece.decode(errors="replace") for piece in pieces.to_pylist()],
            pa.large_string(),
        )


def _token_bytes(config: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return the text length in bytes for each token ID, or ``None`` if the vocabulary does not determine it."""
    model = config["model"]
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, _SUBWORD_AFFIX_KEYS)
    )
    covers_all_bytes = vocabulary.keys() >= set(ByteLevel.alphabet())
    added_tokens_are_ascii = all(
        token["content"].isascii() for token in config["added_tokens"]
    )
    if not (
        _splits_into_pre_tokens(config)
        and is_plain_bpe
        and covers_all_bytes
        and added_tokens_are_ascii
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table marking the byte pairs that a text can safely be split between."""
    table = np.zeros((256, 256), bool)
    if not _splits_into_pre_tokens(config):
        return table
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    table[
        np.ix_(
            [*alphanumeric, *punctuation, *range(0x80, 0xC0)],
            list(string.whitespace.encode()),
        )
    ] = True
    table[np.ix_(alphanumeric, punctuation)] = True
    for token in config["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            table[pair] = False
    return table


def _splits_into_pre_tokens(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    needs_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    return uses_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or needs_context
    )

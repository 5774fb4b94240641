"""The files of a token store, and keyed access to them from any process.

All numbers are little-endian.

``tokens/NNNNN.bin``
    A shard: nothing but the ids of whole documents, one after another, each closed by the end id.
``index/NNNNN.mph``
    One part of the index: a ``HEADER``, the pilots of a minimal perfect hash function, and a ``RECORD``
    per slot. A name's XXH64 picks the part. Its 128-bit XXH3 gives the slot and the fingerprint, by
    which names that were never stored are told apart.
``manifest.json``
    The type of the ids, the number of ids in each shard and the number of index parts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from skerry.llm import perfect_hash
from skerry.llm.arrays import run_starts, segment_sums

MANIFEST = "manifest.json"
HEADER = np.dtype([("size", "<u8"), ("seed", "<u8")])
RECORD = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

_SEED_OF_SPARKS_XXHASH64 = 42
_SEEDS_TRIED = 8


class StoreFiles:
    """The shards and index parts in a folder, on any file system that Arrow can open."""

    def __init__(self, folder: str) -> None:
        address = quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
        self._system, self._root = (
            fs.FileSystem.from_uri(address)
            if ":/" in folder
            else (fs.LocalFileSystem(), folder)
        )

    def open(self, name: str) -> pa.NativeFile:
        """A file, for reading at any position."""
        return self._system.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """A file that gets its name only once it is complete, so a lost task never leaves half of one."""
        folder, _, base = f"{self._root}/{name}".rpartition("/")
        draft = f"{folder}/.{base}.{uuid.uuid4().hex}"
        self._system.create_dir(folder)
        with self._system.open_output_stream(draft) as stream:
            yield stream
        self._system.move(draft, f"{folder}/{base}")


def shard_name(shard: int) -> str:
    """The file of a shard."""
    return f"tokens/{shard:05d}.bin"


def index_name(part: int) -> str:
    """The file of an index part."""
    return f"index/{part:05d}.mph"


def write_index(
    stream: pa.NativeFile, names: Sequence[bytes], records: np.ndarray
) -> None:
    """Write an index part that leads from each of some distinct names to its record."""
    for seed in range(_SEEDS_TRIED):
        hashes, fingerprints = _hash_names(names, seed)
        if len(np.unique(hashes)) == len(hashes):
            break
    size = len(names)
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.slots_of(
        hashes, pilots[perfect_hash.buckets_of(hashes, size)], size
    )
    by_slot = np.empty(size, RECORD)
    by_slot[slots] = records
    by_slot["fingerprint"][slots] = fingerprints
    for section in (np.array([(size, seed)], HEADER), pilots, by_slot):
        stream.write(section.tobytes())


def look_up(
    index: pa.NativeFile, names: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Which of some names an index part holds, and the records of those. It takes three reads."""
    size, seed = _read_items(index, 0, HEADER, np.zeros(1, int))[0].tolist()
    if not size or not len(names):
        return np.zeros(len(names), bool), np.empty(0, RECORD)
    hashes, fingerprints = _hash_names(names, seed)
    pilots = _read_items(
        index,
        HEADER.itemsize,
        perfect_hash.PILOT,
        perfect_hash.buckets_of(hashes, size),
    )
    first_record = (
        HEADER.itemsize + perfect_hash.bucket_count(size) * perfect_hash.PILOT.itemsize
    )
    records = _read_items(
        index, first_record, RECORD, perfect_hash.slots_of(hashes, pilots, size)
    )
    found = records["fingerprint"] == fingerprints
    return found, records[found]


def read_ids(
    shard: pa.NativeFile, id_type: np.dtype, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The ids of some documents of a shard, joined. Documents that follow each other are read at once."""
    firsts = run_starts(offsets - (np.cumsum(lengths) - lengths))
    sizes = segment_sums(lengths, np.append(firsts, len(lengths))) * id_type.itemsize
    spans = map(
        shard.read_at, sizes.tolist(), (offsets[firsts] * id_type.itemsize).tolist()
    )
    return np.frombuffer(b"".join(spans), id_type)


@dataclass(frozen=True)
class TokenFiles:
    """A finished store, as its manifest describes it."""

    folder: str
    id_type: str
    end_id: int
    shard_tokens: list[int]
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> TokenFiles:
        """Read a store's manifest."""
        with StoreFiles(folder).open(MANIFEST) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, key: int | str | None, copy: int = 0) -> np.ndarray | None:
        """One document's ids, or ``None`` if it is not stored: four small reads, however large the store."""
        name = (str(copy) if key is None else f"{copy}:{key}").encode()
        files = StoreFiles(self.folder)
        with files.open(index_name(self._part_of(name))) as index:
            _, records = look_up(index, [name])
        if not len(records):
            return None
        with files.open(shard_name(records["shard"][0])) as shard:
            return read_ids(
                shard,
                np.dtype(self.id_type),
                records["offset"],
                records["n_tokens"].astype(np.int64),
            )

    def _part_of(self, name: bytes) -> int:
        return (
            int.from_bytes(
                xxhash.xxh64_digest(name, _SEED_OF_SPARKS_XXHASH64), signed=True
            )
            % self.index_parts
        )


def _hash_names(names: Sequence[bytes], seed: int) -> np.ndarray:
    return (
        np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(name, seed) for name in names), "<u8"
        )
        .reshape(-1, 2)
        .T
    )


def _read_items(
    file: pa.NativeFile, start: int, item: np.dtype, places: np.ndarray
) -> np.ndarray:
    first, last = int(places.min()), int(places.max())
    span = file.read_at(
        (last - first + 1) * item.itemsize, start + first * item.itemsize
    )
    return np.frombuffer(span, item)[places - first]

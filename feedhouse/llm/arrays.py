"""Vectorized tokenization, windowing and hashing of text batches using flat NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers from SplitMix64. Each base produces a different rolling hash.
FIRST_BASE = 0xBF58476D1CE4E5B9
SECOND_BASE = 0x94D049BB133111EB
# Spark return type of :meth:`Spans.to_arrow`.
SPANS_TYPE = "array<struct<start: int, end: int>>"
# Spark return type of :func:`delta_encode`.
DELTA_ENCODED_TYPE = "struct<steps: binary, jumps: binary>"

_DELTA_ESCAPE = 255
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to integers, returning ``uint64`` values."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(FIRST_BASE)
    values = (values ^ (values >> 27)) * np.uint64(SECOND_BASE)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int, base: int = FIRST_BASE) -> np.ndarray:
    """Compute a polynomial rolling hash of ``width`` values per position, zero-padding the end."""
    padded = np.concatenate([values, np.zeros(width - 1, np.uint64)])
    hashes, hash_width = padded, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hash_width] * np.uint64(pow(base, hash_width, 1 << 64))
            + hashes[hash_width:]
        )
        hash_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + padded[hash_width:]
            hash_width += 1
    return hashes


def window_fingerprints(
    values: np.ndarray, width: int, starts: np.ndarray
) -> list[np.ndarray]:
    """Return 128-bit fingerprints of the windows at ``starts``, as two independent hashes."""
    return [
        window_hashes(values, width, base)[starts] for base in (FIRST_BASE, SECOND_BASE)
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size."""
    return concat_ranges(np.zeros_like(sizes), sizes)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into a binary value, which Spark transfers faster than a list."""
    return bytes_to_texts(values, offsets * values.itemsize).view(pa.binary())


def unpack_binary(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack :func:`pack_binary` output into values and offsets. Nulls are treated as empty."""
    data, offsets = texts_to_bytes(packed)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Delta-encode non-empty integer lists.

    Small non-negative deltas take one byte each. All other values are escaped and stored in full.
    """
    deltas = np.minimum(
        np.diff(values, prepend=0).view(np.uint64), _DELTA_ESCAPE
    ).astype(np.uint8)
    deltas[offsets[:-1]] = _DELTA_ESCAPE
    escape_idx = np.flatnonzero(deltas == _DELTA_ESCAPE)
    return to_struct_array(
        steps=pack_binary(deltas, offsets),
        jumps=pack_binary(values[escape_idx], escape_idx.searchsorted(offsets)),
    )


def delta_decode(encoded: pa.StructArray) -> np.ndarray:
    """Decode :func:`delta_encode` output into a flat integer array."""
    deltas, literals = encoded.flatten()
    deltas = unpack_binary(deltas, np.uint8)[0]
    literals = unpack_binary(literals, np.int64)[0]
    escape_idx = np.flatnonzero(deltas == _DELTA_ESCAPE)
    prefix_sums = np.cumsum(deltas, dtype=np.int64)
    return prefix_sums + np.repeat(
        literals - prefix_sums[escape_idx], np.diff(escape_idx, append=len(deltas))
    )


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group non-negative integers, returning unique keys, stable sort indices and group offsets."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    offsets = group_offsets(keys[order])
    return keys[order[offsets[:-1]]], order, offsets


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. Ranges must be sorted and not cross text boundaries."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return bytes_to_texts(
        data[keep_mask],
        offsets - sizes_to_offsets(ends - starts)[starts.searchsorted(offsets)],
    )


@dataclass(frozen=True)
class TokenBatch:
    """Flat, dictionary-encoded tokens for a batch of texts. ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> TokenBatch:
        """Build a batch from lists of tokens, dropping empty strings."""
        encoded = split_texts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_token = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = sizes_to_offsets(pc.list_value_length(split_texts).to_numpy())
        return cls(
            encoded.dictionary, codes[is_token], sizes_to_offsets(is_token)[offsets]
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """The position of each token in its text."""
        return local_indices(self.sizes)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct string, deterministic across tasks."""
        strings = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.distinct_hashes[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-token window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.sizes - width + 1, 0))


def words(texts: pa.Array) -> TokenBatch:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    return TokenBatch.of(pc.ascii_split_whitespace(texts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the :func:`words` and per-text offsets, without allocating strings.

    Words are hashed in 8-byte chunks, so the hashes differ from those of :class:`TokenBatch`.
    """
    data, offsets = texts_to_bytes(texts)
    padded = np.concatenate(
        [np.insert(data, offsets, ord(" ")), np.full(8, ord(" "), np.uint8)]
    )
    is_space = (padded == ord(" ")) | (padded - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * np.uint64(SECOND_BASE))

    hashes = hash_chunks(starts, sizes)
    long_word_idx = np.flatnonzero(sizes > 8)
    num_extra_chunks = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, num_extra_chunks)
    chunk_offsets = 8 * (local_indices(num_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        mix64(
            hash_chunks(
                starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
            )
        ),
    )
    return hashes, starts.searchsorted(offsets + np.arange(len(offsets)))


class HashIndex:
    """Lookup table for uniformly distributed ``hashes``; only collisions need a fallback lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._searched = pd.Index(hashes)
        num_slots = max(8 << len(hashes).bit_length(), 1 << 12)
        self._slots = np.zeros(num_slots, np.min_scalar_type(len(hashes)))
        slots = hashes & (num_slots - 1)
        is_collision_free = np.bincount(slots)[slots] == 1
        self._slots[slots] = np.where(
            is_collision_free, np.arange(len(hashes)), len(hashes)
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a membership mask and index positions, valid only where the mask is true."""
        positions = self._slots.take(hashes & (len(self._slots) - 1))
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), positions
        collision_idx = np.flatnonzero(positions == len(self.hashes))
        positions[collision_idx] = self._searched.get_indexer(hashes[collision_idx])
        return self.hashes.take(positions, mode="clip") == hashes, positions

    def among(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose values are present in the index."""
        return np.flatnonzero(self.find(hashes)[0])


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint half-open intervals for a batch of texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(
        cls, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_texts: int
    ) -> Spans:
        """Merge overlapping or adjacent intervals within each text."""
        starts = np.sort(text_idx << 32 | starts)
        ends = np.sort(text_idx << 32 | ends)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = ends[:-1] < starts[1:]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        offsets = np.searchsorted(starts >> 32, np.arange(num_texts + 1))
        return cls(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, offsets)

    def lengths(self) -> np.ndarray:
        """Return the total span length per text."""
        return segment_sums(self.ends - self.starts, self.offsets)

    def to_arrow(self) -> pa.ListArray:
        """Return an Arrow list of (``start``, ``end``) structs per text."""
        return to_list_array(
            to_struct_array(start=self.starts, end=self.ends), self.offsets
        )


class InvertedIndex:
    """Mapping from integer keys below ``key_limit`` to lists of values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, key_limit: int) -> None:
        self.sizes = np.bincount(keys, minlength=key_limit).astype(np.int32)
        self._starts = sizes_to_offsets(self.sizes).astype(np.int32)
        self._values = values[np.argsort(keys)]

    def of(self, keys: np.ndarray | list[int]) -> np.ndarray:
        """Return the values for each key, concatenated in the order of ``keys``."""
        return self._values[concat_ranges(self._starts[keys], self.sizes[keys])]

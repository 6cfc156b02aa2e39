"""SimHash fingerprints for word windows, and an index for Hamming radius search."""

from itertools import combinations

import numpy as np
import pyarrow.compute as pc

from feedhouse.llm import arrays

# Words are weighted by length, since long words are rare. A window's total must fit in 16 bits.
_MAX_WORD_WEIGHT = 15
MAX_WINDOW_WORDS = 0xFFFF // _MAX_WORD_WEIGHT

_BLOCKS, _BLOCK_BITS = 4, 16


def word_weights(words: arrays.TokenBatch) -> np.ndarray:
    """Return each word's SimHash weight: its length, capped at ``_MAX_WORD_WEIGHT``."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    return np.minimum(lengths, _MAX_WORD_WEIGHT).astype(np.uint16)[words.codes]


class WindowSimHash:
    """Computes any window's 64-bit SimHash in constant time from prefix sums of bit weights."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        bit_weights = np.zeros((len(hashes) + 1, 64), np.uint16)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights[:, None], out=bit_weights[1:])
        # Pack four counters into each uint64. Carries cancel when two prefix sums are subtracted.
        self._votes = np.cumsum(bit_weights.view(np.uint64), axis=0)
        self._weights = arrays.sizes_to_offsets(weights)

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Fingerprint the windows at ``starts``, setting each bit by weighted majority."""
        bit_weights = self._votes.take(starts + width, axis=0)
        bit_weights -= self._votes.take(starts, axis=0)
        threshold = (
            (self._weights[starts + width] - self._weights[starts]) >> 1
        ).astype(np.uint16)
        return np.packbits(bit_weights.view(np.uint16) > threshold[:, None]).view(
            np.uint64
        )


class HammingIndex:
    """Finds every indexed fingerprint that differs from a query in at most ``radius`` bits.

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four blocks. Each
    block is indexed under every value within that distance, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        keys = _block_keys(fingerprints)[:, :, None] ^ self.error_patterns(radius)
        fingerprint_ids = np.repeat(
            np.arange(len(fingerprints), dtype=np.int32), keys[0].size
        )
        self._filed = arrays.InvertedIndex(
            keys.ravel(), fingerprint_ids, _BLOCKS << _BLOCK_BITS
        )

    @staticmethod
    def error_patterns(radius: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``radius // 4`` bits of a block."""
        flip_counts = range(radius // _BLOCKS + 1)
        flips = (
            bits
            for count in flip_counts
            for bits in combinations(range(_BLOCK_BITS), count)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in flips], np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches. Pairs may be duplicated."""
        keys = _block_keys(queries).ravel()
        candidate_ids = self._filed.of(keys)
        query_ids = np.repeat(np.arange(len(keys)) // _BLOCKS, self._filed.sizes[keys])
        is_match = (
            np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
            <= self._radius
        )
        return query_ids[is_match], candidate_ids[is_match]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    return blocks + (np.arange(_BLOCKS, dtype=np.int32) << _BLOCK_BITS)

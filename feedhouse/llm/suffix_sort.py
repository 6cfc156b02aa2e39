"""Sort the suffixes of a text block, using a difference cover to handle long common prefixes.

The suffixes sampled by the cover are ranked first, using prefix doubling. Any two suffixes that
match for one period can then be compared in constant time, however long their common prefix is: a
common shift maps both to sampled suffixes, whose ranks are known.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from feedhouse.llm.difference_cover import DifferenceCover


def rank_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes at ``starts`` lexicographically by their first ``depth`` bytes.

    Tied suffixes share the minimum rank. Every suffix must be at least ``depth`` bytes long.
    """
    cover = DifferenceCover.sparsest(depth // 2)
    # Sample ranks cover as many whole periods as fit within the depth after any shift.
    prefix_len = (depth - cover.period + 1) // cover.period * cover.period
    sample_ranks = _rank_sample(data, cover, prefix_len)

    ranks = _rank_strings(data, starts, cover.period)
    tied = np.random.default_rng(0).permutation(
        np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    )
    tail_ranks = np.zeros(len(starts), np.int64)
    tail_ranks[tied] = _rank_strings(
        data, starts[tied] + prefix_len - 1, depth - prefix_len + 1
    )

    # Three-way quicksort of all tied groups at once. The permutation above randomizes the pivots.
    pivot_by_rank = np.zeros(len(starts), np.int64)
    while len(tied):
        tied_ranks = ranks[tied]
        pivot_by_rank[tied_ranks] = tied
        pivots = pivot_by_rank[tied_ranks]
        tied_starts = starts[tied]
        pivot_starts = starts[pivots]
        shift = cover.shift(tied_starts, pivot_starts)
        order = sample_ranks[tied_starts + shift] - sample_ranks[pivot_starts + shift]
        order = np.where(order == 0, tail_ranks[tied] - tail_ranks[pivots], order)
        n_less = np.bincount(tied_ranks[order < 0], minlength=len(starts))[tied_ranks]
        n_equal = np.bincount(tied_ranks[order == 0], minlength=len(starts))[tied_ranks]
        ranks[tied] = tied_ranks + n_less * (order >= 0) + n_equal * (order > 0)
        tied = tied[order != 0]
    return ranks


def _rank_sample(
    data: np.ndarray, cover: DifferenceCover, prefix_len: int
) -> np.ndarray:
    """Return the rank of each sampled suffix's first ``prefix_len`` bytes, indexed by position."""
    sample = cover.position(np.arange(cover.count_below(len(data) - cover.period + 1)))
    ranks = np.zeros(len(data) + prefix_len, np.int32)
    ranks[sample] = _rank_strings(data, sample, cover.period)
    ranked_len = cover.period
    while ranked_len < prefix_len:
        step = min(ranked_len, prefix_len - ranked_len)
        pairs = ranks[sample].astype(np.int64) << 32 | ranks[sample + step]
        ranks[sample] = np.unique(pairs, return_inverse=True)[1]
        ranked_len += step
    return ranks


def _rank_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Rank the ``width``-byte substrings at ``starts`` from 0, giving ties the minimum rank."""
    buffer = pa.py_buffer(sliding_window_view(data, width)[starts].ravel())
    strings = pa.Array.from_buffers(pa.binary(width), len(starts), [None, buffer])
    return pc.rank(strings, tiebreaker="min").to_numpy().astype(np.int64) - 1

"""Difference covers: small sets of residues whose differences give every residue modulo a period.

For any two positions, there is a common shift less than the period that puts both in the cover.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Perfect difference sets, the smallest possible covers for their periods.
_PERFECT_SETS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


@dataclass(frozen=True)
class DifferenceCover:
    """The set of positions whose remainder modulo ``period`` is in ``residues``."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def sparsest(cls, max_period: int) -> DifferenceCover:
        """Return the sparsest cover with a period of at most ``max(max_period, 1)``."""
        period = max(period for period in _PERFECT_SETS if period <= max(max_period, 1))
        return cls(period, _PERFECT_SETS[period])

    def position(self, ordinals: np.ndarray) -> np.ndarray:
        """Return the cover position for each zero-based ordinal."""
        periods, residue_idx = np.divmod(ordinals, len(self.residues))
        return periods * self.period + np.take(self.residues, residue_idx)

    def count_below(self, limits: np.ndarray | int) -> np.ndarray:
        """Count the cover positions strictly below each limit."""
        periods, remainders = np.divmod(limits, self.period)
        return periods * len(self.residues) + np.searchsorted(self.residues, remainders)

    def shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each position pair, a shift below the period that puts both in the cover."""
        return self._shifts[left % self.period, right % self.period]

    @cached_property
    def _shifts(self) -> np.ndarray:
        offsets = np.arange(self.period)
        in_cover = np.isin((offsets[:, None] + offsets) % self.period, self.residues)
        return np.argmax(in_cover[:, None] & in_cover, axis=2)

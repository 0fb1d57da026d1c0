"""An indexable skip list (Pugh, "A Skip List Cookbook", 1990) over text units.

The bottom level has one node per unit, and each higher level holds a random sample of the nodes
below it. A node's widths are the distances, in units and code points, to the next node on its
level. Levels are stored as arrays so that searches can be vectorized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Probability that a node is promoted to the next level.
PROMOTION_PROBABILITY = 1 / 8


class SkipListLevel(NamedTuple):
    """Per-node widths in units and code points, and each node's index in the level below."""

    units: np.ndarray
    points: np.ndarray
    down: np.ndarray | None


class SkipList:
    """Skip list over ordered units with the given code point widths. `seed` never affects results."""

    def __init__(self, widths: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        # Append a sentinel node so that no search can run past the end of a level.
        self.lanes = [
            SkipListLevel(np.ones(len(widths) + 1, np.int8), np.append(widths, 0), None)
        ]
        while len((top := self.lanes[-1]).units) > 1:
            is_promoted = rng.random(len(top.units), np.float32) < PROMOTION_PROBABILITY
            is_promoted[0] = True
            down = np.flatnonzero(is_promoted)
            units, points = (
                np.add.reduceat(width, down, dtype=np.int64) for width in top[:2]
            )
            self.lanes.append(SkipListLevel(units, points, down))

    def __len__(self) -> int:
        return len(self.lanes[0].units) - 1

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first `rank` units, for each rank in `ranks`."""
        if ((ranks < 0) | (ranks > len(self))).any():
            raise IndexError(f"Ranks must lie between 0 and {len(self)}")
        node, units, points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active):
                active = active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
                units[active] += level.units[node[active]]
                points[active] += level.points[node[active]]
                node[active] += 1
            if level.down is not None:
                node = level.down[node]
        return points

"""Union-find that reduces a task's edges to at most one per node, so dense clusters don't emit every pair."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(size)``. ``leaders`` maps each element to its root, the smallest member of its set."""

    def __init__(self, size: int):
        self.leaders = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left = self.leaders[left]
            right = self.leaders[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self.leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while ((grandparents := self.leaders[self.leaders]) != self.leaders).any():
                self.leaders = grandparents

"""A dictionary that computes what it lacks, for values that recur across texts."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Maps keys to ``compute(key)``; starts afresh once it holds ``limit`` keys, so memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value

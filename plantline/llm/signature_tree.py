"""Sets of word sequences, their signatures, and a tree that finds similar ones.

Two sets whose Jaccard similarity is at least 3/4 differ in at most a seventh of
their summed sizes.  A signature holds a bitmap and small counts of the elements
in each of 512 cells.  Every bit in which two bitmaps differ, and every step
between the counts of a cell, stands for at least one difference of the sets.
Bitmaps of a few thousand elements are nearly full and look alike; counts still
tell sets of up to about 8,000 elements apart.

A node of the tree holds the combined bitmap and the
range of sizes of the sets below it.  Two nodes are compared at once: if the bits
they share, and the elements that may hide behind shared bits, cannot make up the
overlap that their smallest sets need, no pair below them can be similar.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from plantline.llm.components import Forest

WORDS = 5
BITS = 2048
CELLS = 512
# 64-bit words of a signature: the bitmap, then 4 bits for each cell.
_MAP = BITS // 64
WIDTH = _MAP + CELLS // 16
LEAF = 16
# Words hashed at once; longer texts are taken in overlapping runs.
_RUN = 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 18)
        _powers = tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in (_BASE, _INVERSE))
    return _powers


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all runs of five words, ascending.

    Words are split at ASCII white space, A-Z in lower case.  Fewer than five
    words count as one run; no words make an empty set.
    """
    words = (text or "").encode().lower().split()
    if len(words) <= _RUN + WORDS:
        return np.unique(_run_hashes(words))
    return np.unique(np.concatenate([_run_hashes(words[i : i + _RUN + WORDS - 1]) for i in range(0, len(words) - WORDS + 1, _RUN)]))


def _run_hashes(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    spaces = np.flatnonzero(raw == 32)
    forward, backward = _tables(len(raw))
    sums = np.cumsum(raw * forward[: len(raw)], dtype=np.uint64)
    long = min(WORDS, len(words))
    starts, ends = spaces[:-long], spaces[long:]
    mixed = (sums[ends] - sums[starts]) * backward[starts]
    # The finishing steps of a 64-bit mixer, so that any bits can be used alone.
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def signature(elements: np.ndarray) -> np.ndarray:
    """The bitmap of a set and its counts per cell modulo 16, as 64-bit words."""
    bits = np.zeros(BITS, np.uint8)
    bits[elements & np.uint64(BITS - 1)] = 1
    cells = (elements >> np.uint64(20) & np.uint64(CELLS - 1)).astype(np.int64)
    counts = (np.bincount(cells, minlength=CELLS) & 15).astype(np.uint8)
    return np.concatenate([np.packbits(bits), counts[::2] | counts[1::2] << 4]).view(np.uint64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of at least 3/4."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 75 * (len(both) - shared)


def maybe_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """False where signatures or sizes rule a similarity of 3/4 out."""
    fits = 4 * np.minimum(size_a, size_b) >= 3 * np.maximum(size_a, size_b)
    fits &= 7 * np.bitwise_count(a[:, :_MAP] ^ b[:, :_MAP]).sum(-1, dtype=np.int64) <= size_a + size_b
    left = np.flatnonzero(fits)
    fits[left] = 7 * _steps(a[left, _MAP:], b[left, _MAP:]) <= (size_a + size_b)[left]
    return fits


def _steps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number of elements that explains the difference of packed counts."""
    a, b = a.view(np.uint8), b.view(np.uint8)
    low, high = (a - b) & 15, ((a >> 4) - (b >> 4)) & 15
    return (np.minimum(low, 16 - low) + np.minimum(high, 16 - high)).sum(1, dtype=np.int64)


class SignatureTree:
    """Nodes over sets that are given in an order which puts similar ones together."""

    def __init__(self, signatures: np.ndarray, sizes: np.ndarray):
        self.signatures, self.sizes = signatures, sizes
        bits = signatures[:, :_MAP]
        hidden = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
        level = (bits, sizes, sizes, hidden)
        self.levels = []
        while len(level[0]) > 1 or not self.levels:
            starts = np.arange(0, len(level[0]), LEAF)
            level = tuple(f.reduceat(x, starts, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)

    def _may_hold_pairs(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, least, most, hidden = self.levels[level]
        needed = 3 * (least[a] + least[b])
        shared = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        return (7 * shared >= needed) & (4 * most[a] >= 3 * least[b]) & (4 * most[b] >= 3 * least[a])

    def leaf_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree against itself; leaves that may hold similar sets, near ones first."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            keep = self._may_hold_pairs(level, a, b)
            a, b = a[keep], b[keep]
            if level:
                below = len(self.levels[level - 1][0])
                steps = np.arange(LEAF)
                a, b = np.repeat(a * LEAF, LEAF**2), np.repeat(b * LEAF, LEAF**2)
                a, b = a + np.resize(np.repeat(steps, LEAF), len(a)), b + np.resize(steps, len(b))
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        order = np.argsort(b - a, kind="stable")
        return a[order], b[order]

    def connect(self, forest: Forest, accept: Callable[[int, int], bool], allowed: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
        """Unite all sets that are linked by accepted pairs and return the pairs that did it.

        Pairs that are together already need no look, so a group of near copies
        costs little more than its size.
        """
        joined = []
        for a, b in zip(*self.leaf_pairs()):
            left = np.arange(a * LEAF, min((a + 1) * LEAF, len(self.sizes)))
            right = np.arange(b * LEAF, min((b + 1) * LEAF, len(self.sizes)))
            roots = forest.roots()
            apart = roots[left][:, None] != roots[right]
            if not apart.any():
                continue
            i, j = np.nonzero(apart)
            i, j = left[i], right[j]
            fits = (i < j) & maybe_similar(self.signatures[i], self.signatures[j], self.sizes[i], self.sizes[j])
            if allowed is not None:
                fits &= allowed(i, j)
            for x, y in zip(i[fits].tolist(), j[fits].tolist()):
                if forest.find(x) != forest.find(y) and accept(x, y):
                    forest.join(x, y)
                    joined.append((x, y))
        return joined

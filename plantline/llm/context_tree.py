"""Context-tree weighting over bytes.

Every byte is coded as eight binary decisions.  A decision has a node for each
depth of context, from none to ``DEPTH`` preceding bytes, and each node holds a
Krichevsky-Trofimov estimate of its bit.  A node's weighted probability is the
average of coding all its bits with its own estimate and of leaving them to the
nodes one byte deeper; the ratio of the two says how far the estimates of all
depths count in the final mixture.

Every context that occurs has its nodes, so the tree grows with the corpus.  It
can be weighed in branches: all nodes with the same ``SHARED`` nearest bytes of
context belong to one.  Only the crown, the nodes of shorter contexts and the
first of each branch, is common to all, and byte values bound its size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH = 5
SHARED = 2
_CACHE = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``DEPTH`` bytes before it, and the texts' lengths.

    The byte is the lowest of an unsigned integer, its context lies above, the
    nearest byte first.  A text begins in the context of line feeds.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    pad = b"\n" * DEPTH
    stream = np.frombuffer(b"".join([pad + t for t in texts]), np.uint8).astype(np.uint64)
    keys = stream.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] |= stream[:-back] << np.uint64(8 * back)
    within = np.ones(len(stream), bool)
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    within[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[within], lengths


def count(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often they occur."""
    if weights is not None:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    else:
        keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    total = np.diff(np.append(starts, len(keys))) if weights is None else np.add.reduceat(weights, starts) if len(keys) else weights
    return keys[starts], total


def node_keys(keys: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node of a byte's ``bit``-th decision (0 is the highest) at a context depth."""
    context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    path = (keys & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - bit)
    return (context << np.uint64(8) | path) << np.uint64(3) | np.uint64(depth)


def branch(keys: np.ndarray) -> np.ndarray:
    """The nearest bytes of context, which all deeper nodes of a branch share."""
    return (keys >> np.uint64(8)) & np.uint64((1 << 8 * SHARED) - 1)


def nodes(keys: np.ndarray, counts: np.ndarray, least_depth: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every node of the given grams with its zeros and ones."""
    found = []
    for depth in range(least_depth, DEPTH + 1):
        for bit in range(8):
            ones = (keys >> np.uint64(7 - bit)) & np.uint64(1)
            node, total = count(node_keys(keys, depth, bit) << np.uint64(1) | ones, counts)
            found.append((node, total))
    sides, totals = (np.concatenate(x) for x in zip(*found))
    keys, both = count(sides >> np.uint64(1), totals)
    _, ones = count(sides >> np.uint64(1), np.where(sides & np.uint64(1), totals, 0))
    return keys, both - ones, ones


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x >= 1/2 moved up by seven."""
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + i) for i in range(7))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class Scorer:
    """Ascending keys, each with a value from which the probability of a gram follows."""

    keys: np.ndarray
    values: np.ndarray
    cached: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """The logarithm of each text's probability."""
        keys, lengths = grams(texts)
        sums = np.concatenate([[0.0], np.cumsum(self._gram_log10(keys))])
        ends = np.cumsum(lengths)
        return sums[ends] - sums[ends - lengths]

    def _gram_log10(self, keys: np.ndarray) -> np.ndarray:
        """Look grams up in a cache of fixed size; work out those it lacks."""
        if self.cached is None:
            self.cached = empty_cache(), np.zeros(_CACHE, np.float32)
        held, values = self.cached
        slots = cache_slots(keys)
        out = values[slots].astype(float)
        missing = np.flatnonzero(held[slots] != keys)
        if len(missing):
            new, at = np.unique(keys[missing], return_inverse=True)
            found = self.work_out(new)
            out[missing] = found[at]
            # Of grams that share a slot, one is taken for both arrays.
            place, first = np.unique(cache_slots(new), return_index=True)
            held[place], values[place] = new[first], found[first]
        return out


def cache_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _SPREAD) >> np.uint64(64 - 21)


def empty_cache() -> np.ndarray:
    held = np.zeros(_CACHE, np.uint64)
    held[0] = 1  # the gram 0 belongs here and is not yet known; 1 belongs elsewhere
    return held


class Known(Scorer):
    """Grams with the logarithms of their probabilities; holds every gram it is asked for."""

    def work_out(self, keys: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.keys, keys)]


def _rarer(chance: np.ndarray) -> np.ndarray:
    """The probability of a one, or below zero that of a zero, whichever is smaller.

    Single precision keeps small numbers exact, but takes a chance close to one for
    certain, and its opposite then for impossible.
    """
    return np.where(chance > 0.5, chance - 1, chance).astype(np.float32)


class Tree(Scorer):
    """Nodes, each with the mixed probability, as ``_rarer`` gives it, when it is the deepest."""

    def work_out(self, keys: np.ndarray) -> np.ndarray:
        total = np.zeros(len(keys))
        for bit in range(8):
            rarer = np.full(len(keys), 0.5)
            open_ = np.arange(len(keys))
            for depth in range(DEPTH, -1, -1):
                node = node_keys(keys[open_], depth, bit)
                at = np.minimum(np.searchsorted(self.keys, node), max(len(self.keys) - 1, 0))
                hit = self.keys[at] == node if len(self.keys) else np.zeros(len(node), bool)
                rarer[open_[hit]] = self.values[at[hit]]
                open_ = open_[~hit]
            one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total += np.log10(np.where(one == (rarer > 0), abs(rarer), 1 - abs(rarer)))
        return total


def _depths(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(7)).astype(int)


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """The nodes above those of a depth."""
    path, context = keys >> np.uint64(3) & np.uint64(255), keys >> np.uint64(11)
    context &= np.uint64((1 << 8 * (depth - 1)) - 1)
    return (context << np.uint64(8) | path) << np.uint64(3) | np.uint64(depth - 1)


def _climb(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, top: int, weighted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weigh ascending nodes from the deepest up to depth ``top``.

    Returns their weighted probabilities, the share of each one's mixture that is
    left to deeper nodes, and the place of the node above.
    """
    depths, own = _depths(keys), _log_kt(zeros, ones)
    weighted = own.copy() if weighted is None else weighted.copy()
    left, above = np.zeros(len(keys)), np.full(len(keys), -1)
    for depth in range(DEPTH, top, -1):
        child = np.flatnonzero(depths == depth)
        above[child] = parent = np.searchsorted(keys, _shorter(keys[child], depth))
        inner = np.unique(parent)
        split = np.bincount(parent, weighted[child], len(keys))[inner]
        weighted[inner] = np.logaddexp(own[inner], split) - np.log(2)
        left[inner] = np.exp(split - np.log(2) - weighted[inner])
    return weighted, left, above


def _descend(keys: np.ndarray, estimate: np.ndarray, left: np.ndarray, above: np.ndarray, mixed: np.ndarray, rest: np.ndarray, top: int) -> None:
    """Fill in what the nodes above add to each node's mixture, and the share they leave it."""
    depths = _depths(keys)
    for depth in range(top + 1, DEPTH + 1):
        child = np.flatnonzero(depths == depth)
        parent = above[child]
        mixed[child] = mixed[parent] + rest[parent] * (1 - left[parent]) * estimate[parent]
        rest[child] = rest[parent] * left[parent]


@dataclass
class Crown:
    """First nodes of all branches, ascending, as ``_descend`` leaves them, and the tree of shorter contexts."""

    keys: np.ndarray
    mixed: np.ndarray
    rest: np.ndarray
    short: Tree


def branch_roots(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First nodes of the branches that the grams make up: key, zeros, ones, weighted probability."""
    found, zeros, ones = nodes(keys, counts, SHARED)
    weighted, _, _ = _climb(found, zeros, ones, SHARED)
    first = _depths(found) == SHARED
    return found[first], zeros[first], ones[first], weighted[first]


def join_branches(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> Crown:
    """The crown above the first nodes of all branches."""
    levels = [(keys, zeros, ones, weighted)]
    for depth in range(SHARED, 0, -1):
        keys, at = np.unique(_shorter(keys, depth), return_inverse=True)
        zeros, ones = (np.bincount(at, n, len(keys)) for n in (zeros, ones))
        levels.append((keys, zeros, ones, _log_kt(zeros, ones)))
    keys, zeros, ones, weighted = (np.concatenate(x) for x in zip(*levels))
    order = np.argsort(keys)
    keys, zeros, ones = keys[order], zeros[order], ones[order]
    _, left, above = _climb(keys, zeros, ones, 0, weighted[order])
    estimate, mixed, rest = (ones + 0.5) / (zeros + ones + 1), np.zeros(len(keys)), np.ones(len(keys))
    _descend(keys, estimate, left, above, mixed, rest, 0)
    first = _depths(keys) == SHARED
    return Crown(keys[first], mixed[first], rest[first], Tree(keys[~first], _rarer(mixed + rest * estimate)[~first]))


def grow(keys: np.ndarray, counts: np.ndarray, crown: Crown) -> Tree:
    """The tree of the branches that the grams make up, under the crown of all."""
    found, zeros, ones = nodes(keys, counts, SHARED)
    _, left, above = _climb(found, zeros, ones, SHARED)
    estimate, mixed, rest = (ones + 0.5) / (zeros + ones + 1), np.zeros(len(found)), np.ones(len(found))
    first = np.flatnonzero(_depths(found) == SHARED)
    at = np.searchsorted(crown.keys, found[first])
    mixed[first], rest[first] = crown.mixed[at], crown.rest[at]
    _descend(found, estimate, left, above, mixed, rest, SHARED)
    values = np.concatenate([_rarer(mixed + rest * estimate), crown.short.values])
    found = np.concatenate([found, crown.short.keys])
    order = np.argsort(found)
    return Tree(found[order], values[order])


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> Tree:
    """Weigh the depths of a tree given by all its nodes."""
    order = np.argsort(keys)
    keys, zeros, ones = keys[order], zeros[order], ones[order]
    _, left, above = _climb(keys, zeros, ones, 0)
    estimate, mixed, rest = (ones + 0.5) / (zeros + ones + 1), np.zeros(len(keys)), np.ones(len(keys))
    _descend(keys, estimate, left, above, mixed, rest, 0)
    return Tree(keys, _rarer(mixed + rest * estimate))

"""Re-Pair grammar compression of token ids, vectorised over whole blocks.

Each round counts all neighbouring pairs of a block, turns the most frequent
ones into nonterminals and replaces their occurrences from left to right.
Replacing many pairs per round instead of one keeps the number of passes small
and constant.  A coded block holds the rules, the number of ids every rule
expands to, and the remaining symbols; with the expansion lengths a slice of
ids can be decoded without expanding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<4sQIIQ")  # mark, ids, first nonterminal, rules, symbols
_MARK = b"RPR1"

ROUNDS = 4
RULES_PER_ROUND = 2048
LEAST_COUNT = 8


def compress(ids: np.ndarray, vocabulary: int, rounds: int = ROUNDS) -> bytes:
    """Code a block of ids below ``vocabulary``; any length, none included."""
    narrow = vocabulary + rounds * RULES_PER_ROUND <= 1 << 16
    kind, pair_kind, bits = (np.uint16, np.uint32, 16) if narrow else (np.uint32, np.uint64, 32)
    symbols = ids.astype(kind)
    left, right, lengths = [np.zeros(0, kind)], [np.zeros(0, kind)], np.ones(vocabulary, np.uint32)
    for _ in range(rounds):
        pairs = symbols[:-1].astype(pair_kind) << bits | symbols[1:]
        chosen = _frequent(pairs)
        if not len(chosen):
            break
        rule = _rule_of(chosen, symbols, bits)
        at = np.flatnonzero(rule >= 0)
        at = at[_every_other(at)]
        replaced = rule[at]
        used = np.flatnonzero(np.bincount(replaced, minlength=len(chosen)))
        symbol = np.zeros(len(chosen), kind)
        symbol[used] = np.arange(len(lengths), len(lengths) + len(used))
        symbols[at] = symbol[replaced]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        a, b = (chosen[used] >> bits).astype(kind), (chosen[used] & ((1 << bits) - 1)).astype(kind)
        left.append(a)
        right.append(b)
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
    rules = np.concatenate(left), np.concatenate(right)
    head = _HEADER.pack(_MARK, len(ids), vocabulary, len(rules[0]), len(symbols))
    return b"".join([head, bytes([bits]), rules[0].tobytes(), rules[1].tobytes(), lengths[vocabulary:].tobytes(), symbols.tobytes()])


def decompress(block: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a coded block, expanding only the symbols that cover them."""
    mark, n_ids, first, n_rules, n_symbols = _HEADER.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a coded block of token ids")
    kind = np.dtype("<u2") if block[_HEADER.size] == 16 else np.dtype("<u4")
    at = _HEADER.size + 1
    left = np.frombuffer(block, kind, n_rules, at)
    right = np.frombuffer(block, kind, n_rules, at := at + left.nbytes)
    lengths = np.frombuffer(block, "<u4", n_rules, at := at + right.nbytes)
    symbols = np.frombuffer(block, kind, n_symbols, at + lengths.nbytes)
    stop = n_ids if stop is None else min(stop, n_ids)
    skipped = 0
    if (start, stop) != (0, n_ids):
        ends = np.cumsum(np.concatenate([np.ones(first, np.uint32), lengths])[symbols], dtype=np.int64)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[a - 1]) if a else 0
        symbols = symbols[a:b]
    while len(big := np.flatnonzero(symbols >= first)):
        rule = symbols[big] - first
        symbols = np.repeat(symbols, np.where(symbols >= first, 2, 1))
        big = big + np.arange(len(big))
        symbols[big], symbols[big + 1] = left[rule], right[rule]
    return symbols[start - skipped : stop - skipped]


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """The most frequent pairs, in ascending order of their value."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero(counts >= LEAST_COUNT)
    if len(often) > RULES_PER_ROUND:
        often = often[np.argsort(-counts[often], kind="stable")[:RULES_PER_ROUND]]
    return np.sort(ordered[starts[often]])


def _rule_of(chosen: np.ndarray, symbols: np.ndarray, bits: int) -> np.ndarray:
    """Index into ``chosen`` of the pair at each position, or -1."""
    top = int(symbols.max()) + 1
    sides = []
    for side in (chosen >> bits, chosen & ((1 << bits) - 1)):
        # Symbols that no chosen pair has on this side share number 0.
        number = np.zeros(top, np.intp)
        distinct = np.unique(side)
        number[distinct] = np.arange(1, len(distinct) + 1)
        sides.append((number, number[side], len(distinct) + 1))
    (left, chosen_left, _), (right, chosen_right, width) = sides
    table = np.full((int(chosen_left.max()) + 1) * width, -1, np.int16)
    table[chosen_left * width + chosen_right] = np.arange(len(chosen))
    at = symbols.astype(np.intp)
    return table.take((left * width).take(at[:-1]) + right.take(at[1:]))


def _every_other(at: np.ndarray) -> np.ndarray:
    """Of directly neighbouring positions, the first, third and so on, so that replaced pairs do not overlap."""
    begins = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
    begin = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    return (np.arange(len(at)) - begin) % 2 == 0

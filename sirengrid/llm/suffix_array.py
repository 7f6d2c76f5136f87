"""Suffix arrays of numpy arrays by induced sorting, and the prefixes that neighbours share.

A suffix is smaller (S) or larger (L) than the one after it.  The leftmost S suffix
of each run is sorted first, by the text up to the next one; where such texts are
equal, the array of their names is sorted in the same way.  From these, one pass
over the buckets of first symbols induces the order of all L suffixes, and one pass
back that of all S suffixes.
"""

from __future__ import annotations

import numpy as np

# Texts of few different symbols are induced a whole bucket at a time.
_FEW_SYMBOLS = 1000


def _smaller_than_next(symbols: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last counts as such."""
    n = len(symbols)
    step = np.sign(np.diff(symbols))
    place = np.where(step != 0, np.arange(n - 1), n - 1)
    change = np.minimum.accumulate(place[::-1])[::-1]  # where the run of equal symbols ends
    return np.append(np.append(step, 1)[change] > 0, True)


def _by_bucket(places: np.ndarray, symbols: np.ndarray, queues: list[list[np.ndarray]]) -> None:
    """Append places to the queues of their symbols, in order."""
    if not len(places):
        return
    own = symbols[places]
    order = np.argsort(own, kind="stable")
    places, own = places[order], own[order]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    for symbol, a, b in zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(own)]):
        queues[symbol].append(places[a:b])


def _fill(queue: list[np.ndarray], wanted: np.ndarray, symbols: np.ndarray, symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Complete a bucket with what its own members induce in it; also return what they induce elsewhere."""
    members, elsewhere = list(queue), []
    wave = np.concatenate([np.empty(0, np.int64), *queue])
    while len(wave):
        before = wave[wave > 0] - 1
        before = before[wanted[before]]
        own = symbols[before] == symbol
        elsewhere.append(before[~own])
        wave = before[own]
        members.append(wave)
    return np.concatenate([np.empty(0, np.int64), *members]), np.concatenate([np.empty(0, np.int64), *elsewhere])


def _induce_buckets(symbols: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    size = int(symbols.max()) + 1
    seeds, larger = [[] for _ in range(size)], [[] for _ in range(size)]
    _by_bucket(first, symbols, seeds)
    left = []
    for symbol in range(size):
        members, induced = _fill(larger[symbol], ~smaller, symbols, symbol)
        left.append(members)
        _by_bucket(induced, symbols, larger)
        for seed in seeds[symbol]:
            before = seed[seed > 0] - 1
            _by_bucket(before[~smaller[before]], symbols, larger)
    found, right = [[] for _ in range(size)], []
    found[symbols[-1]].append(np.array([len(symbols) - 1]))
    for symbol in reversed(range(size)):
        members, induced = _fill(found[symbol], smaller, symbols, symbol)
        right.append(members)
        _by_bucket(induced, symbols, found)
        before = left[symbol][::-1]
        before = before[before > 0] - 1
        _by_bucket(before[smaller[before]], symbols, found)
    return np.concatenate([part for a, b in zip(left, reversed(right)) for part in (a, b[::-1])])


def _induce_singly(symbols: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    size, ends = len(symbols), np.cumsum(np.bincount(symbols))
    # The symbol before each place if a suffix of the wanted type starts there, else -1; ``size`` marks a gap.
    larger_before, smaller_before = np.full((2, size + 1), -1)
    larger_before[1:size] = np.where(smaller[:-1], -1, symbols[:-1])
    smaller_before[1:size] = np.where(smaller[:-1], symbols[:-1], -1)
    array = np.full(size, size)
    order = np.argsort(symbols[first], kind="stable")
    own = symbols[first][order]
    from_end = np.searchsorted(own, own, side="right") - np.arange(len(own))
    array[ends[own] - from_end] = first[order]
    array, before = array.tolist(), larger_before.tolist()
    heads = [0, *ends[:-1].tolist()]
    for place in array:  # grows as it is read
        symbol = before[place]
        if symbol >= 0:
            array[heads[symbol]] = place - 1
            heads[symbol] += 1
    before, tails = smaller_before.tolist(), (ends - 1).tolist()
    for k in range(size - 1, -1, -1):
        place = array[k]
        symbol = before[place]
        if symbol >= 0:
            array[tails[symbol]] = place - 1
            tails[symbol] -= 1
    return np.array(array, dtype=np.int64)


def _names(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Number the texts from each leftmost S suffix to the next in their order; equal texts share a number."""
    length = np.diff(leftmost, append=leftmost[-1]) + 1
    names = np.zeros(len(leftmost), dtype=np.int64)
    wide = 2 * (int(symbols.max()) + 1)
    tied, k = np.arange(len(leftmost)), 0
    while len(tied):
        place = leftmost[tied] + k
        # Of two equal symbols, the one of an L suffix comes first.
        value = names[tied] * wide + 2 * symbols[place].astype(np.int64) + smaller[place]
        order = np.argsort(value, kind="stable")
        tied, value = tied[order], value[order]
        fresh = np.append(True, value[1:] != value[:-1])
        group, start = names[tied], np.flatnonzero(fresh)
        first_of_group = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(tied)), 0))
        own_start = np.repeat(start, np.diff(np.append(start, len(tied))))
        names[tied] = group + own_start - first_of_group
        k += 1
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone & (length[tied] > k)]
    used = np.zeros(len(leftmost), dtype=np.int64)
    used[names] = 1
    return (np.cumsum(used) - 1)[names]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in their order.  The last symbol has to be the only 0."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    induce = _induce_buckets if symbols.max() < _FEW_SYMBOLS else _induce_singly
    smaller = _smaller_than_next(symbols)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    names = _names(symbols, smaller, leftmost)
    order = np.argsort(names) if names.max() + 1 == len(names) else suffix_array(names)
    return induce(symbols, smaller, leftmost[order])


def shares_prefix(symbols: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has ``length`` symbols in common with the one before it in the array.

    ``symbols`` are below 2**16.  The common prefixes are permuted into text order, where each is at most one symbol
    shorter than the one before it.  So they are measured at every few places, and elsewhere only
    where that leaves the answer open.
    """
    before = np.full(len(symbols), -1)
    before[array[1:]] = array[:-1]
    padded = np.append(symbols, np.zeros(2 * length + 8, symbols.dtype)).astype(np.uint64)
    fours = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)

    def common(places: np.ndarray, known: np.ndarray, limit: int) -> np.ndarray:
        """Extend the known common prefixes, up to ``limit`` symbols or a little more."""
        found = known.copy()
        active = np.flatnonzero(before[places] >= 0)
        for step, words in ((4, fours), (1, padded)):
            left = active
            while len(left):
                left = left[found[left] < limit]
                a, b = places[left] + found[left], before[places[left]] + found[left]
                left = left[words[a] == words[b]]
                found[left] += step
        return found

    stride = max(1, length // 8)
    marks = np.arange(0, len(symbols), stride)
    at_marks = common(marks, np.zeros(len(marks), np.int64), length + stride)
    least = np.maximum(np.repeat(at_marks, stride)[: len(symbols)] - np.arange(len(symbols)) % stride, 0)
    open_places = np.flatnonzero((least < length) & (before >= 0))
    for ahead in (length - 1, length // 2, length // 3, length // 4):  # most differ at one of these
        open_places = open_places[padded[open_places + ahead] == padded[before[open_places] + ahead]]
    least[open_places] = common(open_places, least[open_places], length)
    return least >= length

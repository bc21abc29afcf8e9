"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

All steps handle many suffixes at once: a bucket of suffixes with one first byte is complete when
its turn comes, so it can be passed on as a whole.
"""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; behind the text stands a smallest end."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    changes = np.flatnonzero(step)
    return step[changes[np.searchsorted(changes, np.arange(len(text)))]] > 0


def _grouped(items: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``items`` grouped by first byte, in their order; their place in the group; group sizes."""
    first = text[items]
    order = np.argsort(first, kind="stable")
    sizes = np.bincount(first, minlength=256)
    place = np.arange(len(items)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return items[order], place, sizes


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of ``seeds``, the leftmost rising ones of each slope.

    Falling suffixes follow from smaller ones to their right, bucket by bucket upwards; rising
    ones from larger ones, downwards.
    """
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    result = np.empty(len(text), dtype=np.int32)
    grouped, _, seed_sizes = _grouped(seeds, text)
    seed_ends = np.cumsum(seed_sizes)

    heads = starts.copy()

    def fall(items: np.ndarray) -> None:
        before = items[items > 0] - 1
        before = before[~rising[before]]
        if len(before):
            found, place, n = _grouped(before, text)
            result[heads[text[found]] + place] = found
            heads[:] += n

    fall(np.array([len(text)]))
    for c in np.flatnonzero(sizes):
        done = starts[c]
        while done < heads[c]:
            done, new = heads[c], result[done : heads[c]]
            fall(new)
        fall(grouped[seed_ends[c] - seed_sizes[c] : seed_ends[c]])

    tails = ends.copy()

    def rise(items: np.ndarray) -> None:
        before = items[items > 0] - 1
        before = before[rising[before]]
        if len(before):
            found, place, n = _grouped(before, text)
            result[tails[text[found]] - 1 - place] = found
            tails[:] -= n

    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c]
        while done > tails[c]:
            done, new = tails[c], result[tails[c] : done][::-1]
            rise(new)
        rise(result[starts[c] : heads[c]][::-1])
    return result


def _rank_seeds(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Seeds in the order of the first ``depth`` bytes, at least, of their suffixes.

    ``order`` has the suffixes by the substring up to the next seed. Equal substrings get one
    name; the names of a seed and its followers are then ranked together, twice as many each time.
    """
    number = np.full(len(text), -1, dtype=np.int32)
    number[seeds] = np.arange(len(seeds))
    by_substring = number[order]
    by_substring = by_substring[by_substring >= 0]
    # The last substring runs to the end of the text and equals no other.
    length = np.append(np.diff(seeds), len(text) - seeds[-1])
    one, two = by_substring[:-1], by_substring[1:]
    same = (length[one] == length[two]) & (one != len(seeds) - 1) & (two != len(seeds) - 1)
    at = np.flatnonzero(same)
    offset = 0
    while len(at):
        a, b = seeds[one[at]] + offset, seeds[two[at]] + offset
        differ = text[a] != text[b]
        same[at[differ]] = False
        offset += 1
        at = at[~differ & (length[one[at]] >= offset)]
    rank = np.empty(len(seeds), dtype=np.int64)
    rank[by_substring] = np.append(0, np.cumsum(~same))
    names, span = int(rank.max()) + 1, 1
    while names < len(seeds) and span < len(seeds) and (seeds[span:] - seeds[:-span]).min() < depth:
        follower = np.zeros(len(seeds), dtype=np.int64)
        follower[:-span] = rank[span:] + 1
        rank = np.unique(rank * (names + 1) + follower, return_inverse=True)[1]
        names, span = int(rank.max()) + 1, 2 * span
    return seeds[np.argsort(rank, kind="stable")]


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of a byte array in ascending order.

    With ``depth``, suffixes that agree in that many first bytes may stand in any order.
    """
    if len(text) < 2:
        return np.arange(len(text))
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) > 1:
        seeds = _rank_seeds(text, seeds, _induce(text, rising, seeds), len(text) if depth is None else depth)
    return _induce(text, rising, seeds)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it, in suffix order.

    In text order the length falls by at most one from one suffix to the next, and by exactly one
    if both suffixes continue one match to the left. Only the others are compared, eight bytes at
    a time.
    """
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64)
    before = np.full(n, -1, dtype=np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n, dtype=np.int32)
    goes_on = (at > 0) & (before > 0)
    goes_on[1:] &= (text[:-1] == text[before[1:] - 1]) & (before[:-1] == before[1:] - 1)
    fresh = np.flatnonzero(~goes_on)
    words = np.append(text, np.zeros(16, dtype=np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    length = np.zeros(n, dtype=np.int32)
    active = fresh[before[fresh] >= 0]
    room = n - np.maximum(active, before[active])
    done = np.zeros(len(active), dtype=np.int64)
    while len(active):
        differ = words[active + done] ^ words[before[active] + done]
        equal = np.full(len(active), 8)
        some = differ != 0
        lowest = differ[some] & (~differ[some] + np.uint64(1))
        equal[some] = np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        done = np.minimum(done + equal, room)
        length[active] = done
        on = ~some & (done < room)
        active, room, done = active[on], room[on], done[on]
    last = np.maximum.accumulate(np.where(goes_on, 0, at))
    return np.maximum(length[last] - (at - last), 0)[suffixes]

"""Suffix arrays and common prefixes of bytes in numpy."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out |= padded[k: k + len(data)] << np.uint64(56 - 8 * k)
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` sorted by what follows, to at least ``depth`` bytes (Larsson-Sadakane).

    A first sort looks at eight bytes. Each round then doubles that length: a suffix still tied with
    others is sorted by the rank of the suffix that many bytes further on. Suffixes alone in their group
    are final and not touched again.
    """
    n = len(data)
    first = words_at(data)
    order = np.argsort(first, kind="stable")
    opens = np.ones(n, bool)
    opens[1:] = first[order[1:]] != first[order[:-1]]
    rank = np.zeros(n + 1, np.int64)  # the rank after the end is the lowest
    known = 8
    while True:
        group = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
        rank[order] = group + 1
        tied = ~opens
        tied[:-1] |= ~opens[1:]
        places = np.flatnonzero(tied)
        if known >= depth or not len(places):
            return order
        members = order[places]
        further = rank[np.minimum(members + known, n)]
        resorted = np.lexsort((further, group[places]))
        members, further = members[resorted], further[resorted]
        order[places] = members
        opens[places[1:]] |= (further[1:] != further[:-1])
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in ``order`` (Kasai's lemma).

    Going on by one byte in the data shortens a common prefix by one, unless the bytes before the two
    suffixes differ. Only there are prefixes measured, eight bytes at a time and up to ``depth``, which
    must exceed the longest common prefix that matters.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = before < 1
    fresh[0] = True
    inner = np.flatnonzero(~fresh)
    fresh[inner] = (data[inner - 1] != data[before[inner] - 1]) | (before[inner - 1] != before[inner] - 1)
    measured = np.flatnonzero(fresh & (before >= 0))
    words = np.concatenate([words_at(data), np.zeros(1, np.uint64)])
    length = np.zeros(n, np.int64)
    active = measured
    for done in range(0, depth, 8):
        a, b = active + done, before[active] + done
        inside = (a < n) & (b < n)
        different = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = inside & (different == 0)
        stopped = active[~same]
        # Equal leading bytes of the first word that differs.
        rest = different[~same]
        equal = np.zeros(len(rest), np.int64)
        for k in range(1, 8):
            equal += (rest >> np.uint64(64 - 8 * k)) == 0
        length[stopped] = done + np.where(inside[~same], equal, 0)
        active = active[same]
        length[active] = done + 8
        if not len(active):
            break
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    length = np.maximum(length[source] - (at - source), 0)
    room = n - np.maximum(at, before)
    return np.where(before >= 0, np.minimum(length, room), 0)[order]

"""Simple-8b coding of token ids in numpy: as many ids in each 64-bit word as their widths allow.

The top four bits of a word are its selector, which says how many ids share the other 60 bits.
Selector 0 is the escape: the word holds a place in a list of values that need over 60 bits. A
sequence always starts with a new word. For each block of ``BLOCK`` words the ids before it are
kept, so that any block can be decoded alone and all of them at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Ids in a word by selector, and the bits of each.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)


def _ids_per_word(ids: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each place, the selector of a word that starts there; ``room`` is the ids up to its sequence's end."""
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    selector = np.where(ids >> np.uint64(60) > 0, 0, 1).astype(np.uint8)
    widest = {1: bits}  # by count: the widest of so many ids from a place on
    for number in range(2, len(COUNTS)):
        count = int(COUNTS[number])
        if count > len(ids):
            break
        half = min(c for c in widest if 2 * c >= count)
        known = widest[half]
        last = count - half
        widest[count] = np.maximum(known[: len(ids) - count + 1], known[last : last + len(ids) - count + 1])
        fits = (widest[count] <= WIDTHS[number]) & (room[: len(ids) - count + 1] >= count)
        if not (widest[count] <= WIDTHS[number]).any():
            break  # more ids of fewer bits can't fit either
        selector[: len(fits)][fits] = number
    return selector


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the sequences that ``ids`` holds one after another, the words of each, and escaped values."""
    ids = ids.astype(np.uint64)
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(len(ids))
    selector = _ids_per_word(ids, room)
    step, starts, place = COUNTS[selector].tolist(), [], 0
    while place < len(step):
        starts.append(place)
        place += step[place]
    starts = np.fromiter(starts, np.int64, len(starts))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number in np.unique(chosen).tolist():
        at = np.flatnonzero(chosen == number)
        if number == 0:
            escapes = ids[starts[at]]
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        own, of = words[at], starts[at]
        for k in range(COUNTS[number]):
            own |= ids[of + k] << np.uint64(k * WIDTHS[number])
        words[at] = own
    per_sequence = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
    return words, per_sequence, escapes if (chosen == 0).any() else np.empty(0, np.uint64)


def block_starts(words: np.ndarray) -> np.ndarray:
    """Ids before each block of a sequence's words."""
    counts = COUNTS[(words >> np.uint64(60)).astype(np.int64)]
    return (np.cumsum(counts) - counts)[::BLOCK]


def decode(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of whole blocks: their ``words``, the words of each block, and where its ids go."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    place = before + np.repeat(starts - before[np.cumsum(lengths) - lengths], lengths)
    ids = np.empty(int(counts.sum()), np.uint64)
    for number in np.flatnonzero(np.bincount(selector)).tolist():
        at = np.flatnonzero(selector == number)
        own, to = words[at], place[at]
        mask = np.uint64((1 << int(WIDTHS[number])) - 1)
        for k in range(COUNTS[number]):
            ids[to + k] = own >> np.uint64(k * WIDTHS[number]) & mask
        if number == 0:
            ids[to] = escapes[ids[to].astype(np.int64)]
    return ids


def block_lengths(words: np.ndarray) -> np.ndarray:
    """Words of each block of sequences that have so many ``words``."""
    blocks = -(-words // BLOCK)
    lengths = np.full(blocks.sum(), BLOCK, np.int64)
    lengths[np.cumsum(blocks)[words > 0] - 1] = (words - (blocks - 1) * BLOCK)[words > 0]
    return lengths

"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that no
neighbouring word extends, at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long.

Runs are found by the last place where each part of a text ended before. The suffix automaton of the
words has a state for each set of parts that end at the same places; a path of suffix links leads
from a text read so far through all its endings, longest first. Reading one more word sets the last
place of every state on that path. The path consists of few segments with one last place each, kept
as in a link-cut tree: an access gathers the path and splits off what hung below it. Where a
segment's longest part is at least as long as the way from its last place to the new one, the two
occurrences touch or overlap, which makes a square; it is extended to a run as words follow.

A run repeats each three words in a row at least three times, so only stretches of such triples are
searched. That leaves out nearly all of ordinary prose and can't hide a run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import map_column, texts

MIN_PERIODS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link and longest part, and the state of each beginning of ``words``."""
    links, lengths, edges = [-1], [0], [{}]
    last, ends = 0, []
    for word in words:
        new = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        edges.append({})
        state = last
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new
            state = links[state]
        if state >= 0:
            after = edges[state][word]
            if lengths[state] + 1 == lengths[after]:
                links[new] = after
            else:
                clone = len(links)
                links.append(links[after])
                lengths.append(lengths[state] + 1)
                edges.append(edges[after].copy())
                links[after] = links[new] = clone
                while state >= 0 and edges[state].get(word) == after:
                    edges[state][word] = clone
                    state = links[state]
        last = new
        ends.append(new)
    return links, lengths, ends


class LastEnds:
    """Where the parts of each automaton state ended last, as paths of a link-cut tree.

    States with the same last end form a path of suffix links. Each path is a splay tree ordered by
    depth; ``parent`` of its root is the state above the path, and ``end`` of its root is the last
    end of all its states.
    """

    def __init__(self, links: list[int]):
        states = len(links)
        self.parent = links.copy()
        self.upper = [-1] * states
        self.lower = [-1] * states
        self.end = [-1] * states

    def splay(self, x: int) -> None:
        """Make state ``x`` the root of its path's tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            y = parent[x]
            if y < 0 or (upper[y] != x and lower[y] != x):
                return
            z = parent[y]
            inner = z >= 0 and (upper[z] == y or lower[z] == y)
            if inner and (upper[z] == y) == (upper[y] == x):
                self.rotate(y)
            elif inner:
                self.rotate(x)
            self.rotate(x)

    def rotate(self, x: int) -> None:
        """Lift ``x`` above its parent; a new root takes over the path's last end."""
        parent, upper, lower = self.parent, self.upper, self.lower
        y = parent[x]
        z = parent[y]
        if upper[y] == x:
            moved = upper[y] = lower[x]
            lower[x] = y
        else:
            moved = lower[y] = upper[x]
            upper[x] = y
        if moved >= 0:
            parent[moved] = y
        parent[y] = x
        parent[x] = z
        if z >= 0 and upper[z] == y:
            upper[z] = x
        elif z >= 0 and lower[z] == y:
            lower[z] = x
        else:
            self.end[x] = self.end[y]

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Set the last end of ``state`` and all above it; returns the segments met: deepest state and last end before."""
        parent, lower, ends = self.parent, self.lower, self.end
        met = []
        below, x = -1, state
        while x >= 0:
            self.splay(x)
            met.append((x, ends[x]))
            if lower[x] >= 0:
                ends[lower[x]] = ends[x]  # split off, with the last end it had
            lower[x] = below
            below, x = x, parent[x]
        ends[below] = end
        return met


def squares_extended(words: Sequence[int]) -> list[Run]:
    """All stretches of at least two periods that no neighbouring word extends."""
    links, lengths, states = suffix_automaton(words)
    last_ends = LastEnds(links)
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(states):
        for deepest, before in last_ends.access(state, end):
            period, length = end - before, lengths[deepest]
            if before >= 0 and length >= period:
                found[end + 1 - length - period, period] = end + 1
    return [(start, end - start, period) for (start, period), end in found.items()]


def stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Where runs may be: stretches in which each three words in a row occur at least three times."""
    if len(words) < MIN_WORDS:
        return []
    _, pairs = np.unique(words[:-1] * (int(words.max()) + 1) + words[1:], return_inverse=True)
    _, triples, counts = np.unique(pairs[:-1] * (int(words.max()) + 1) + words[2:], return_inverse=True, return_counts=True)
    marks = np.concatenate([[False], counts[triples] >= MIN_PERIODS - 1, [False]])
    edges = np.flatnonzero(marks[1:] != marks[:-1]).reshape(-1, 2)
    return [(a, b + 2) for a, b in edges.tolist() if b + 2 - a >= MIN_WORDS]


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a text's word numbers, by start, then period."""
    runs = []
    for start, end in stretches(words):
        found = squares_extended(words[start:end].tolist())
        runs += [(start + a, n, period) for a, n, period in found if n >= max(MIN_WORDS, MIN_PERIODS * period)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


class WordNumbers(dict):
    """A number for each word of a batch of texts."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def collapse_runs(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, the ``runs`` of each whole text, and the text ``collapsed``: with the first period of each run.

    Words are what ASCII white space separates, numbered from 0; ``collapsed`` has one space between
    words. A run has ``start``, ``length`` and ``period`` in words; runs may overlap, and a word goes
    if any run holds it after the run's first period. A NULL text, or one without words, has no runs
    and collapses to an empty text. A text is held by one worker, with about 500 bytes for each word of a
    stretch that may have runs.
    """

    def collapsed(column: pa.Array) -> list[pa.Array]:
        numbers = WordNumbers()
        all_runs, kept_texts = [], []
        for text in column.to_pylist():
            words = text.split()
            runs = runs_of(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            if runs:
                stays = np.ones(len(words), bool)
                for start, length, period in runs:
                    stays[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(stays)]
            all_runs.append([{"start": a, "length": n, "period": q} for a, n, q in runs])
            kept_texts.append(b" ".join(words))
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return [pa.array(all_runs, pa.list_(run)), pa.array(kept_texts, pa.binary())]

    whole = texts(documents).select(F.struct(*keep).alias("kept"), F.col("text").cast("binary").alias("text"))
    fields = "runs array<struct<start long, length long, period long>>, collapsed binary"
    made = map_column(whole, "text", fields, collapsed, keep=("kept",))
    return made.select("kept.*", "runs", F.col("collapsed").cast("string").alias("collapsed"))

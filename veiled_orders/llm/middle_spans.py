"""Fill-in-the-middle training texts: a text's middle is moved behind its end, between markers.

Where a text is cut is drawn in characters, but texts are stored as UTF-8 bytes. To find the cuts,
a text is divided into chunks whose borders depend on the bytes before them alone, so that passages
shared by many texts are divided alike. How many characters begin in a chunk is counted once for
each distinct chunk that a worker meets; sums of these counts tell which chunk holds a cut, and only
that chunk is searched. A chunk may begin or end inside a character, which belongs to the chunk with
its first byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import map_column, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)

#: A border depends on this many bytes before it, a power of two.
WINDOW = 32
#: Mean length of a chunk in bytes, a power of two.
CHUNK_BYTES = 2048
#: Bytes of chunks that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 64 << 20
#: Bytes hashed at a time.
SLICE = 1 << 20

#: A random number for each byte value.
_NOISE = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)


def borders(data: np.ndarray) -> np.ndarray:
    """Where ``data`` is cut: after each window of bytes whose rolling hash is a multiple of the chunk length.

    The hash of a window is the sum of its bytes' numbers, each shifted by its distance from the end,
    built by doubling the window.
    """
    found = []
    for start in range(0, len(data), SLICE):
        sums = _NOISE[data[max(0, start - WINDOW + 1) : start + SLICE]]
        width = 1
        while width < WINDOW:
            if len(sums) <= width:
                return np.concatenate([*found, np.empty(0, np.int64)])
            sums = sums[width:] + (sums[:-width] << np.uint32(width))
            width *= 2
        # The oldest byte left its mark in the high bits only, so these decide.
        cuts = np.flatnonzero((sums >> np.uint32(32 - CHUNK_BYTES.bit_length() + 1)) == 0)
        found.append(cuts + max(start, WINDOW - 1) + 1)
    return np.concatenate([*found, np.empty(0, np.int64)])


def first_bytes(chunk: bytes) -> np.ndarray:
    """Which bytes of ``chunk`` begin a character."""
    return (np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80


class ChunkCounts(dict):
    """How many characters begin in each chunk, by the chunk's bytes."""

    def __init__(self):
        super().__init__()
        self.size = 0

    def __missing__(self, chunk: bytes) -> int:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        self.size += len(chunk)
        count = self[chunk] = int(np.count_nonzero(first_bytes(chunk)))
        return count


@lru_cache(maxsize=1)
def chunk_counts() -> ChunkCounts:
    """The table of this worker process; it lives on between tasks."""
    return ChunkCounts()


class Chunks:
    """One text's bytes in chunks, with the number of characters before each."""

    def __init__(self, data: bytes, counts: ChunkCounts):
        edges = [0, *borders(np.frombuffer(data, np.uint8)).tolist()]
        if edges[-1] < len(data):
            edges.append(len(data))
        self.data, self.edges = data, edges
        self.before = np.cumsum([0, *[counts[data[a:b]] for a, b in zip(edges, edges[1:])]])

    @property
    def characters(self) -> int:
        return int(self.before[-1])

    def byte_of(self, characters: int) -> int:
        """Where the text's first ``characters`` characters end."""
        if characters == self.characters:
            return len(self.data)
        chunk = int(np.searchsorted(self.before, characters, side="right")) - 1
        start, end = self.edges[chunk], self.edges[chunk + 1]
        return start + int(np.flatnonzero(first_bytes(self.data[start:end]))[characters - self.before[chunk]])


def draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers of 32 bits for each ``key``, the same in every run with this ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(
    documents: DataFrame, key: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``keep`` columns beside each whole text with its middle moved behind its end.

    ``form`` says how ``output`` is built: ``psm`` has prefix, suffix and middle, each after its
    marker; ``spm`` has suffix, prefix and middle; ``plain`` is the text as it was, for about
    ``plain_percent`` in 100 texts and all that are empty or hold a marker. ``n`` is the text's
    characters, ``prefix_chars`` and ``middle_chars`` those of its parts, NULL if plain. Both cuts
    are drawn from ``key`` and ``seed``, each place being as likely. A NULL text counts as empty,
    and a NULL key draws as one empty key.
    """
    first, second, plain, order = draws(F.col(key), seed)
    form = F.when(plain % 100 >= 100 - plain_percent, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    marked = [F.contains("text", F.lit(marker)) for marker in MARKERS]
    form = F.when((F.col("text") == "") | marked[0] | marked[1] | marked[2], "plain").otherwise(form)
    drawn = texts(documents).select(
        F.struct(*keep).alias("kept"), F.struct(F.col("text").cast("binary").alias("text"), form.alias("form"), first.alias("first"), second.alias("second")).alias("drawn")
    )

    def moved(column: pa.Array) -> list[pa.Array]:
        counts = chunk_counts()
        rows = []
        for data, form, first, second in zip(*[part.to_pylist() for part in column.flatten()]):
            text = Chunks(data, counts)
            n = text.characters
            if form == "plain":
                rows.append((n, form, None, None, data))
                continue
            low, high = sorted((first % (n + 1), second % (n + 1)))
            a, b = text.byte_of(low), text.byte_of(high)
            before, after = b"<P>" + data[:a], b"<S>" + data[b:]
            parts = (before, after) if form == "psm" else (after, before)
            rows.append((n, form, low, high - low, b"".join([*parts, b"<M>", data[a:b]])))
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        return [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 5, types)]

    fields = "n long, form string, prefix_chars long, middle_chars long, output binary"
    made = map_column(drawn, "drawn", fields, moved, keep=("kept",))
    return made.select("kept.*", "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`move_middles` made ``output`` of."""
    parts = F.split(output, "|".join(MARKERS), -1)  # the first is empty, as a marker stands first
    moved = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(moved)

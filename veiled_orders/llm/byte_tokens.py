"""Byte-level BPE ids of whole texts, encoding each distinct word once per worker.

In a byte-level vocabulary no token holds a space anywhere but at its start, or inside a run of
white space. A text may therefore be cut before every single space that stands between two
non-space characters, and the ids of the parts, each with its space, joined in order are the
ids of the whole text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from veiled_orders.llm.batches import map_column, texts, worker_table

#: Words a worker remembers before it starts afresh; bounds its memory to about 200 MB.
REMEMBERED_WORDS = 700_000

#: What the pre-tokenizer of byte-level vocabularies cuts text into.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: White space other than the space and the line feed.
_RARE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def words_of(text: str) -> list[str]:
    """``text`` cut at its lone spaces, which are dropped; every part but the first had one before it."""
    if (
        "  " in text
        or " \n" in text
        or "\n " in text
        or text[:1] == " "
        or text[-1:] == " "
        or any(c in text for c in _RARE_SPACE)
    ):
        return _LONE_SPACE.split(text)
    return text.split(" ")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    A byte is written as the character of its code if that is printable, else as one from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(byte if byte in plain else next(others)): byte for byte in range(256)}


def pair_merger(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """``tokenizer`` for ordinary text, in the library that merges single words fastest.

    It merges by ascending id, which is the order of merges in byte-level vocabularies.
    """
    letters, special = byte_letters(), {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
    return tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """A word's ids, as little-endian unsigned integers of ``width`` bytes, with the space before the word.

    Words with special strings or rare white space go to the tokenizers library whole.
    """

    def __init__(self, tokenizer_path: str, width: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.merger = pair_merger(self.tokenizer)
        self.code = {2: "H", 4: "I"}[width]
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([*special, f"[{''.join(_RARE_SPACE)}]"]))

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def packed(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word.isalpha() or not self.whole.search(word):
            ids = self.pack(self.merger.encode_ordinary(" " + word))
        else:
            ids = self.packed(" " + word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        first, *rest = words_of(text)
        return self.packed(first) + b"".join(map(self.__getitem__, rest))


def word_ids(tokenizer_path: str, width: int = 4) -> WordIds:
    """The table of this worker process."""
    return worker_table(f"ids of {width} bytes, {tokenizer_path}", lambda: WordIds(tokenizer_path, width))


def encode(documents: DataFrame, tokenizer_path: str, end_id: int, keep: tuple[str, ...] = ("doc_id",), width: int = 4) -> DataFrame:
    """``keep`` columns and ``ids``: each whole text's ids and ``end_id``, as packed integers of ``width`` bytes.

    Two bytes are enough for vocabularies of up to 65,536 ids and halve what is stored and shuffled;
    :func:`widened` turns them into the usual four.

    The ids are those of the tokenizers library without added special tokens. A NULL or empty
    text has the end id alone. ``tokenizer_path`` must exist on every executor.
    """

    def ids(column: pa.Array) -> list[pa.Array]:
        table = word_ids(tokenizer_path, width)
        end = table.pack([end_id])
        return [pa.array([table.of_text(text) + end for text in column.to_pylist()], pa.binary())]

    return map_column(texts(documents), "text", "ids binary", ids, keep)


def widened(rows: DataFrame, column: str = "ids") -> DataFrame:
    """``rows`` with the packed 16-bit ids of ``column`` as 32-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            ids = batch.column(at).cast(pa.large_binary())
            _, offsets, data = ids.buffers()
            ends = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1]
            wide = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view("<u2").astype("<u4")
            places = pa.py_buffer(((ends - ends[0]) * 2).astype(np.int64))
            made = pa.Array.from_buffers(pa.large_binary(), len(ids), [ids.is_valid().buffers()[1], places, pa.py_buffer(wide)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], made.cast(pa.binary()), *batch.columns[at + 1 :]], schema=batch.schema)

    return rows.mapInArrow(run, rows.schema)

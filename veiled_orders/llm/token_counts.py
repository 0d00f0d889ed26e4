"""Token counts of whole texts by byte-pair merging that never makes token ids.

A word's tokens are its initial symbols less the merges it goes through. The symbols form a
linked list, and a heap yields the adjacent pair of the lowest rank until no pair has one.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import map_column, texts

#: Words a worker remembers before it starts afresh; bounds its memory to about 80 MB.
REMEMBERED_WORDS = 500_000
#: Separators that Python counts as white space and Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")


def merges_of(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many merges ``symbols`` go through; ``ranks`` has a pair's rank and the symbol it becomes."""
    symbols = [*symbols, -1]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    heap = [(ranks[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges, end = 0, len(symbols) - 1
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        found = ranks.get((symbols[i], symbols[j])) if j <= end else None
        if found is None or found[0] != rank:
            continue  # one of the two has merged meanwhile
        merges += 1
        symbols[i], symbols[j] = found[1], -1
        after[i] = k = after[j]
        after[j] = end + 1
        before[k] = i
        for left, right in ((before[i], i), (i, k)):
            if left >= 0 and (pair := ranks.get((symbols[left], symbols[right]))):
                heapq.heappush(heap, (pair[0], left))
    return merges


class WordCounts(dict):
    """Tokens of each word without white space, for a lower-casing vocabulary with word ends."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        kinds = [n["type"] for n in tokenizer["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("expected a BPE vocabulary of composed, lower-cased words")
        ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {(ids[a], ids[b]): (rank, ids[a.removesuffix(self.end) + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.split = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in tokenizer["added_tokens"]) + ")")
        # A byte is written as the character of its code if that is printable, else as one from 256 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        letters = [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]
        self.inner = [ids[letter] for letter in letters]
        self.last = [ids[letter + self.end] for letter in letters]

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        tokens = 0
        for number, part in enumerate(self.special.split(word)):
            if number % 2:
                tokens += 1  # a special string is one token
                continue
            # A capital sigma has one lower-case form here, wherever it stands.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.split.findall(lowered):
                data = piece.encode()
                symbols = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
                tokens += len(symbols) - merges_of(symbols, self.ranks)
        self[word] = tokens
        return tokens

    def of_text(self, text: str) -> int:
        words = _WHITE_SPACE.split(text) if any(c in text for c in _SEPARATORS) else text.split()
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_counts(tokenizer_path: str) -> WordCounts:
    """The table of this worker process; it lives on between tasks."""
    return WordCounts(tokenizer_path)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, a row per document.

    Counts are those of the tokenizers library without added special tokens; a special string
    inside a text is one token. A NULL or empty text has none. ``tokenizer_path`` must exist on
    every executor.
    """

    def counts(column: pa.Array) -> list[pa.Array]:
        table = word_counts(tokenizer_path)
        return [pa.array(map(table.of_text, column.to_pylist()), pa.int64())]

    sized = texts(documents).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_column(sized, "text", "n_tokens long", counts, keep=("doc_id", "n_bytes"))

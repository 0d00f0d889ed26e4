"""SentencePiece ids of whole texts through a table of distinct words, and texts from ids.

The library writes every space as a marker and, with a vocabulary whose pieces hold markers only
at their start, never joins symbols across the start of a marker run. A text is therefore cut
before each run, each distinct marked word is segmented once per worker, and the ids are joined
back in the order of the words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from veiled_orders.llm.batches import map_column, texts

#: Words a worker remembers before it starts afresh; bounds its memory to about 100 MB.
REMEMBERED_WORDS = 400_000
MARKER = "▁"
_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


@lru_cache(maxsize=1)
def _processor(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


class MarkedWordIds(dict):
    """The ids of a marked word, as 32-bit integers; the key lacks the word's first marker."""

    def __init__(self, model_path: str):
        super().__init__()
        self.processor = _processor(model_path)
        for number in range(self.processor.get_piece_size()):
            if MARKER in self.processor.id_to_piece(number).lstrip(MARKER):
                raise ValueError("pieces of this vocabulary cross word markers; texts can't be cut there")
        if self.processor.encode("a") == self.processor.encode("  a ") or self.processor.encode("ﬁ") == self.processor.encode("fi"):
            raise ValueError("this model rewrites texts before segmentation; words can't be taken one by one")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        # encode() adds the first marker, except to nothing
        found = self.processor.encode(word) if word else [self.processor.piece_to_id(MARKER)]
        ids = self[word] = np.array(found, np.int32).tobytes()
        return ids

    def of_text(self, text: str) -> bytes:
        if not text:
            return b""
        if text[0] == " " or "  " in text or MARKER in text:
            words = [run[1:] for run in _MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def marked_word_ids(model_path: str) -> MarkedWordIds:
    """The table of this worker process; it lives on between tasks."""
    return MarkedWordIds(model_path)


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's piece ids and the end id, as the library gives them.

    No sampling, no begin id. A NULL or empty text has the end id alone. ``model_path`` must
    exist on every executor.
    """

    def ids(column: pa.Array) -> list[pa.Array]:
        table = marked_word_ids(model_path)
        end = np.array([table.processor.eos_id()], np.int32).tobytes()
        packed = [table.of_text(text) + end for text in column.to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return map_column(texts(documents), "text", "ids array<int>", ids)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the text that the library makes of each row's ``ids``.

    NULL ids decode to an empty text.
    """

    def decoded(column: pa.Array) -> list[pa.Array]:
        processor = _processor(model_path)
        return [pa.array([processor.decode(ids.as_py() or []) for ids in column], pa.string())]

    return map_column(encoded, "ids", "decoded string", decoded, keep=("doc_id", "ids"))

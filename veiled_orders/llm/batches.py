"""Arrow batches of texts through a Python function, and stable row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Columns = Sequence[pa.Array]
Table = TypeVar("Table")

_worker_table: dict[str, Any] = {}


def worker_table(name: str, make: Callable[[], Table]) -> Table:
    """The table ``name`` of this worker process, which lives on between tasks.

    A worker keeps one table at a time: that of the next operator takes the last one's place, so
    memory doesn't grow along a pipeline.
    """
    if name not in _worker_table:
        _worker_table.clear()
        _worker_table[name] = make()
    return _worker_table[name]


def free_worker_table() -> None:
    """Drop the table that an earlier operator left in this worker process."""
    _worker_table.clear()


def map_column(
    rows: DataFrame, column: str, fields: str, function: Callable[[pa.Array], Columns], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``keep`` columns of ``rows`` beside the columns that ``function`` makes of each batch of ``column``.

    ``fields`` declares the new columns ("n long, ids binary"); one output row per input row.
    """
    made = T._parse_datatype_string(fields)
    schema = T.StructType([rows.schema[c] for c in keep] + made.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *function(batch.column(len(keep)))], names=names)

    return rows.select(*keep, F.col(column).alias("__input")).mapInArrow(run, schema)


def texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with NULL texts made empty."""
    return documents.withColumn(text, F.coalesce(F.col(text), F.lit("")))

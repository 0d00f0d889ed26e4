"""Free-text presence flags, which replace review text in the de-identified layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veiled_orders.functions._col import ColumnOrName, as_col


def has_text(c: ColumnOrName) -> Column:
    """False for NULL, '' or only U+0020 spaces, else true; never NULL.

    Spark's ``trim`` removes U+0020 only, so a tab, a line break or a no-break space counts
    as text.
    """
    return F.coalesce(F.trim(as_col(c)) != F.lit(""), F.lit(False))

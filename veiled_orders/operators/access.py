"""Role-based row filtering of published data.

A grant is a ``(role_name, granted_value)`` row: the role may see rows whose filtered column
equals the value exactly; ``*`` grants every row (NULL keys included); a NULL value grants
nothing; no grant means no rows. This filters what is published to a role; it is not an access
barrier against someone who holds the Spark session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_ROWS = "*"


def visible_rows(df: DataFrame, grants: DataFrame, role: str, column: str) -> DataFrame:
    """Rows of ``df`` that ``role`` is granted, each kept as often as it occurs in ``df``.

    Whether the role holds ``*`` is a single boolean read from the grants (one small job);
    with it the rows pass unfiltered, otherwise granted values are applied as a left semi
    equi-join, so repeated grants never repeat rows and the planner sizes the grant side itself.
    """
    values = (
        grants.where(F.col("role_name") == F.lit(role))
        .select(F.col("granted_value").alias("_granted"))
        .where(F.col("_granted").isNotNull())
        .distinct()
    )
    if values.where(F.col("_granted") == ALL_ROWS).limit(1).count() > 0:
        return df
    return df.join(values, F.col(column) == F.col("_granted"), "left_semi")

"""Value bands: an exact number becomes a coarse labelled range.

The first matching test wins and NULL maps to NULL. Labels are exact output strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from veiled_orders.functions._col import ColumnOrName, as_col


@dataclass(frozen=True)
class Band:
    """A labelled partition of a numeric column.

    ``tests`` are ``(operator, bound, label)`` tried in order; operator is one of ``<``, ``<=``,
    ``==``, ``>=`` or ``between`` (``bound`` then is an inclusive ``(low, high)`` pair).
    ``otherwise`` labels every non-NULL value no test matched.
    """

    name: str
    tests: tuple[tuple[str, object, str], ...]
    otherwise: str

    def __call__(self, c: ColumnOrName) -> Column:
        col = as_col(c)
        expr = F.when(col.isNull(), F.lit(None).cast("string"))
        for op, bound, label in self.tests:
            expr = expr.when(_test(col, op, bound), F.lit(label))
        return expr.otherwise(F.lit(self.otherwise))

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, _, label in self.tests) + (self.otherwise,)


def _test(col: Column, op: str, bound: object) -> Column:
    if op == "<":
        return col < bound
    if op == "<=":
        return col <= bound
    if op == "==":
        return col == bound
    if op == ">=":
        return col >= bound
    if op == "between":
        low, high = bound
        return col.between(low, high)
    raise ValueError(f"unknown band operator: {op}")


# Product weight in grams: <500 very_light, <2000 light, <5000 medium, <15000 heavy, else very_heavy.
PRODUCT_WEIGHT_RANGE = Band(
    "product_weight_range",
    (("<", 500, "very_light"), ("<", 2000, "light"), ("<", 5000, "medium"), ("<", 15000, "heavy")),
    "very_heavy",
)

# Delivery days (negatives fall in the first band): <=3, <=7, <=15, <=30, else 30+.
DELIVERY_TIME_RANGE = Band(
    "delivery_time_range",
    (("<=", 3, "0-3_days"), ("<=", 7, "4-7_days"), ("<=", 15, "8-15_days"), ("<=", 30, "16-30_days")),
    "30+_days",
)

# Item price (negatives fall in the first band): <50, <100, <250, <500, <1000, else 1000+.
PRICE_RANGE = Band(
    "price_range",
    (
        ("<", 50, "0-49"),
        ("<", 100, "50-99"),
        ("<", 250, "100-249"),
        ("<", 500, "250-499"),
        ("<", 1000, "500-999"),
    ),
    "1000+",
)

# Freight value: <20, <50, <100, else 100+.
FREIGHT_RANGE = Band(
    "freight_range",
    (("<", 20, "0-19"), ("<", 50, "20-49"), ("<", 100, "50-99")),
    "100+",
)

# Payment value: the same cuts and labels as the item price.
PAYMENT_VALUE_RANGE = Band("payment_value_range", PRICE_RANGE.tests, PRICE_RANGE.otherwise)

# Instalments: 1, 2-3, 4-6, 7-12; anything else (13 and more, but also 0 and negatives) is 13+.
INSTALLMENT_RANGE = Band(
    "installment_range",
    (
        ("==", 1, "single_payment"),
        ("between", (2, 3), "2-3_installments"),
        ("between", (4, 6), "4-6_installments"),
        ("between", (7, 12), "7-12_installments"),
    ),
    "13+_installments",
)

# Review score, not checked against 1 to 5: <=2 negative, 3 neutral, >=4 positive.
REVIEW_SENTIMENT = Band(
    "review_sentiment_category",
    (("<=", 2, "negative"), ("==", 3, "neutral")),
    "positive",
)

"""Banding of numeric values into codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard rater age-band codes: each code is the lowest age of its band.
AGE_BAND_CODES = [1, 18, 25, 35, 45, 50, 56]


def age_band(age: Column | str) -> Column:
    """Age in years to its band code; NULL or non-positive ages give NULL."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull() | (a <= 0), F.lit(None).cast("int"))
    for code in reversed(AGE_BAND_CODES[1:]):
        expr = expr.when(a >= code, F.lit(code))
    return expr.otherwise(F.lit(AGE_BAND_CODES[0]))

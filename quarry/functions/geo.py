"""Map projections as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half the circumference of the Web Mercator world square, in metres.
MERCATOR_HALF_WORLD = 20037508.34


def mercator_x(lon: Column) -> Column:
    """Web Mercator x in metres from longitude in degrees."""
    return lon * MERCATOR_HALF_WORLD / 180.0


def mercator_y(lat: Column) -> Column:
    """Web Mercator y in metres from latitude in degrees."""
    return F.ln(F.tan((F.lit(90.0) + lat) * math.pi / 360.0)) * MERCATOR_HALF_WORLD / math.pi

"""Exact money conversion.

Amounts arrive as integer cents.  Dividing a ``bigint`` by 100 in Spark gives
a double, which loses cents above 2**53; casting to a decimal first keeps the
division exact (1199 -> 11.99, -5 -> -0.05, NULL -> NULL).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of every dollar amount derived from one cents value.
MONEY = "decimal(16,2)"


def cents_to_dollars(col: "Column | str") -> Column:
    """Integer cents to exact dollars as ``decimal(16,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)

"""Column expressions shared by the operators."""

from ordermart.functions.money import cents_to_dollars, MONEY
from ordermart.functions.keys import surrogate_key, SURROGATE_NULL
from ordermart.functions.dates import to_day, month_start, week_start

__all__ = [
    "cents_to_dollars",
    "MONEY",
    "surrogate_key",
    "SURROGATE_NULL",
    "to_day",
    "month_start",
    "week_start",
]

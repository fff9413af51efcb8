"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from rentwise.functions.dates import days_between, month_key, previous_month_bounds
from rentwise.functions.money import MONEY, divide_half_up, money_sum
from rentwise.functions.text import capitalize_first, full_name

__all__ = [
    "MONEY",
    "capitalize_first",
    "days_between",
    "divide_half_up",
    "full_name",
    "money_sum",
    "month_key",
    "previous_month_bounds",
]

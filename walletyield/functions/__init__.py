"""Column expressions shared by the operators."""

from walletyield.functions.columns import (
    compound_daily_rate,
    event_date,
    event_time,
    month_start,
    movement_type,
    null_safe_match,
    rate_date,
)

__all__ = [
    "compound_daily_rate",
    "event_date",
    "event_time",
    "month_start",
    "movement_type",
    "null_safe_match",
    "rate_date",
]

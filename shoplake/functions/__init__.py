"""Column expressions shared by the jobs: text, time, money and band rules."""

from shoplake.functions.expressions import (
    band_by_threshold,
    calendar_parts,
    cents,
    completed,
    customer_tier,
    elapsed_days_exact,
    elapsed_minutes_exact,
    elapsed_minutes_whole_seconds,
    normalize_text,
    parse_timestamp,
    round_quotient,
    safe_divide,
    truncate_to_period,
    valid_email,
)

__all__ = [
    "band_by_threshold", "calendar_parts", "cents", "completed", "customer_tier",
    "elapsed_days_exact", "elapsed_minutes_exact", "elapsed_minutes_whole_seconds",
    "normalize_text", "parse_timestamp", "round_quotient", "safe_divide",
    "truncate_to_period", "valid_email",
]

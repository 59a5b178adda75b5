"""Column rules, each a native Spark expression (no Python UDF)."""

from .numeric import clamp_negative_amount, margin_to_decimal, order_total, profit_margin
from .temporal import (audit_timestamps, change_window_start, iso_date_text, iso_format,
                       iso_timestamp_text, round_to_second)
from .text import (category_title, normalize_email, normalize_status, null_to_text, phone_digits,
                   phone_format, state_upper, status_lower, strip_blanks)

__all__ = [
    "audit_timestamps", "category_title", "change_window_start", "clamp_negative_amount",
    "iso_date_text", "iso_format", "iso_timestamp_text", "margin_to_decimal", "normalize_email",
    "normalize_status", "null_to_text", "order_total", "phone_digits", "phone_format",
    "profit_margin", "round_to_second", "state_upper", "status_lower", "strip_blanks",
]

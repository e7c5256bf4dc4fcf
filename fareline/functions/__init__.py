"""Column expressions: everything here builds a native Spark ``Column``; nothing runs in Python per row."""

from fareline.functions.scalars import (
    duration_hours, duration_minutes, file_month, fill_default, format_measure,
    from_epoch_millis, month_start, ratio, round_money, surrogate_key, timestamp_text,
    to_epoch_millis, to_money, trip_category, vendor_name, yn_to_boolean,
)

__all__ = [
    "duration_hours", "duration_minutes", "file_month", "fill_default", "format_measure",
    "from_epoch_millis", "month_start", "ratio", "round_money", "surrogate_key",
    "timestamp_text", "to_epoch_millis", "to_money", "trip_category", "vendor_name",
    "yn_to_boolean",
]

"""Column expressions shared by the parse step and the reports."""

from viewtally.functions.columns import (
    address_host,
    clean_guid_text,
    date_prefix,
    datetime_text,
    epoch_seconds,
    event_day,
    has_valid_date_prefix,
    hour_bucket,
    hour_of_day,
    is_exact_datetime,
    is_valid_number,
    number_or_zero,
    normalize_category,
    site_name,
    split_log_fields,
    week_start,
)

__all__ = [
    "address_host",
    "clean_guid_text",
    "date_prefix",
    "datetime_text",
    "epoch_seconds",
    "event_day",
    "has_valid_date_prefix",
    "hour_bucket",
    "hour_of_day",
    "is_exact_datetime",
    "is_valid_number",
    "number_or_zero",
    "normalize_category",
    "site_name",
    "split_log_fields",
    "week_start",
]

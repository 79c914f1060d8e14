"""Readers: named Parquet tables, the stored page-view table, the outside
demographic feed and raw collector log files."""

from viewtally.sources.feed import FeedSchemaError, read_demographic_feed, validate_feed_schema
from viewtally.sources.logs import MissingSliceError, read_log_lines, select_devices
from viewtally.sources.tables import read_page_view_store, read_table, table_path

__all__ = [
    "FeedSchemaError",
    "MissingSliceError",
    "read_demographic_feed",
    "read_log_lines",
    "read_page_view_store",
    "read_table",
    "select_devices",
    "table_path",
    "validate_feed_schema",
]

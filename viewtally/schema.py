"""Schemas, log layouts and published report definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEVICES = ("PC", "MB")

# One page view as stored, without the slice columns.
PAGE_VIEW_FIELDS = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("browser", T.IntegerType()),
        T.StructField("os", T.IntegerType()),
        T.StructField("loc", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("guid", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

# The stored page-view table: the fields plus the slice (device, arrival day).
# Slice columns are strings; an explicit schema stops partition discovery from
# turning log_date into a DATE.
PAGE_VIEW = T.StructType(
    PAGE_VIEW_FIELDS.fields
    + [
        T.StructField("device", T.StringType()),
        T.StructField("log_date", T.StringType()),
    ]
)

PAGE_VIEW_COLUMNS = [f.name for f in PAGE_VIEW.fields]
SLICE_COLUMNS = ["device", "log_date"]

# Columns the demographic feed must carry, with the Spark types accepted.
DEMOGRAPHIC_REQUIRED = {
    "dt": (T.StringType, T.BinaryType),
    "guid": (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    "age": (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    "gender": (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
}


@dataclass(frozen=True)
class LogLayout:
    """0-based positions of the used fields in one device's raw log line."""

    device: str
    min_fields: int
    time: int
    browser: int
    os: int
    loc: int
    domain: int
    path: int
    guid: int
    category: int
    clean_guid: bool


# Field positions of the two collectors' tab-separated lines.  Desktop lines
# need 24 fields, mobile lines 23; desktop guids may carry ']' characters.
PC_LAYOUT = LogLayout("PC", 24, 0, 2, 4, 7, 8, 11, 13, 23, clean_guid=True)
MB_LAYOUT = LogLayout("MB", 23, 0, 2, 4, 7, 8, 9, 11, 17, clean_guid=False)
LAYOUTS = {"PC": PC_LAYOUT, "MB": MB_LAYOUT}


@dataclass(frozen=True)
class ReportTable:
    """A published report: its name in the long form and its own table."""

    report: str
    table: str
    dim_column: str | None  # dimension column in the report's own shape
    per_device: bool


# The seven published tables, keyed by every column except user and view.
OVERVIEW = ReportTable("overview", "overview", None, True)
BROWSER = ReportTable("browser", "browser_analysis", "browser_id", True)
OS = ReportTable("os", "os_analysis", "os_id", True)
TIME_FRAME = ReportTable("time_frame", "time_frame_analysis", "frame_id", True)
LOCATION = ReportTable("location", "location_analysis", "loc_id", False)
AGE = ReportTable("age", "age_analysis", "age", True)
GENDER = ReportTable("gender", "gender_analysis", "gender", True)

TRAFFIC_TABLES = (OVERVIEW, BROWSER, OS, TIME_FRAME, LOCATION)
AUDIENCE_TABLES = (AGE, GENDER)
ALL_TABLES = TRAFFIC_TABLES + AUDIENCE_TABLES
TABLES_BY_REPORT = {t.report: t for t in ALL_TABLES}

# Long form shared by every published table: one row per
# (report, time, dim_id, device); dim_id is NULL for the overview and device is
# NULL for the cross-device location report.
PUBLISHED = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("dim_id", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("user", T.LongType()),
        T.StructField("view", T.LongType()),
    ]
)
PUBLISHED_KEY = ["report", "time", "dim_id", "device"]
PUBLISHED_COLUMNS = [f.name for f in PUBLISHED.fields]

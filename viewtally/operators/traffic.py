"""Traffic reports over page views: views and exact distinct visitors.

``extra`` names further grouping columns placed before the measures; the
daily jobs pass ``log_date`` to compute many arrival days in one pass.

Each report groups by event time sliced as text (hour bucket or event day),
one dimension and the device.  The reports accept any page-view DataFrame:
one arrival day, several, or the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions import event_day, hour_bucket, hour_of_day, normalize_category
from viewtally.operators.measures import count_by


def traffic_overview(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per calendar hour (first 13 characters of time) and device."""
    return count_by(pv, [hour_bucket(F.col("time")).alias("time"), "device", *extra])


def traffic_by_browser(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per event day, browser code and device."""
    return count_by(
        pv, [event_day(F.col("time")).alias("time"), F.col("browser").alias("browser_id"), "device", *extra]
    )


def traffic_by_os(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per event day, operating-system code and device."""
    return count_by(pv, [event_day(F.col("time")).alias("time"), F.col("os").alias("os_id"), "device", *extra])


def traffic_by_time_frame(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per event day, hour of day and device; an unreadable hour is NULL."""
    return count_by(
        pv, [event_day(F.col("time")).alias("time"), hour_of_day(F.col("time")).alias("frame_id"), "device", *extra]
    )


def known_location(pv: DataFrame) -> DataFrame:
    """Rows with a known location; -1 is unknown, 0 (unparsed) stays."""
    return pv.filter(F.col("loc") != -1)


def traffic_by_location(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per event day and known location over both devices together: a visitor
    seen at one location on both devices is one user."""
    return count_by(known_location(pv), [event_day(F.col("time")).alias("time"), F.col("loc").alias("loc_id"), *extra])


def location_by_device(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """The per-device split of the location report."""
    return count_by(
        known_location(pv), [event_day(F.col("time")).alias("time"), F.col("loc").alias("loc_id"), "device", *extra]
    )


def traffic_by_browser_os(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    return count_by(
        pv,
        [
            event_day(F.col("time")).alias("time"),
            F.col("browser").alias("browser_id"),
            F.col("os").alias("os_id"),
            "device",
            *extra,
        ],
    )


def traffic_by_category(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    """Per event day, site section (trimmed, lower-cased) and device."""
    return count_by(
        pv, [event_day(F.col("time")).alias("time"), normalize_category(F.col("category")).alias("category"), "device", *extra]
    )


def traffic_by_domain(pv: DataFrame, extra: tuple = ()) -> DataFrame:
    return count_by(pv, [event_day(F.col("time")).alias("time"), "domain", "device", *extra])


# Reference SQL (DuckDB) over a ``page_views`` view, one per report above.
TRAFFIC_OVERVIEW_SQL = """
SELECT substr(time, 1, 13) AS time, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2
"""

TRAFFIC_BY_BROWSER_SQL = """
SELECT split_part(time, ' ', 1) AS time, browser AS browser_id, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3
"""

TRAFFIC_BY_OS_SQL = """
SELECT split_part(time, ' ', 1) AS time, os AS os_id, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3
"""

TRAFFIC_BY_TIME_FRAME_SQL = """
SELECT split_part(time, ' ', 1) AS time,
       CASE WHEN regexp_full_match(trim(substr(time, 12, 2)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(substr(time, 12, 2)) AS INTEGER) END AS frame_id,
       device, count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3
"""

TRAFFIC_BY_LOCATION_SQL = """
SELECT split_part(time, ' ', 1) AS time, loc AS loc_id,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views WHERE loc <> -1 GROUP BY 1, 2
"""

LOCATION_BY_DEVICE_SQL = """
SELECT split_part(time, ' ', 1) AS time, loc AS loc_id, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views WHERE loc <> -1 GROUP BY 1, 2, 3
"""

TRAFFIC_BY_BROWSER_OS_SQL = """
SELECT split_part(time, ' ', 1) AS time, browser AS browser_id, os AS os_id, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3, 4
"""

TRAFFIC_BY_CATEGORY_SQL = """
SELECT split_part(time, ' ', 1) AS time,
       lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3
"""

TRAFFIC_BY_DOMAIN_SQL = """
SELECT split_part(time, ' ', 1) AS time, domain, device,
       count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views GROUP BY 1, 2, 3
"""

"""Raw collector lines to page-view rows, and the line-quality reports.

One projection handles both devices: each output column picks its field by
the line's device, so a mixed day of desktop and mobile lines is one scan and
one plan, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.functions import address_host, clean_guid_text, event_day, is_valid_number, number_or_zero, split_log_fields
from viewtally.schema import LAYOUTS, PAGE_VIEW_FIELDS


# The field of a line, on both devices, with the address of the page that led to the view.
REFERRER = 10


def _by_device(device: Column, pick) -> Column:
    expr = None
    for name, layout in LAYOUTS.items():
        value = pick(layout)
        expr = F.when(device == name, value) if expr is None else expr.when(device == name, value)
    return expr


def _field(fields: Column, device: Column, attr: str) -> Column:
    return _by_device(device, lambda layout: F.get(fields, getattr(layout, attr)))


def _guid_text(fields: Column, device: Column) -> Column:
    def pick(layout):
        raw = F.get(fields, layout.guid)
        return clean_guid_text(raw) if layout.clean_guid else raw

    return _by_device(device, pick)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (the split line) and ``_kept`` (passes the field count).

    The split is produced by a one-element explode: a generator is a barrier
    that filters on derived columns cannot be pushed through, so Catalyst
    cannot inline the split into every field reference and each line is
    split once.
    """
    fields = split_log_fields(F.col("value"))
    min_fields = _by_device(F.col("device"), lambda layout: F.lit(layout.min_fields))
    return lines.select("*", F.explode(F.array(fields)).alias("_fields")).withColumn(
        "_kept", F.coalesce(F.size("_fields") >= min_fields, F.lit(False))
    )


def _parsed_columns(fields: Column, device: Column) -> list[Column]:
    return [
        _field(fields, device, "time").alias("time"),
        number_or_zero(_field(fields, device, "browser"), "int").alias("browser"),
        number_or_zero(_field(fields, device, "os"), "int").alias("os"),
        number_or_zero(_field(fields, device, "loc"), "int").alias("loc"),
        _field(fields, device, "domain").alias("domain"),
        _field(fields, device, "path").alias("path"),
        number_or_zero(_guid_text(fields, device), "bigint").alias("guid"),
        _field(fields, device, "category").alias("category"),
    ]


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse raw lines (``device``, ``value`` and any columns in ``keep``).

    Lines with too few fields (after trailing empty fields are dropped) are
    removed.  Numbers that do not parse become 0 and the row stays.  Text is
    never trimmed or case-folded.
    """
    keep = keep or []
    staged = with_fields(lines).filter(F.col("_kept"))
    fields, device = F.col("_fields"), F.col("device")
    return staged.select(
        *keep,
        *([] if "device" in keep else ["device"]),
        *_parsed_columns(fields, device),
    )


def parse_with_referrer(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``referrer_domain``, the host of the page that led to the view; NULL if there is none."""
    fields, device = F.col("_fields"), F.col("device")
    host = address_host(F.get(fields, F.lit(REFERRER)))
    return with_fields(lines).filter("_kept").select("device", *_parsed_columns(fields, device), host.alias("referrer_domain"))


def line_guids(lines: DataFrame) -> DataFrame:
    """``lines`` with the visitor id at its place in the line, whether or not the line
    has enough fields for a page view; 0 if there is none."""
    guid = number_or_zero(_guid_text(F.col("_fields"), F.col("device")), "bigint")
    return with_fields(lines).withColumn("guid", guid).drop("_fields", "_kept")


def traffic_by_referrer(lines: DataFrame) -> DataFrame:
    """Views per event day and host of the page that led to them, both devices together.

    Counts the lines that become page views.  A referrer without a host, as of typed-in
    addresses, counts under NULL.
    """
    kept = with_fields(lines).filter("_kept")
    day, referrer = event_day(F.get("_fields", F.lit(0))), F.get("_fields", F.lit(REFERRER))
    return kept.groupBy(day.alias("time"), address_host(referrer).alias("referrer_domain")).agg(F.count(F.lit(1)).alias("view"))


def to_page_views(parsed: DataFrame) -> DataFrame:
    """Parsed lines in the stored page-view shape."""
    return parsed.select(*[f.name for f in PAGE_VIEW_FIELDS.fields], "device", "log_date")


def line_checks(lines: DataFrame) -> DataFrame:
    """Per line: whether it is kept and whether a kept line needed a fallback.

    ``_bad_number`` is true when browser, os, loc or guid text is not a valid
    number (desktop guids judged after ']' is removed); a valid 0 is fine.
    """
    staged = with_fields(lines)
    fields, device = F.col("_fields"), F.col("device")
    bad = ~(
        is_valid_number(_field(fields, device, "browser"), "int")
        & is_valid_number(_field(fields, device, "os"), "int")
        & is_valid_number(_field(fields, device, "loc"), "int")
        & is_valid_number(_guid_text(fields, device), "bigint")
    )
    return staged.withColumn("_bad_number", F.col("_kept") & bad).drop("_fields")


QUARANTINE = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "line_no" else T.StringType())
        for name in ("file_path", "line_no", "reason", "value", "device", "log_date")
    ]
)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines ingest drops (``too_few_fields``) or keeps with a number fallback
    (``bad_number``), with the line exactly as stored."""
    checked = line_checks(lines)
    reason = F.when(~F.col("_kept"), F.lit("too_few_fields")).when(
        F.col("_bad_number"), F.lit("bad_number")
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_no", "device", "log_date", "reason", "value")
    )


def ingest_quality(lines: DataFrame) -> DataFrame:
    """Per device and arrival day: files, lines, kept, dropped and kept lines
    with a number fallback.  One aggregation over one scan."""
    checked = line_checks(lines)
    return (
        checked.groupBy("device", "log_date")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_kept")).alias("kept"),
            F.count_if(F.col("_bad_number")).alias("bad_number"),
        )
        .select(
            "device",
            "log_date",
            "files",
            "lines",
            "kept",
            (F.col("lines") - F.col("kept")).alias("dropped"),
            "bad_number",
        )
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines whose exact bytes occur more than once per device.

    Grouping is on the text itself, so no hash collision can merge two lines;
    map-side partial aggregation collapses copies before the shuffle.
    """
    return (
        lines.groupBy("device", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
        .filter(F.col("copies") >= 2)
        .select("device", "value", "copies", "files")
    )


def _duck_digit_map() -> tuple[str, str]:
    from viewtally.functions.columns import _digit_translation

    return _digit_translation()


def _parse_sql() -> str:
    src, dst = _duck_digit_map()

    def num(text: str, sql_type: str) -> str:
        return (
            f"coalesce(CASE WHEN regexp_full_match({text}, '[+-]?\\p{{Nd}}+') "
            f"THEN TRY_CAST(translate({text}, '{src}', '{dst}') AS {sql_type}) END, 0)"
        )

    def pick(pc: int, mb: int) -> str:
        return f"CASE WHEN device = 'PC' THEN f[{pc + 1}] ELSE f[{mb + 1}] END"

    guid = "CASE WHEN device = 'PC' THEN replace(f[14], ']', '') ELSE f[12] END"
    return f"""
SELECT file_path, line_no, device, log_date, f[1] AS time,
       {num('f[3]', 'INTEGER')} AS browser,
       {num('f[5]', 'INTEGER')} AS os,
       {num('f[8]', 'INTEGER')} AS loc,
       f[9] AS domain,
       {pick(11, 9)} AS path,
       {num(guid, 'BIGINT')} AS guid,
       {pick(23, 17)} AS category
FROM (SELECT *, string_split(rtrim(regexp_replace(value, '\\r$', ''), chr(9)), chr(9)) AS f
      FROM raw_log_lines) t
WHERE len(f) >= CASE WHEN device = 'PC' THEN 24 ELSE 23 END
"""


# Reference SQL (DuckDB) for parsing the raw_log_lines table.  The digit map
# (every non-ASCII decimal digit to its ASCII value) is built from Unicode data.
PARSE_RAW_LOGS_SQL = _parse_sql()

DUPLICATE_LOG_LINES_SQL = """
SELECT device, value, count(*) AS copies, count(DISTINCT file_path) AS files
FROM raw_log_lines GROUP BY device, value HAVING count(*) >= 2
"""

TRAFFIC_BY_REFERRER_SQL = """
SELECT split_part(f[1], ' ', 1) AS time,
       CASE WHEN regexp_matches(f[11], '^[A-Za-z][A-Za-z0-9+.-]*://')
            THEN nullif(lower(regexp_replace(regexp_replace(
                 regexp_extract(substr(f[11], strpos(f[11], '://') + 3), '^[^/?#]*'), '^.*@', ''), ':[0-9]*$', '')), '')
       END AS referrer_domain, count(*) AS "view"
FROM (SELECT *, string_split(rtrim(regexp_replace(value, '\\r$', ''), chr(9)), chr(9)) AS f
      FROM referrer_log_lines) t
WHERE len(f) >= CASE WHEN device = 'PC' THEN 24 ELSE 23 END
GROUP BY 1, 2
"""

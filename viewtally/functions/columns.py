"""Column expressions: log field splitting, lenient numbers and time slicing.

Time is kept as text throughout.  Reports slice it by character position, so a
malformed time forms its own group instead of failing the job; only the
calendar and session queries parse it, and they drop what does not parse.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign followed by decimal digits of any script.
_NUMBER_TEXT = r"\A[+-]?\p{Nd}+\z"

# yyyy-MM-dd followed by a space, and the exact date-time form.
_DATE_THEN_SPACE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} "
_EXACT_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII decimal digit and the ASCII digit of equal value.

    Derived from the Unicode database rather than listed: all code points of
    category Nd outside 0-9.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _ascii_digits(c: Column) -> Column:
    src, dst = _digit_translation()
    return F.translate(c, src, dst)


def is_valid_number(c: Column, sql_type: str = "int") -> Column:
    """True when the text is a sign and digits that fit ``sql_type``.

    Spaces, empty text, decimals, exponents and overflow are not numbers.  A
    bare cast would trim spaces, hence the pattern guard.
    """
    return F.coalesce(
        c.rlike(_NUMBER_TEXT) & _ascii_digits(c).try_cast(sql_type).isNotNull(),
        F.lit(False),
    )


def number_or_zero(c: Column, sql_type: str = "int") -> Column:
    """Parse a lenient integer; anything that is not a number becomes 0."""
    parsed = F.when(c.rlike(_NUMBER_TEXT), _ascii_digits(c).try_cast(sql_type))
    return F.coalesce(parsed, F.lit(0).cast(sql_type))


def clean_guid_text(c: Column) -> Column:
    """Desktop guids arrive with stray ']' characters; remove every one."""
    return F.replace(c, F.lit("]"), F.lit(""))


def split_log_fields(value: Column) -> Column:
    """Split a raw line into fields.

    One trailing carriage return (CRLF files) and then every trailing tab are
    removed first, so trailing empty fields never count towards the field
    count.  The text is otherwise kept byte for byte.
    """
    no_cr = F.regexp_replace(value, "\r\\z", "")
    return F.split(F.rtrim(no_cr, F.lit("\t")), "\t")


def event_day(time: Column) -> Column:
    """The text before the first space, or all of it when there is none."""
    return F.substring_index(time, " ", 1)


def hour_bucket(time: Column) -> Column:
    """The first 13 characters, normally ``yyyy-MM-dd HH``."""
    return F.substring(time, 1, 13)


def hour_of_day(time: Column) -> Column:
    """Characters 12-13 as an integer, spaces around ignored; NULL otherwise.

    The value is not range-checked, so hour 99 stays 99.
    """
    text = F.trim(F.substring(time, 12, 2))
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def date_prefix(time: Column) -> Column:
    return F.substring(time, 1, 10)


def has_valid_date_prefix(time: Column) -> Column:
    """The text starts with a real calendar date ``yyyy-MM-dd`` and a space."""
    return F.coalesce(
        time.rlike(_DATE_THEN_SPACE)
        & F.try_to_date(date_prefix(time), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def is_exact_datetime(time: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and clock time."""
    return F.coalesce(
        time.rlike(_EXACT_DATETIME)
        & F.try_to_date(date_prefix(time), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def epoch_seconds(time: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of an exact date-time, as a local
    time with no zone.  Integer arithmetic, so the session zone and daylight
    saving never shift a gap.  Only meaningful where is_exact_datetime holds.
    """
    day = F.unix_date(F.try_to_date(date_prefix(time), "yyyy-MM-dd")).cast("long")
    hh = F.substring(time, 12, 2).try_cast("long")
    mm = F.substring(time, 15, 2).try_cast("long")
    ss = F.substring(time, 18, 2).try_cast("long")
    return day * 86400 + hh * 3600 + mm * 60 + ss


def week_start(day_text: Column) -> Column:
    """The Monday on or before a ``yyyy-MM-dd`` day, as text."""
    return F.date_format(F.trunc(F.to_date(day_text, "yyyy-MM-dd"), "week"), "yyyy-MM-dd")


def normalize_category(category: Column) -> Column:
    """Section names compared without surrounding white space or case.

    White space includes carriage returns, tabs and Unicode spaces.
    """
    return F.lower(F.regexp_replace(category, r"(?U)\A\s+|\s+\z", ""))


def address_host(address: Column) -> Column:
    """The lower-cased host of an address with a scheme; NULL for any other text or an empty host.

    The host ends at the first ``/``, ``?`` or ``#``.  A user name (all up to the last ``@``)
    and a port are left out.
    """
    host = F.regexp_extract(address, r"\A[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]*)?(?=[/?#]|\z)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def site_name(host: Column) -> Column:
    """A host in lower case without one leading ``m.``, so that desktop and mobile hosts of a site are one."""
    return F.regexp_replace(F.lower(host), r"\Am\.", "")


def datetime_text(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of what ``epoch_seconds`` gives, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (start + F.make_dt_interval(secs=seconds)).cast("string")

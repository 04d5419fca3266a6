"""Date parsing and calendar fields, all on zone-free time stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from casework.functions.text import strip_ws

# yyyy-MM-dd, optionally 'T' or one space and HH:mm:ss[.f{1,6}], optionally
# followed by Z or a +HH:MM / -HH:MM offset. Year 0000 is not a date.
ISO_FORM = r"^(?!0000)\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$"
ZONE_SUFFIX = r"(?:Z|[+-]\d{2}:\d{2})$"
# M/d/yyyy with one- or two-digit month and day.
US_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal (a plain datetime literal would carry a zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_timestamp(col: Column | str) -> Column:
    """Parse date text to TIMESTAMP_NTZ; NULL for anything not accepted.

    Accepted after trimming: ISO dates and date-times (a zone suffix is
    dropped, keeping the wall-clock value) and M/d/yyyy. Impossible dates
    such as 2025-02-30 give NULL; so do day-first and free text.
    """
    s = strip_ws(col)
    iso = F.regexp_replace(s, ZONE_SUFFIX, "").try_cast("timestamp_ntz")
    y = F.regexp_extract(s, US_FORM, 3)
    m = F.lpad(F.regexp_extract(s, US_FORM, 1), 2, "0")
    d = F.lpad(F.regexp_extract(s, US_FORM, 2), 2, "0")
    us = F.concat_ws("-", y, m, d).try_cast("timestamp_ntz")
    return (
        F.when(s.rlike(ISO_FORM), iso)
        .when(s.rlike(US_FORM) & (y != "0000"), us)
        .cast("timestamp_ntz")
    )


def floor_days(start: Column | str, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_days(ts: Column | str, as_of: datetime) -> Column:
    return floor_days(ts, ts_literal(as_of))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end (90 minutes gives 1.5)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(float(MICROS_PER_HOUR))


def weekday_name(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "MMMM")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; false (never NULL) when the time is NULL."""
    return F.coalesce(F.dayofweek(_c(ts)).isin(1, 7), F.lit(False))


def core_calendar(ts: Column | str) -> dict[str, Column]:
    t = _c(ts)
    return {
        "complaint_year": F.year(t).cast("int"),
        "complaint_month": F.month(t).cast("int"),
        "complaint_day_of_week": weekday_name(t),
        "complaint_hour": F.hour(t).cast("int"),
    }


def ext_calendar(ts: Column | str) -> dict[str, Column]:
    t = _c(ts)
    return {
        "complaint_day_of_week": weekday_name(t),
        "complaint_month": month_name(t),
        "complaint_hour": F.hour(t).cast("int"),
        "is_weekend": is_weekend(t),
    }

"""Date and time parsing for spreadsheet text.

Sheets hold dates as typed by people.  Parsing is strict about shape (a
regular expression picks the fields) and lenient about padding; invalid
calendar values (30 February, month 13) give null through ``try_cast``
rather than failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-mm-dd, optionally followed by a time of day.
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?\z"
# a/b/yyyy with one- or two-digit a and b.
_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# d/m/yyyy H:mm with one- or two-digit fields, as sheets stamp times.
_SHEET_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def parse_due_date(c: Column | str) -> Column:
    """Due date text to a date.

    ``yyyy-mm-dd`` (optionally with a time) is that date; ``a/b/yyyy`` is
    month a, day b when that is a valid date, else day a, month b; any other
    text, or an impossible date, gives null.
    """
    c = _col(c)
    iso = F.when(c.rlike(_ISO_DATE), _group(c, _ISO_DATE, 1)).try_cast("date")
    a = _group(c, _SLASH_DATE, 1)
    b = _group(c, _SLASH_DATE, 2)
    y = _group(c, _SLASH_DATE, 3)
    is_slash = c.rlike(_SLASH_DATE)
    month_first = F.when(is_slash, F.concat_ws("-", y, a, b)).try_cast("date")
    day_first = F.when(is_slash, F.concat_ws("-", y, b, a)).try_cast("date")
    return F.coalesce(iso, month_first, day_first)


def parse_sheet_time(c: Column | str) -> Column:
    """Sheet timestamp text ``d/m/yyyy H:mm`` to ``timestamp_ntz``; else null."""
    c = _col(c)
    ok = c.rlike(_SHEET_TIME)
    text = F.concat(
        _group(c, _SHEET_TIME, 3), F.lit("-"),
        _group(c, _SHEET_TIME, 2), F.lit("-"),
        _group(c, _SHEET_TIME, 1), F.lit(" "),
        _group(c, _SHEET_TIME, 4), F.lit(":"),
        _group(c, _SHEET_TIME, 5),
    )
    return F.when(ok, text).try_cast("timestamp_ntz")


def to_minute(c: Column | str) -> Column:
    """Timestamp cut to the minute, as sheets record it."""
    return F.date_trunc("minute", _col(c)).cast("timestamp_ntz")


def sheet_time_text(c: Column | str) -> Column:
    """Timestamp as sheet text ``dd/MM/yyyy HH:mm``."""
    return F.date_format(_col(c), "dd/MM/yyyy HH:mm")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def in_day_range(ts: Column | str, start: str | Column, end: str | Column) -> Column:
    """Calendar-day range, both ends inclusive; null timestamps fail."""
    ts = _col(ts)
    start_c = F.lit(start).cast("date") if isinstance(start, str) else start
    end_c = F.lit(end).cast("date") if isinstance(end, str) else end
    day = F.to_date(ts)
    return (day >= start_c) & (day <= end_c)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double."""
    secs = F.timestamp_diff("SECOND", _col(earlier), _col(later))
    return secs.cast("double") / 3600.0

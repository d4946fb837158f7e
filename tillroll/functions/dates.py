"""Date expressions: strict day keys and the mixed-format sale date parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import trim_ws

# A day partition value must be written exactly as four-digit year, two-digit
# month and two-digit day.
DAY_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# English month abbreviations, January first, for 'Mon d, yyyy' dates.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def strict_day(dt: Column | str = "dt") -> Column:
    """The DATE a ``yyyy-MM-dd`` key names, or null for anything else.

    Impossible days such as 2023-02-30 and keys like 'unknown' are null.
    """
    c = F.col(dt) if isinstance(dt, str) else dt
    text = c.cast("string")
    # A cast takes looser forms too, but only the exact one is what the day is written as.
    day = text.try_cast("date")
    return F.when((F.length(text) == 10) & (day.cast("string") == text), day)


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _midnight(y: Column, m: Column, d: Column) -> Column:
    zero = F.lit(0)
    return F.when(y > 0, F.try_make_timestamp_ntz(years=y, months=m, days=d, hours=zero, mins=zero, secs=zero.cast("decimal(16,6)")))


def parse_sale_date(raw: Column | str) -> Column:
    """Parse free date text into a wall-clock TIMESTAMP_NTZ, or null.

    Accepted, after trimming white space:
      * ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss``;
      * ``a/b/yyyy`` or ``a.b.yyyy`` with one or two digits each, read month
        first, and day first only when month first is not a real date;
      * ``Mon d, yyyy`` with an English month abbreviation in any case.
    Anything else, impossible dates included, is null.  No zone is applied.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    t = trim_ws(c)

    # A text put into the ISO form is read by one cast, which gives null for days and times that do not exist.
    iso = r"^(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:[0-5]\d)?$"
    separated = r"^(\d{1,2})([/.])(\d{1,2})\2(?!0000)(\d{4})$"
    month_first, day_first = (F.regexp_replace(t, separated, order).try_cast("timestamp_ntz") for order in ("$4-$1-$3", "$4-$3-$1"))

    named = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.regexp_extract(t, named, 1))
    ).cast("int")
    named_ts = _midnight(_int(F.regexp_extract(t, named, 3)), month, _int(F.regexp_extract(t, named, 2)))

    return (F.when(t.rlike(iso), t.try_cast("timestamp_ntz"))
            .when(t.rlike(separated), F.coalesce(month_first, day_first))
            .when(t.rlike(named) & (month > 0), named_ts))


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, with no time-zone conversion on the way."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

"""Parsing the date and time texts found in public-records extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted complaint dates: yyyy-MM-dd or M/d/yyyy, optionally followed by one
# space and a time H:mm or H:mm:ss.  \z is the very end; $ would let a final line feed pass.
_TIME = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
ISO_DATE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + "\\z"
US_DATE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "\\z"


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for the given text parts, or null when it is not a real date."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_listed_date(text: Column) -> Column:
    """Calendar date of a complaint date text, or null.

    The text, trimmed of surrounding spaces, must be a real date written
    ``yyyy-MM-dd`` or ``M/d/yyyy``, optionally followed by a space and a time.
    Anything else (other separators, impossible dates, header text) is null.
    """
    t = F.trim(text)
    iso = _calendar_date(F.regexp_extract(t, ISO_DATE, 1), F.regexp_extract(t, ISO_DATE, 2),
                         F.regexp_extract(t, ISO_DATE, 3))
    us = _calendar_date(F.regexp_extract(t, US_DATE, 3), F.regexp_extract(t, US_DATE, 1),
                        F.regexp_extract(t, US_DATE, 2))
    return (F.when(t.rlike(ISO_DATE), iso)
            .when(t.rlike(US_DATE), us))


def year_suffix_text(text: Column) -> Column:
    """The last four characters of a date text (the published year position)."""
    return F.substring(text, -4, 4)


def year_suffix(text: Column) -> Column:
    """The last four characters of a date text as an int, null unless four digits."""
    s = year_suffix_text(text)
    return F.when(s.rlike("^[0-9]{4}\\z"), s.cast("int"))


# Ticket issue dates: MM/dd/yyyy, yyyy-MM-dd or yyyy-MM-ddT00:00:00.000.
TICKET_US = "^([0-9]{2})/([0-9]{2})/([0-9]{4})\\z"
TICKET_ISO = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(T00:00:00\\.000)?\\z"


def parse_ticket_date(text: Column, allow_midnight_suffix: bool = True) -> Column:
    """Calendar date of a ticket issue date text, or null when it is not a real date."""
    iso_pattern = TICKET_ISO if allow_midnight_suffix else "^([0-9]{4})-([0-9]{2})-([0-9]{2})\\z"
    us = _calendar_date(F.regexp_extract(text, TICKET_US, 3), F.regexp_extract(text, TICKET_US, 1),
                        F.regexp_extract(text, TICKET_US, 2))
    iso = _calendar_date(F.regexp_extract(text, iso_pattern, 1), F.regexp_extract(text, iso_pattern, 2),
                         F.regexp_extract(text, iso_pattern, 3))
    return F.when(text.rlike(TICKET_US), us).when(text.rlike(iso_pattern), iso)


# Violation times: HHMM followed by A or P, HH 01-12, MM 00-59.
VIOLATION_TIME = "^(0[1-9]|1[0-2])([0-5][0-9])([AP])\\z"


def violation_hour(text: Column) -> Column:
    """Hour of day 0-23 of an ``HHMMA``/``HHMMP`` time text, or null when malformed."""
    hh = F.regexp_extract(text, VIOLATION_TIME, 1).cast("int")
    pm = F.regexp_extract(text, VIOLATION_TIME, 3) == F.lit("P")
    hour = F.pmod(hh, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(text.rlike(VIOLATION_TIME), hour.cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the wall-clock calendar month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")

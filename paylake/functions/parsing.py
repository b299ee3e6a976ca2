"""Strict, never-failing parsers for the raw landing text.

Every parser returns NULL for text it does not accept, so a malformed field is
caught by the quality rules instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional surrounding white space, an optional sign,
# digits, and an optional decimal point followed by a fraction.
AMOUNT_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Texts accepted as true and as false, compared after trimming and lower-casing.
TRUE_TEXTS = ["t", "true", "y", "yes", "1"]
FALSE_TEXTS = ["f", "false", "n", "no", "0"]

# The only accepted event-time layout, yyyy-MM-dd HH:mm:ss, in UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# White space trimmed around amounts and flags (the characters regex \s matches).
WHITESPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """The number an amount's text writes, of any length; NULL unless it is a plain decimal number.

    Thousands separators, ``NaN``, exponents, words and empty text give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN), F.btrim(t, F.lit(WHITESPACE)).try_cast("double"))


def parse_flag(text: Column | str) -> Column:
    """Boolean text: t/true/y/yes/1 and f/false/n/no/0, any case, white space trimmed."""
    norm = F.lower(F.btrim(_col(text), F.lit(WHITESPACE)))
    return F.when(norm.isin(TRUE_TEXTS), F.lit(True)).when(norm.isin(FALSE_TEXTS), F.lit(False))


def parse_event_time(text: Column | str) -> Column:
    """Event-time text as a UTC instant; only the exact layout with a real date and time.

    The text carries an explicit ``Z`` offset into the parser, so the session time
    zone never changes the instant.
    """
    t = _col(text)
    return F.when(
        t.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X")),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")

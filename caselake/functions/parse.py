"""Parsing of the feed's date and number texts.

The feed sends every field as text. The rules reproduce the results of Spark's legacy
non-ANSI casts (bad text becomes NULL, fractions truncate) while staying correct with
ANSI mode on, where a plain cast would throw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like date text: YYYY, YYYY-M or YYYY-M-D, optionally followed by a space or 'T' and
# H:MM[:SS[.fraction]] and a zone offset, with outer white space allowed. Text outside this
# shape (day-first dates, time-only text, five-digit years) is not a date.
DATE_TEXT_PATTERN = (
    r"^[\x00-\x20]*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}"
    r"(?:[ T][0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{1,2}(?::?[0-9]{2})?)?)?)?)?[\x00-\x20]*$"
)

# A time written as H:MM directly followed by a zone offset, which the timestamp cast does not
# read; seconds ':00' are inserted before the zone (groups: date and time, zone, trailing space).
MINUTES_THEN_ZONE = (
    r"^([\x00-\x20]*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2})"
    r"(Z|[+-][0-9]{1,2}(?::?[0-9]{2})?)([\x00-\x20]*)$"
)

# Integer text as the legacy (non-ANSI) integer cast read it: optional sign, digits, an optional
# fraction that is cut off, outer control characters and spaces allowed.
AGE_TEXT_PATTERN = r"^[\x00-\x20\x7f]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7f]*$"

# Decimal number text with optional sign and fraction, outer white space allowed.
DECIMAL_TEXT_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_datetime_shape(c: Column) -> Column:
    """Text shaped exactly like 'YYYY-MM-DD HH:MM:SS' (checked by position, no regex).

    Every other position must hold a digit, so such text always passes the full pattern too.
    """
    def at(pos: int, ch: str) -> Column:
        return F.substring(c, pos, 1) == ch

    return ((F.length(c) == 19) & at(5, "-") & at(8, "-") & at(11, " ") & at(14, ":") & at(17, ":")
            & (F.translate(c, "0123456789", "") == "-- ::"))


def parse_timestamp(c) -> Column:
    """Date text to a timestamp (session time zone, UTC in the jobs); anything else is NULL.

    Impossible dates such as 2020-02-30 are NULL as well. The feed's usual
    'YYYY-MM-DD HH:MM:SS' text takes a fast path that skips the pattern test.
    """
    c = _col(c)
    with_seconds = F.regexp_replace(c, MINUTES_THEN_ZONE, "$1:00$2$3")
    return (F.when(_plain_datetime_shape(c), F.try_to_timestamp(c))
            .when(c.rlike(DATE_TEXT_PATTERN), F.try_to_timestamp(with_seconds)))


def parse_age(c) -> Column:
    """Integer text to int: fractions truncate toward zero; junk and 32-bit overflow are NULL.

    Text of one to nine ASCII digits, the usual case, is cast directly (it cannot overflow);
    everything else goes through the full pattern.
    """
    c = _col(c)
    plain = (F.length(c).between(1, 9)) & (F.translate(c, "0123456789", "") == "")
    digits = F.concat(
        F.regexp_extract(c, AGE_TEXT_PATTERN, 1), F.lit("0"), F.regexp_extract(c, AGE_TEXT_PATTERN, 2)
    )
    return (F.when(plain, c.cast("int"))
            .when(c.rlike(AGE_TEXT_PATTERN), digits.try_cast("int")))


def parse_decimal(c) -> Column:
    """Decimal number text ('45.5', ' 33') to double; any other text is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_TEXT_PATTERN), F.regexp_extract(c, DECIMAL_TEXT_PATTERN, 1).try_cast("double")
    )


def date_parts(ts) -> dict:
    """Year, month and day of a timestamp, as int columns keyed by their default names."""
    ts = _col(ts)
    return {"año": F.year(ts), "mes": F.month(ts), "dia": F.dayofmonth(ts)}


def audit_stamp(run_ts) -> Column:
    """The run's load time as a timestamp literal, fixed once per run (not per action)."""
    if isinstance(run_ts, Column):
        return run_ts
    if isinstance(run_ts, str):
        return F.to_timestamp(F.lit(run_ts))
    return F.lit(run_ts).cast("timestamp")

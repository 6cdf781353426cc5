"""Column expressions for labels and time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property, removed from both
# ends of labels.  Spark's plain trim() only strips the ASCII space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ISO-8601 UTC instants as the sensors write them: 'T' or a space between
# date and time, 0 to 6 fraction digits, and 'Z' or '+00:00' as the zone.
ISO_UTC_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|\+00:00)\z"
)


def trim_white_space(col: Column) -> Column:
    """Strip Unicode white space of any kind from both ends; null stays null."""
    return F.trim(col.cast("string"), F.lit(UNICODE_WHITE_SPACE))


def parse_utc_time(col: Column) -> Column:
    """ISO-8601 UTC text to a timestamp, or null when the text does not parse.

    The text must match :data:`ISO_UTC_PATTERN` and name a real calendar
    instant; anything else (empty, ``NaT``, other date styles, impossible
    dates) gives null.  Timestamps pass through unchanged.
    """
    text = col.cast("string")
    return F.when(text.rlike(ISO_UTC_PATTERN), text.try_cast("timestamp"))


def parse_utc_time_strict(col: Column) -> Column:
    """As :func:`parse_utc_time`, but text that does not parse fails the job."""
    parsed = parse_utc_time(col)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("time text does not parse: "), F.coalesce(col.cast("string"), F.lit("NULL"))))
    )

"""Years and time keys taken from file names and day indices.

A file's year is the first number from 2000 to 2199 in its URI that follows
an underscore and is followed by at least one more character; years in the
1900s are not recognised, and a directory such as ``run_2017/`` before the
file name wins over a later year.  A day is a zero-based position on the
time axis; its instant is UTC midnight of 1 January of the year plus that
many days, on the Gregorian calendar whatever the file's own calendar.  With
no year the instant is the day number itself and the timestamp is NULL.

The arithmetic is done on integers, so the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# Pattern for the year in a URI: underscore, 2000-2199, then any character.
YEAR_PATTERN = r"_(2[01][0-9]{2})."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_year(uri="uri") -> Column:
    """Year named in a URI, or NULL."""
    text = F.regexp_extract(_col(uri), YEAR_PATTERN, 1)
    return F.when(text != "", text.cast("int"))


def year_start_millis(year) -> Column:
    """Epoch milliseconds of 1 January of ``year`` at 00:00 UTC."""
    first = F.make_date(_col(year), F.lit(1), F.lit(1))
    return F.unix_date(first).cast("long") * F.lit(MILLIS_PER_DAY)


def day_millis(year, day) -> Column:
    """Epoch milliseconds of day ``day`` of ``year``; NULL without a year."""
    return year_start_millis(year) + _col(day).cast("long") * F.lit(MILLIS_PER_DAY)


def instant(year, day) -> Column:
    """Time key: milliseconds of the day, or the bare day number without a year."""
    return F.coalesce(day_millis(year, day), _col(day).cast("long"))


def timestamp(year, day) -> Column:
    """UTC timestamp of the day, NULL without a year."""
    return F.timestamp_millis(day_millis(year, day))


def with_time_key(df, uri="uri", day="day", year=None):
    """Add ``year``, ``instant`` and ``ts``.

    ``year`` overrides the year found in the URI with a literal or column.
    """
    y = uri_year(uri) if year is None else (F.lit(year) if isinstance(year, int) else _col(year))
    df = df.withColumn("year", y.cast("int"))
    return df.withColumns({
        "instant": instant(F.col("year"), day),
        "ts": timestamp(F.col("year"), day),
    })


def file_date(uri="uri", day="day") -> Column:
    """Calendar date of a file's day, whatever the session's time zone; NULL without a year."""
    return F.date_add(F.make_date(uri_year(uri), F.lit(1), F.lit(1)), F.col(day))

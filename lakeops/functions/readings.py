"""Column functions for inventory readings: dates, times, hours and trend labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time text: date, a space or 'T', time, and up to six fraction digits.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Labels of the sign of quantity minus next quantity.
RISE, NO_CHANGE, DROP = "rise", "no_change", "drop"


def compact_date(date_text: Column) -> Column:
    """Remove every '/' from the date text without validating it; NULL stays NULL."""
    return F.regexp_replace(date_text, "/", "")


def reading_time(ts_text: Column) -> Column:
    """Timestamp without zone from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text ('T' allowed).

    Any other shape, or an impossible calendar value, gives NULL and never an error.
    """
    well_formed = ts_text.rlike(READING_TIME_PATTERN)
    return F.when(well_formed, ts_text.try_cast("timestamp_ntz"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 of a timestamp, NULL for NULL."""
    return F.hour(ts).cast("int")


def next_or_own(next_value: Column, own: Column) -> Column:
    """The next reading's value, or the row's own when there is none or it is NULL."""
    return F.coalesce(next_value, own)


def rise_or_drop(difference: Column) -> Column:
    """'rise' above zero, 'no_change' at zero, 'drop' for anything else, NULL included."""
    return (F.when(difference > 0, F.lit(RISE))
            .when(difference == 0, F.lit(NO_CHANGE))
            .otherwise(F.lit(DROP)))


def hour_bucket(ts: Column) -> Column:
    """Calendar hour of a timestamp without zone as ``yyyy-MM-dd-HH``, whatever the session's zone; NULL for NULL."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 2))

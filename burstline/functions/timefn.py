"""Time expressions.  Every function returns a Column and stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burstline.config import DAY_ZONE

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Epoch seconds of the years 1 to 9999, which timestamps can hold.
_SECONDS = (-62135596800, 253402300799)
_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def epoch_text_seconds(col: Column | str) -> Column:
    """Whole epoch seconds from text holding a base-10 integer; anything else, or a time outside years 1 to 9999, is null."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.regexp_extract(c, _INTEGER_TEXT, 1).try_cast("bigint")
    return F.when(value.between(*_SECONDS), value)


def is_epoch_text(col: Column | str) -> Column:
    """True when the text is a base-10 integer numeral (white space around allowed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_INTEGER_TEXT), F.lit(False))


def epoch_text_timestamp(col: Column | str) -> Column:
    return F.timestamp_seconds(epoch_text_seconds(col))


def iso_instant(col: Column | str) -> Column:
    """An ISO-8601 instant with a zone suffix (``Z`` or ``+00:00``); null when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(_ISO_INSTANT))


def seconds(col: Column | str) -> Column:
    """Epoch seconds of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def zone_date(ts: Column | str, zone: str = DAY_ZONE) -> Column:
    """Calendar date of an instant in a named zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(c, zone))


def minute(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("minute", c)


def local_to_utc(date: Column, time: Column, offset_hours: Column) -> Column:
    """Wall-clock ``yyyy-MM-dd`` and ``HH:mm:ss`` text at a whole-hour UTC offset, as an instant.

    Null when either part does not parse or the offset is null.
    """
    offset = F.format_string("%+03d:00", offset_hours.cast("int"))
    return F.try_to_timestamp(F.concat_ws(" ", date, time, offset), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def shift_clock(ts: Column | str, seconds: int) -> Column:
    """Move an instant by a fixed number of seconds (for sources whose clock is known to be off)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))

"""Message time parsing and formatting.

Three parsers accept different spellings, each validated against the whole
text with a regular expression before Spark's own parser runs, so that no
prefix, padding or partial match is accepted:

* ``parse_source_time``: the export's forms (weekday form with an offset,
  ``yyyy-MM-dd HH:mm:ss``, the ``T`` form and a 1-6 digit fraction).
* ``parse_iso_time``: ISO 8601 forms of the enriched topic (date only, minutes,
  seconds, 3 or 6 fraction digits, ``Z`` or ``+HH:MM``); the weekday form is
  rejected.  ``parse_iso_date_time`` takes the same forms except a date alone.
* ``parse_event_time``: only ``yyyy-MM-dd HH:mm:ss``.

Times without an offset are UTC whatever the session time zone is: the text is
completed with an explicit ``+00:00`` before parsing.  Invalid calendar dates
give null (``try_`` parsing), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations of the export's weekday form.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_WEEKDAY_FORM = (
    "^(?i:" + "|".join(WEEKDAYS) + ") (?i:" + "|".join(MONTHS) + ")"
    " [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\\z"
)
_PLAIN_FORM = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})\\z"
_ISO_FORM = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\\.([0-9]{3}|[0-9]{6}))?)?)?"
    "(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
)
_EVENT_FORM = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
_TYPED_FORM = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\\.[0-9]{1,9})?\\z"

_CANONICAL = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
_ISO_PATTERN = "yyyy-MM-dd[['T'][' ']HH:mm[:ss][.SSSSSS]]XXX"


def _canonical(date_time: Column, fraction: Column, offset: Column) -> Column:
    """Parse ``date time``, ``fraction`` digits and an ``XXX`` offset."""
    text = F.concat(date_time, F.lit("."), F.coalesce(fraction, F.lit("0")), offset)
    return F.try_to_timestamp(text, F.lit(_CANONICAL))


def parse_weekday_time(text: Column) -> Column:
    """Instant of a ``EEE MMM dd HH:mm:ss Z yyyy`` text, else null."""
    return F.when(text.rlike(_WEEKDAY_FORM),
                  F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy")))


def parse_source_time(text: Column) -> Column:
    """Instant of an export time text, or null if no accepted form matches."""
    plain_text = F.regexp_replace(text, "T", " ")
    plain = _canonical(
        F.substring(plain_text, 1, 19),
        F.nullif(F.substring(plain_text, 21, 6), F.lit("")),
        F.lit("+00:00"),
    )
    return F.when(text.rlike(_PLAIN_FORM), plain).otherwise(parse_weekday_time(text))


def parse_iso_time(text: Column) -> Column:
    """Instant of an ISO 8601 time text (see module notes), else null.

    One regular expression checks the whole text; a single pattern with
    optional sections then parses it, with ``Z`` appended when the text
    carries no offset so that it reads as UTC.
    """
    has_offset = text.endswith("Z") | (
        (F.length(text) >= 16) & F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":"))
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_FORM), F.try_to_timestamp(zoned, F.lit(_ISO_PATTERN)))


def parse_iso_date_time(text: Column) -> Column:
    """Instant of an ISO 8601 text that holds a time of day, else null."""
    return F.when(F.substring(text, 11, 1).isin("T", " "), parse_iso_time(text))


def parse_event_time(text: Column) -> Column:
    """Instant of an exact ``yyyy-MM-dd HH:mm:ss`` text (UTC), else null."""
    return F.when(text.rlike(_EVENT_FORM), _canonical(text, F.lit(None), F.lit("+00:00")))


def parse_typed_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional 1-9 digit fraction, cut to ms.

    Digits past the millisecond are dropped (truncation, not rounding).
    """
    base = F.regexp_extract(text, _TYPED_FORM, 1)
    millis = F.nullif(F.substring(F.regexp_extract(text, _TYPED_FORM, 2), 2, 3), F.lit(""))
    return F.when(text.rlike(_TYPED_FORM), _canonical(base, millis, F.lit("+00:00")))


_DAY_MICROS = 86_400_000_000


def _of_day(ts: Column) -> Column:
    """Microseconds since midnight UTC."""
    return F.pmod(F.unix_micros(ts), F.lit(_DAY_MICROS))


def _digits(value: Column, width: int = 2) -> Column:
    return F.lpad(value.cast("long").cast("string"), width, "0")


def utc_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC.

    Like all texts here it is worked out from the instant's count of
    microseconds, because shifted wall times fall into the session zone's
    clock changes.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS).cast("decimal(20,0)")).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_clock(ts: Column) -> Column:
    """``HH:mm:ss`` of an instant in UTC."""
    seconds = F.floor(_of_day(ts) / 1_000_000)
    return F.concat_ws(":", _digits(F.floor(seconds / 3600)), _digits(F.floor(seconds / 60) % 60), _digits(seconds % 60))


def minute_key(ts: Column) -> Column:
    """Day-first minute label ``dd_MM_yyyy_HH_mm`` of an instant, in UTC."""
    day, clock = utc_day(ts), utc_clock(ts)
    return F.when(ts.isNotNull(), F.concat_ws("_", F.substring(day, -2, 2), F.substring(day, -5, 2), F.substring_index(day, "-", 1),
                                              F.substring(clock, 1, 2), F.substring(clock, 4, 2)))


def iso_text(ts: Column) -> Column:
    """ISO text in UTC: six fraction digits only when the time has a fraction."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), _digits(micros, 6))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(utc_day(ts), F.lit("T"), utc_clock(ts), fraction, F.lit("+00:00")))


def processing_text(ts: Column) -> Column:
    """Processing time as ``yyyy-MM-dd HH:mm:ss.SSS`` text, in UTC."""
    millis = F.floor(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) / 1000)
    return F.when(ts.isNotNull(), F.concat(utc_day(ts), F.lit(" "), utc_clock(ts), F.lit("."), _digits(millis, 3)))


def cut_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits of an instant."""
    return F.date_trunc("millisecond", ts)

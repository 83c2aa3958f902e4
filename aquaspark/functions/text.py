"""Text, number and date expressions for bulk result exports, whose columns all arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values bulk exports write for an empty cell.
BLANK_MARKERS = ["", " ", "<Blank>"]

# A plain decimal number, optionally signed, with an optional exponent. Anything else
# (ND, '<0.05', '1,250', NaN, Inf, hex, '1d') is left unparsed.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# White space stripped around a number before it is parsed.
SURROUNDING_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A well-formed site id is one word character, then anything, then a non-space character;
# an id that differs from its first match is malformed. (?U) makes \w and \S Unicode-aware.
WELL_FORMED_ID = r"(?U)\w+.*\S"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_blank_markers(c: str | Column, markers: list[str] | None = None) -> Column:
    """Null the exact blank markers; every other text, two spaces included, is kept."""
    c = col_of(c)
    return F.when(c.isin(markers if markers is not None else BLANK_MARKERS), F.lit(None)).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """Parse text to a double when, trimmed, it is a plain decimal number; otherwise null."""
    trimmed = F.regexp_replace(col_of(c), SURROUNDING_SPACE, "")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def iso_date(c: str | Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text, or null for other forms and impossible dates."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c: str | Column) -> Column:
    return iso_date(c).isNotNull()


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def contains_any_ci(c: str | Column, phrases: list[str]) -> Column:
    """True when the text contains any phrase, ignoring case; never null."""
    if not phrases:
        return F.lit(False)
    lowered = F.lower(col_of(c))
    hit = None
    for phrase in phrases:
        term = F.contains(lowered, F.lit(phrase.lower()))
        hit = term if hit is None else (hit | term)
    return F.coalesce(hit, F.lit(False))


def is_bad_id(c: str | Column, pattern: str = WELL_FORMED_ID) -> Column:
    """True for ids that differ from the first match of ``pattern``; no match means not bad."""
    c = col_of(c)
    match = F.regexp_substr(c, F.lit(pattern))
    return F.coalesce(match.isNotNull() & (c != match), F.lit(False))


def ci_equals_any(c: str | Column, values: list[str]) -> Column:
    """Case-insensitive membership, false on null."""
    return F.coalesce(F.lower(col_of(c)).isin([v.lower() for v in values]), F.lit(False))


#: Hours from UTC of the zone codes that exports use. Each is fixed, whatever the season.
ZONE_HOURS = {"UTC": 0, "EDT": -4, "EST": -5, "CDT": -5, "CST": -6, "MDT": -6, "MST": -7, "PDT": -7, "PST": -8}
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def instant(date: str | Column, time: str | Column, zone: str | Column) -> Column:
    """The instant at which clocks of ``zone`` showed this date and time; null if any of them is missing or
    not in its usual form. The session's time zone plays no part."""
    time, zone = col_of(time), col_of(zone)
    hours = F.create_map(*[F.lit(x) for pair in ZONE_HOURS.items() for x in pair])[zone]
    part = lambda k: F.substring(time, k, 2).try_cast("long")
    clock = F.when(time.rlike(CLOCK_TIME), part(1) * 3600 + part(4) * 60 + part(7))
    return F.timestamp_seconds(F.unix_date(iso_date(date)).cast("long") * 86400 + clock - hours * 3600)

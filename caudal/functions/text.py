"""Column expressions for text, numbers, instants and identifiers.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST = 2**31 - 1
BOM = "﻿"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col(binary).cast("string"))


def json_payload(text: Column | str) -> Column:
    """The text from the first '{' on; null when there is none."""
    t = col(text)
    pos = F.instr(t, "{")
    return F.when(pos > 0, F.substring(t, pos, _REST))


def strip_xml_bom(text: Column | str) -> Column:
    """Remove one leading U+FEFF when it precedes '<'; other text is unchanged."""
    t = col(text)
    return F.when(t.startswith(BOM + "<"), F.substring(t, 2, _REST)).otherwise(t)


def to_decimal(text: Column | str, precision: int = 18, scale: int = 6) -> Column:
    """A number in text, spaces allowed around it; null when it does not parse."""
    return F.trim(col(text)).try_cast(f"decimal({precision},{scale})")


def to_int(text: Column | str) -> Column:
    """A whole number in text, spaces allowed around it; null otherwise."""
    return F.trim(col(text)).try_cast("int")


def to_long(text: Column | str) -> Column:
    return F.trim(col(text)).try_cast("bigint")


def blank_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(""))


def uuid_shaped(*parts: Column) -> Column:
    """A UUID-shaped text from the md5 of the parts, stable across replays.

    Null parts are kept apart from empty ones, so ('', null) and (null, '')
    give different ids.
    """
    return uuid_text(parts_md5(*parts))


def parts_md5(*parts: Column) -> Column:
    """The md5 behind :func:`uuid_shaped`."""
    return F.md5(
        F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    )


def uuid_text(h: Column) -> Column:
    """32 hexadecimal digits with the dashes of a UUID."""
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)
    )


def offset_hour_text(day: Column, hour: Column) -> Column:
    """'yyyy-MM-ddTHH:00:00+01:00' for a date and an hour number."""
    day_text = F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("null"))
    return F.concat(day_text, F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00+01:00"))


def wall_hour_text(ts_ntz: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' for a wall-clock timestamp."""
    return F.date_format(ts_ntz, "yyyy-MM-dd HH:00:00")


def reading_instant(text: Column | str) -> Column:
    """The instant of a reading's fecha text.

    Accepted forms: 'yyyy-MM-ddTHH:mm:ss+01:00' (or any offset) at its offset,
    and 'yyyy-MM-dd HH:mm:ss' as a UTC wall time.  An hour written with three
    digits and a leading zero ('010') is read as two.  A value with no date,
    such as 'T00:00:00+01:00', gives null, never today's date.  Only
    fixed-position substring tests and one pattern parse are used, so the
    expression stays cheap inside generated code.
    """
    t = F.trim(col(text))
    three_digit_hour = (F.substring(t, 12, 1) == "0") & (F.substring(t, 15, 1) == ":")
    fixed = F.when(three_digit_hour, F.concat(F.substring(t, 1, 11), F.substring(t, 13, _REST))).otherwise(t)
    wall = F.substring(fixed, 11, 1) == " "
    norm = F.when(
        wall, F.concat(F.substring(fixed, 1, 10), F.lit("T"), F.substring(fixed, 12, _REST), F.lit("+00:00"))
    ).otherwise(fixed)
    return F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def day_instant(date_text: Column | str, pattern: str) -> Column:
    """A date in text read with a pattern, at 00:00 UTC; null if invalid."""
    return F.try_to_timestamp(
        F.concat(col(date_text), F.lit(" +0000")), F.lit(pattern + " Z")
    )

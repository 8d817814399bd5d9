"""Scalar column functions for racing data.

Raw text columns may hold the two-character null marker ``\\N`` next to real
NULLs, dates in two spellings and times in several forms.  Every parser here
returns NULL for text it does not understand instead of raising, so one bad
field never fails a load (ANSI mode stays on for everything else).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The null marker the upstream dumps write in text columns.
NULL_MARKER = "\\N"

_DIGITS = r"^[0-9]+$"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
_DAY = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"


def snake_case(name: str) -> str:
    """A delivered field name such as ``sprintPoints`` as a column name."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_words(first: str | Column, second: str | Column) -> Column:
    """``first`` + one space + ``second``; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(second))


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Date and clock text read as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    NULL when either part is NULL, ``\\N``, empty or in another form.  The
    explicit ``+0000`` offset makes the instant independent of the session
    time zone.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def race_day(date: str | Column) -> Column:
    """Race date text (``yyyy-MM-dd`` or ``yyyy/MM/dd``) as a DATE, else NULL."""
    d = _col(date)
    y = F.regexp_extract(d, _DAY, 1)
    m = F.regexp_extract(d, _DAY, 2)
    dd = F.regexp_extract(d, _DAY, 3)
    text = F.concat_ws("-", y, m, dd)
    return F.when(d.rlike(_DAY), F.try_to_date(text, "yyyy-M-d"))


def position_number(position: str | Column) -> Column:
    """Finishing position text as INT when it is a plain non-negative integer."""
    p = _col(position)
    return F.when(p.rlike(_DIGITS), p.try_cast("int"))


def is_win(position: str | Column) -> Column:
    """True when the position text is the integer 1; False otherwise (never NULL)."""
    return F.coalesce(position_number(position) == 1, F.lit(False))


def is_podium(position: str | Column) -> Column:
    """True when the position text is 1, 2 or 3; False otherwise."""
    return F.coalesce(position_number(position).between(1, 3), F.lit(False))


def is_not_classified(position: str | Column) -> Column:
    """True when the position text is the null marker ``\\N``."""
    return F.coalesce(_col(position) == F.lit(NULL_MARKER), F.lit(False))


def plain_decimal(text: str | Column, to: str = "float") -> Column:
    """Text such as ``21.783`` as a number; NULL for ``\\N`` or ``1:02.345``."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(to))


def decimal_text(text: str | Column, to: str = "float") -> Column:
    """Signed decimal text, surrounding spaces ignored; NULL for other text."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_SIGNED_DECIMAL), t.try_cast(to))


def lap_time_ms(text: str | Column) -> Column:
    """Lap time text ``m:ss.SSS`` as milliseconds (INT); NULL for other text."""
    t = _col(text)
    minutes = F.regexp_extract(t, _LAP_TIME, 1).try_cast("int")
    seconds = F.regexp_extract(t, _LAP_TIME, 2).try_cast("int")
    millis = F.regexp_extract(t, _LAP_TIME, 3).try_cast("int")
    return F.when(t.rlike(_LAP_TIME),
                  minutes * 60000 + seconds * 1000 + millis)


def sunday_on_or_before(day: str | Column) -> Column:
    """The Sunday on or before a DATE (weeks start on Sunday)."""
    d = _col(day)
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.date_sub(d, F.dayofweek(d) - 1)


def load_timestamp(fixed: str | None = None) -> Column:
    """The load time: ``current_timestamp()``, or a fixed instant for tests."""
    if fixed is None:
        return F.current_timestamp()
    return F.lit(fixed).cast("timestamp")


def row_fingerprint(schema: StructType) -> Column:
    """A 64-bit hash of a whole row.

    Hash functions pass over NULLs, so every leaf field goes in with a flag that says
    whether it is NULL, also inside structs.  Written as SQL text, which Spark takes in one
    call, where wide rows would need hundreds.
    """
    def leaves(prefix: str, kind: StructType) -> list[str]:
        parts = []
        for f in kind.fields:
            name = f"{prefix}`{f.name.replace('`', '``')}`"
            parts.append(f"{name} IS NULL")
            parts += leaves(f"{name}.", f.dataType) if isinstance(f.dataType, StructType) else [name]
        return parts

    return F.expr(f"xxhash64({', '.join(leaves('', schema))})")

"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from paddock.functions.columns import (
    NULL_MARKER,
    concat_words,
    decimal_text,
    is_not_classified,
    is_podium,
    is_win,
    lap_time_ms,
    load_timestamp,
    plain_decimal,
    position_number,
    race_day,
    race_timestamp,
    snake_case,
    sunday_on_or_before,
)

__all__ = [
    "NULL_MARKER",
    "concat_words",
    "decimal_text",
    "is_not_classified",
    "is_podium",
    "is_win",
    "lap_time_ms",
    "load_timestamp",
    "plain_decimal",
    "position_number",
    "race_day",
    "race_timestamp",
    "snake_case",
    "sunday_on_or_before",
]

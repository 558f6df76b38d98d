"""Parsing for lap times stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridlake.functions.cells import regex_full_match
from gridlake.functions.expressions import quoted

LAP_TIME_PATTERN = r"[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}"


def parse_lap_time_millis(column: str) -> Column:
    """Parse a lap time in ``m:ss.SSS`` or ``mm:ss.SSS`` format to milliseconds.

    Returns null for any other format, and for zero, which marks a session that was not reached.
    """
    lap_time = quoted(column)
    minutes = f"try_cast(substring_index({lap_time}, ':', 1) AS bigint)"
    millis = f"try_cast(replace(right({lap_time}, 6), '.') AS bigint)"
    return expr(
        f"if({regex_full_match(lap_time, LAP_TIME_PATTERN)}, nullif({minutes} * 60000 + {millis}, 0), NULL)"
    )

"""Column expressions built only from Spark's built-in functions."""

from cabflow.functions.numeric import lenient_double, safe_ratio, to_canonical
from cabflow.functions.paths import decode_object_key, file_month, file_name
from cabflow.functions.time import (
    calendar_date,
    duration_seconds,
    hour_start,
    month_start,
    week_start,
)

__all__ = [
    "calendar_date",
    "decode_object_key",
    "duration_seconds",
    "file_month",
    "file_name",
    "hour_start",
    "lenient_double",
    "month_start",
    "safe_ratio",
    "to_canonical",
    "week_start",
]

"""Column expressions shared by the operators.

Every function here takes and returns a ``Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation and
behaves the same with ANSI mode on or off and in any session time zone.
"""

from accesslens.functions.scalars import (
    RESOURCE_TYPES,
    STATUS_CLASSES,
    WEEKDAY_NAMES,
    epoch_to_wallclock,
    floor_ratio,
    hour_label,
    hour_of_day,
    is_error,
    is_success,
    lenient_int,
    percent,
    resource_type,
    status_class,
    wallclock_from_text,
    weekday_name,
    weekday_number,
)

__all__ = [
    "RESOURCE_TYPES",
    "STATUS_CLASSES",
    "WEEKDAY_NAMES",
    "epoch_to_wallclock",
    "floor_ratio",
    "hour_label",
    "hour_of_day",
    "is_error",
    "is_success",
    "lenient_int",
    "percent",
    "resource_type",
    "status_class",
    "wallclock_from_text",
    "weekday_name",
    "weekday_number",
]

"""Durations given as ``"15 minutes"``-style text or as seconds."""

from __future__ import annotations

_UNIT_SECONDS = {
    "millisecond": 0.001, "milliseconds": 0.001, "ms": 0.001,
    "second": 1, "seconds": 1, "s": 1, "sec": 1,
    "minute": 60, "minutes": 60, "min": 60, "m": 60,
    "hour": 3600, "hours": 3600, "h": 3600,
    "day": 86400, "days": 86400, "d": 86400,
}


def seconds(duration) -> int:
    """Whole seconds in a duration such as ``"60 minutes"`` or ``300``."""
    if isinstance(duration, (int, float)):
        return int(duration)
    amount, unit = str(duration).strip().split()
    value = float(amount) * _UNIT_SECONDS[unit.lower()]
    if value != int(value):
        raise ValueError(f"duration {duration!r} is not a whole number of seconds")
    return int(value)

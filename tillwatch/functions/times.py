"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A sale or call is late if it arrives more than this long after its event time.
ALLOWED_LATENESS = HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time_col: str) -> Column:
    """Convert the ``timestamp_ntz`` column ``time_col`` to microseconds since the Unix epoch."""
    return expr(f"({time_col} - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_to(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return micros - pmod(micros, lit(step))


def ceil_to(micros: Column, step: int) -> Column:
    """Round ``micros`` up to a multiple of ``step``."""
    return micros + pmod(-micros, lit(step))


def to_epoch_period(micros: Column, period_micros: int) -> Column:
    """Convert ``micros`` to whole periods, such as hours or days, since the Unix epoch."""
    return call_function("div", floor_to(micros, period_micros), lit(period_micros))


def to_epoch_day(time_col: str) -> Column:
    """Convert the ``timestamp_ntz`` column ``time_col`` to days since the Unix epoch."""
    return to_epoch_period(to_micros(time_col), DAY)


def per_second(count_col: str, duration_micros: Column | int) -> Column:
    """Return the per-second rate of ``count_col`` over ``duration_micros``."""
    return col(count_col) / (duration_micros / SECOND)


def is_late(event_time_col: str, arrival_time_col: str) -> Column:
    """Return true if the delay from event time to arrival time exceeds ``ALLOWED_LATENESS``."""
    return to_micros(arrival_time_col) - to_micros(event_time_col) > ALLOWED_LATENESS

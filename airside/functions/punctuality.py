"""Column expressions for flight event times, delays and report filters.

These expressions reference the enriched flight columns by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.times import minutes_between
from airside.rules import ARRIVAL, DEFAULT_RULES, DEPARTURE, Rules
from airside.schemas import STATUS_COLUMN

# Punctuality statuses, from highest precedence to the default.
CANCELLED = "Cancelled"
DIVERTED = "Diverted"
LATE = "Late"
DELAYED = "Delayed"
EARLY = "Early"
ON_TIME = "OnTime"


def is_arrival() -> Column:
    return F.col("flightDirection") == ARRIVAL


def is_departure() -> Column:
    return F.col("flightDirection") == DEPARTURE


def is_operating_flight() -> Column:
    """Return true unless the feed explicitly marks the flight as a codeshare."""
    return ~F.col("isOperationalFlight").eqNullSafe(False)


def has_status(*statuses: str) -> Column:
    return F.col(STATUS_COLUMN).isin(*statuses)


def is_behind_schedule() -> Column:
    return has_status(LATE, DELAYED)


def has_valid_delay() -> Column:
    """Check whether the delay is non-null and the flight was neither cancelled nor diverted."""
    return F.col("delay_minutes").isNotNull() & ~has_status(CANCELLED, DIVERTED)


def event_time() -> Column:
    """Return the actual landing time, falling back to the estimated, then the scheduled time."""
    return F.coalesce("actualLandingTime", "estimatedLandingTime", "scheduleDateTime")


def traffic_time() -> Column:
    """Return the time used for traffic counts: event time for arrivals, else scheduled time."""
    return F.when(is_arrival(), event_time()).otherwise(F.col("scheduleDateTime"))


def delay_minutes() -> Column:
    """Return the delay in minutes; negative if early and null if there is no scheduled time."""
    return minutes_between(F.col("scheduleDateTime"), event_time())


def punctuality_status(
    states: Column, delay: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the first matching status. A null delay is treated as on time."""
    conditions = {
        CANCELLED: states.contains(rules.cancelled_state),
        DIVERTED: states.contains(rules.diverted_state),
        LATE: delay >= rules.late_from_minutes,
        DELAYED: delay >= rules.delayed_from_minutes,
        EARLY: delay <= rules.early_up_to_minutes,
    }
    return F.coalesce(
        *(F.when(cond, status) for status, cond in conditions.items()), F.lit(ON_TIME)
    )

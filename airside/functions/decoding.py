"""Column expressions that decode feed codes into human-readable labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.nested import strip_list_syntax
from airside.rules import ARRIVAL, DEFAULT_RULES, DEPARTURE, Rules

LIST_SEPARATOR = ", "
LEG_SEPARATOR = " -> "
BELT_PREFIX = "Belt "


def recode(value: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up a value in a small mapping, returning ``default`` if it is unmapped or null."""
    return F.coalesce(
        *(F.when(value == old, new) for old, new in mapping.items()), default
    )


def repaired_country(country: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Trim a country name and correct the feed's known misspellings."""
    return recode(F.trim(country), rules.country_repairs, default=F.trim(country))


def normalised_code(code: Column) -> Column:
    """Trim and uppercase an airport code."""
    return F.upper(F.trim(code))


def has_any_state(states: Column, codes: Iterable[str]) -> Column:
    """Check whether the ``states`` string contains any of ``codes``. False for null input."""
    has_match = reduce(
        operator.or_, (states.contains(code) for code in codes), F.lit(False)
    )
    return has_match.eqNullSafe(True)


def state_labels(states: Column, labels: Mapping[str, str]) -> Column:
    """Concatenate the labels of the codes found in ``states``, in mapping order; '' if none."""
    matched_labels = (
        F.when(states.contains(code), label) for code, label in labels.items()
    )
    return F.concat_ws(LIST_SEPARATOR, *matched_labels)


def state_codes(states: Column, codes: Iterable[str]) -> Column:
    """Concatenate the ``codes`` found in ``states``, in the given order; '' if none."""
    return state_labels(states, {code: code for code in codes})


def belt_label(belts: Column) -> Column:
    """Format a serialized belt list as a passenger-facing label, such as ``Belt 17, 18``."""
    return F.concat(F.lit(BELT_PREFIX), strip_list_syntax(belts))


def labelled_belts(label: Column) -> Column:
    """Parse a belt label into an array of distinct belts."""
    belts = F.split(F.substr(label, F.lit(len(BELT_PREFIX) + 1)), LIST_SEPARATOR)
    return F.array_distinct(F.array_remove(belts, ""))


def border_label(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a border regime code to its EU/Schengen label."""
    return recode(code, rules.border_labels, default=F.lit(rules.unknown_border_label))


def visa_required(flag: Column) -> Column:
    """Convert the visa flag to a boolean, preserving nulls."""
    return flag == "true"


def route_stops(destinations: Column) -> Column:
    """Split a serialized destination list into unmodified airport codes; null if it is empty."""
    stripped = strip_list_syntax(destinations)
    return F.when(stripped != "", F.split(stripped, LIST_SEPARATOR))


def is_inbound(
    direction: Column, states: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Check whether the direction or states mark a route as inbound and neither marks it outbound.

    Airborne and cancelled flights are treated as outbound, even if they are arrivals.
    """
    inbound = direction.eqNullSafe(ARRIVAL) | has_any_state(
        states, rules.inbound_states
    )
    outbound = direction.eqNullSafe(DEPARTURE) | has_any_state(
        states, (*rules.outbound_states, rules.cancelled_state)
    )
    return inbound & ~outbound


def directional_route(
    direction: Column,
    states: Column,
    destinations: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """A route with the hub at the proper end, such as ``AMS -> LPA -> JFK``. Never null."""
    inbound = is_inbound(direction, states, rules)
    stops = F.coalesce(strip_list_syntax(destinations), F.lit(""))
    return F.concat_ws(
        LEG_SEPARATOR,
        F.when(~inbound, rules.hub),
        F.replace(stops, F.lit(LIST_SEPARATOR), F.lit(LEG_SEPARATOR)),
        F.when(inbound, rules.hub),
    )

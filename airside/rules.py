"""Business rules: code mappings and thresholds that can be overridden per airport."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# The feed's documented flight state codes and their labels, in display order.
STATE_LABELS = {
    "SCH": "Scheduled",
    "EXP": "Expectation Updated",
    "AIR": "Airborne",
    "ARR": "Arrival",
    "LND": "Landed",
    "DEP": "Departed",
    "CNX": "Cancelled",
    "BRD": "Boarding",
    "GCH": "Gate Changed",
    "GTD": "Guaranteed Departure",
    "FIB": "Filed But Not Active",
    "FIR": "Flight In Radar",
}

# The feed's border regime codes and their labels.
BORDER_LABELS = {
    "S": "In EU, Schengen area",
    "E": "In EU, not in Schengen area",
    "N": "Non-Schengen area",
    "O": "Outside EU",
}
UNKNOWN_BORDER_LABEL = "Unknown EU or Schengen status"

# Corrections for country names that are truncated, duplicated or misspelled in the feed.
COUNTRY_CORRECTIONS = {
    "French Polynes": "French Polynesia",
    "Surinam": "Suriname",
    "United Arab Emirates (the)United Arab Emirates (the)": "United Arab Emirates",
}

ARRIVAL = "A"
DEPARTURE = "D"


@dataclass(frozen=True, eq=False)
class Rules:
    """Airport and feed configuration used by the transformations.

    Decoding drops any code not in ``state_labels``. The diversion code is undocumented and
    therefore excluded by default; add it to report flights as diverted.
    """

    hub: str = "AMS"
    time_zone: str = "CET"

    state_labels: Mapping[str, str] = field(default_factory=STATE_LABELS.copy)
    outbound_states: Sequence[str] = ("AIR", "DEP", "GTD", "BRD", "FIB", "FIR")
    inbound_states: Sequence[str] = ("ARR", "LND")
    cancelled_state: str = "CNX"
    diverted_state: str = "DIV"
    departed_state: str = "DEP"

    border_labels: Mapping[str, str] = field(default_factory=BORDER_LABELS.copy)
    unknown_border_label: str = UNKNOWN_BORDER_LABEL
    country_repairs: Mapping[str, str] = field(default_factory=COUNTRY_CORRECTIONS.copy)

    late_from_minutes: int = 40
    delayed_from_minutes: int = 1
    early_up_to_minutes: int = -1

    @classmethod
    def from_file(cls, path: str) -> "Rules":
        """Load rules from a TOML file. Each field it sets replaces the default without merging."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


DEFAULT_RULES = Rules()

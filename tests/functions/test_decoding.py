from functools import partial

from airside import Rules
from airside.functions import decoding
from airside.rules import STATE_LABELS
from tests.builders import evaluate


def test_country_names_are_trimmed_and_corrected_on_exact_match(spark):
    expected = {
        " French Polynes ": "French Polynesia",
        "Surinam": "Suriname",
        "United Arab Emirates (the)United Arab Emirates (the)": "United Arab Emirates",
        "surinam": "surinam",
        "\tSurinam": "\tSurinam",
        "  ": "",
        None: None,
    }

    assert evaluate(spark, decoding.repaired_country, expected) == expected


def test_normalised_code_trims_spaces_but_not_tabs(spark):
    expected = {" lpa ": "LPA", "jfk\t": "JFK\t", None: None}

    assert evaluate(spark, decoding.normalised_code, expected) == expected


def test_known_states_are_deduplicated_in_display_order(spark):
    expected = {
        "['FIR', 'SCH', 'FIR']": "SCH, FIR",
        '["LND", "DIV"]': "LND",
        "['sch']": "",
        "[]": "",
        None: "",
    }

    assert (
        evaluate(spark, partial(decoding.state_codes, codes=STATE_LABELS), expected)
        == expected
    )


def test_state_labels_follow_display_order(spark):
    expected = {"['FIB', 'EXP']": "Expectation Updated, Filed But Not Active", None: ""}
    decode_labels = partial(decoding.state_labels, labels=STATE_LABELS)

    assert evaluate(spark, decode_labels, expected) == expected


def test_belt_labels(spark):
    expected = {
        "['17']": "Belt 17",
        "['3', '4']": "Belt 3, 4",
        "[]": "Belt ",
        None: None,
    }

    assert evaluate(spark, decoding.belt_label, expected) == expected


def test_labelled_belts_removes_duplicates(spark):
    expected = {"Belt 3, 4, 3": ["3", "4"], "Belt ": [], None: None}

    assert evaluate(spark, decoding.labelled_belts, expected) == expected


def test_border_classes_fall_back_to_unknown(spark):
    expected = {
        "S": "In EU, Schengen area",
        "E": "In EU, not in Schengen area",
        "N": "Non-Schengen area",
        "O": "Outside EU",
        **dict.fromkeys(("s", "", None), "Unknown EU or Schengen status"),
    }

    assert evaluate(spark, decoding.border_label, expected) == expected


def test_missing_visa_flag_is_null_not_false(spark):
    expected = {"true": True, "True": False, "false": False, None: None}

    assert evaluate(spark, decoding.visa_required, expected) == expected


def test_route_stops_preserves_order_duplicates_and_case(spark):
    expected = {"['LPA', 'jfk', 'LPA']": ["LPA", "jfk", "LPA"], "[]": None, None: None}

    assert evaluate(spark, decoding.route_stops, expected) == expected


def test_route_ends_at_hub_only_when_unambiguously_inbound(spark):
    expected = {
        ("A", "['SCH']", "['LPA']"): "LPA -> AMS",
        ("A", None, "['JFK', 'LPA']"): "JFK -> LPA -> AMS",
        (None, "['LND']", "['LPA']"): "LPA -> AMS",
        ("D ", "['ARR']", "['LPA']"): "LPA -> AMS",
        ("D", "['SCH']", "['LPA', 'JFK']"): "AMS -> LPA -> JFK",
        ("D", "['LND']", "['LPA']"): "AMS -> LPA",
        ("A", "['AIR']", "['LPA']"): "AMS -> LPA",
        ("A", "['LND', 'CNX']", "['LPA']"): "AMS -> LPA",
        ("a", "['SCH']", "['LPA']"): "AMS -> LPA",
        ("A", "[]", "[]"): " -> AMS",
        (None, None, None): "AMS -> ",
    }

    assert (
        evaluate(spark, decoding.directional_route, expected, *["string"] * 3)
        == expected
    )


def test_hub_and_outbound_states_are_configurable(spark):
    decode_route = partial(
        decoding.directional_route, rules=Rules(hub="CDG", outbound_states=())
    )
    expected = {("A", "['AIR']", "['LPA']"): "LPA -> CDG"}

    assert evaluate(spark, decode_route, expected, *["string"] * 3) == expected

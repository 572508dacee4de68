"""Tests for nested value parsing. The truncated and malformed inputs are intentional."""

from pyspark.sql import functions as F

from airside.functions import nested
from tests.builders import evaluate

SPECIAL_CHARACTER_TEXTS = (
    "SCH",
    "",
    "a, b",
    "it's",
    '"x"',
    "', '",
    "a\\b",
    "[]",
    "a\nb",
    "é\U0001f6eb",
)


def test_parse_list_accepts_single_and_double_quotes(spark):
    expected = {
        "['SCH', 'EXP', 'SCH']": ["SCH", "EXP", "SCH"],
        '["sch","DIV"]': ["sch", "DIV"],
        "['a', \"it's\"]": ["a", "it's"],
        "['']": [""],
        "['a', null]": ["a", None],
        "[]": [],
    }

    assert evaluate(spark, nested.parse_list, expected) == expected


def test_parse_list_returns_null_for_malformed_input(spark):
    texts = (
        None,
        "",
        "SCH",
        "['SCH', 'EX",
        "['SCH', None]",
        "['SCH'] and more",
        "{'a': 'b'}",
    )

    assert evaluate(spark, nested.parse_list, texts) == dict.fromkeys(texts)


def test_parse_list_does_not_truncate_long_lists(spark):
    items = ["SCH", "EXP"] * 50_000

    assert evaluate(spark, nested.parse_list, [repr(items)]) == {repr(items): items}


def test_parse_aircraft_type_returns_struct_or_null(spark):
    expected = {
        "{'iataMain': 'Q72', 'iataSub': 'Q7W'}": {"iataMain": "Q72", "iataSub": "Q7W"},
        '{"iataSub": "Q7", "iataMain": "Q720"}': {"iataMain": "Q720", "iataSub": "Q7"},
        "{'iataMain': 'Q72'}": {"iataMain": "Q72", "iataSub": None},
        "{'iataMain': 'Q72', 'iataSub': None}": None,
        "{'iataMain': \"Q'2\", 'iataSub': 'Q7W'}": None,
        "{'iataMain': 'Q72', 'iataS": None,
        "{'iataMain': 'Q72', 'iataSub': 'Q7W'}}": None,
        None: None,
    }

    assert evaluate(spark, nested.parse_aircraft_type, expected) == expected


def test_parse_public_name_handles_mixed_quotes_and_escapes(spark):
    expected = {
        "{'dutch': \"'s-Land\", 'english': 'Land'}": {
            "dutch": "'s-Land",
            "english": "Land",
        },
        r"{'dutch': 'Z\u00fcrich', 'english': 'a\'b'}": {
            "dutch": "Zürich",
            "english": "a'b",
        },
        "{'english': 'None'}": {"dutch": None, "english": "None"},
        "{'dutch': 'Parijs', 'english': None}": None,
    }

    assert evaluate(spark, nested.parse_public_name, expected) == expected


def test_list_serialization_round_trips(spark):
    lists = [
        ((),),
        (SPECIAL_CHARACTER_TEXTS,),
        (("a", None),),
        *(((text,),) for text in SPECIAL_CHARACTER_TEXTS),
    ]

    parsed = evaluate(
        spark,
        lambda items: nested.parse_list(nested.serialize_list(items)),
        lists,
        "array<string>",
    )

    assert parsed == {(items,): list(items) for (items,) in lists}


def test_struct_serialization_round_trips(spark):
    def round_trip(text):
        aircraft = F.struct(text.alias("iataMain"), F.lit("Q7W").alias("iataSub"))
        return nested.parse_aircraft_type(
            nested.serialize_struct(aircraft, ["iataMain", "iataSub"])
        )

    texts = (*SPECIAL_CHARACTER_TEXTS, None)

    assert evaluate(spark, round_trip, texts) == {
        text: {"iataMain": text, "iataSub": "Q7W"} for text in texts
    }


def test_input_with_trailing_content_parses_to_null(spark):
    lists = "['A'], 'x': 1", "['A'], ['B']", "['A']]", "['A'],"
    aircraft = "{'iataMain': 'Q72'}, 'iataSub': 'Q7W'", "{'iataMain': 'Q72'}, {}"

    assert evaluate(spark, nested.parse_list, lists) == dict.fromkeys(lists)
    assert evaluate(spark, nested.parse_aircraft_type, aircraft) == dict.fromkeys(
        aircraft
    )

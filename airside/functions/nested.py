"""Serialization and parsing of nested values.

The raw layer stores lists as ``['SCH', 'EXP']`` and objects as single- or double-quoted JSON.
Nearly all values are short, simple codes, which take a fast path that skips the JSON parser.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.schemas import DESTINATIONS, FLIGHTS

_SIMPLE_LIST_PATTERN = r"^\['\w*+'(?:, '\w*+')*+\]\z"
_SIMPLE_AIRCRAFT_PATTERN = r"^\{'iataMain': '\w{3}', 'iataSub': '\w{3}'\}\z"
_ESCAPED_APOSTROPHE = r"\u0027"
_SENTINEL = f"m{uuid4().hex[:12]}"


def parse_strict_json(
    text: Column, sql_type: str, single_quotes: bool = False
) -> Column:
    """Parse exactly one JSON object or array of strings, returning null for any other input.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect this, the input is wrapped in a two-element array with a random sentinel second.
    Input that closes or extends the array displaces the sentinel and is rejected.
    """
    if is_object := sql_type.startswith("struct<"):
        sql_type = f"{sql_type[:-1]},{_SENTINEL}:string>"
        sentinel = f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    else:
        sentinel = f'["{_SENTINEL}"]'
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel}]}}")),
        f"{_SENTINEL} array<{sql_type}>, broken string",
        {
            "columnNameOfCorruptRecord": "broken",
            "allowSingleQuotes": str(single_quotes).lower(),
            "allowNonNumericNumbers": "false",
        },
    )

    def is_valid(result: Column) -> Column:
        second_item = F.get(result[_SENTINEL], 1)
        parsed_sentinel = second_item[_SENTINEL] if is_object else F.get(second_item, 0)
        return result["broken"].isNull() & (parsed_sentinel == _SENTINEL)

    # Filter a single-element array to validate the result without parsing it twice.
    values = F.get(F.filter(F.array(parsed), is_valid), 0)[_SENTINEL]
    if is_object:
        values = F.transform(
            F.slice(values, 1, 1), lambda value: value.dropFields(_SENTINEL)
        )
    return F.get(values, 0)


def parse_list(text: Column) -> Column:
    """List text as ``array<string>``; null if it is unreadable."""
    inner = F.substring(text, 3, F.length(text) - 4)
    return F.when(text.rlike(_SIMPLE_LIST_PATTERN), F.split(inner, "', '")).otherwise(
        parse_strict_json(text, "array<string>", single_quotes=True)
    )


def parse_aircraft_type(text: Column) -> Column:
    """Parse a serialized aircraft type into a struct of ``iataMain`` and ``iataSub``.

    Every apostrophe is treated as a quote, so one inside a code makes the input unparseable.
    """
    fast_path = F.struct(
        text.substr(15, 3).alias("iataMain"), text.substr(33, 3).alias("iataSub")
    )
    return F.when(text.rlike(_SIMPLE_AIRCRAFT_PATTERN), fast_path).otherwise(
        parse_strict_json(
            F.replace(text, F.lit("'"), F.lit('"')), FLIGHTS.fields["aircraftType"]
        )
    )


def parse_public_name(text: Column) -> Column:
    """Parse a serialized airport name into a struct of ``dutch`` and ``english``."""
    return parse_strict_json(
        text, DESTINATIONS.fields["publicName"], single_quotes=True
    )


def strip_list_syntax(text: Column) -> Column:
    """Remove brackets and single quotes from a serialized list: ``['3', '4']`` becomes ``3, 4``."""
    # Three byte-wise replacements run several times faster than one translate().
    for char in "[]'":
        text = F.replace(text, F.lit(char))
    return text


def serialize_list(items: Column) -> Column:
    """Spell an ``array<string>`` for the raw layer, so that ``parse_list`` restores it."""

    def serialize_item(item: Column) -> Column:
        return F.when(item.rlike(r"['\\\x00-\x1f]"), _to_json_string(item)).otherwise(
            _quote(item)
        )

    return F.concat(
        F.lit("["),
        F.array_join(F.transform(items, serialize_item), ", ", "null"),
        F.lit("]"),
    )


def serialize_struct(value: Column, fields: Iterable[str]) -> Column:
    """Serialize a struct of strings for the raw layer, omitting null fields.

    Apostrophes are escaped so that parsers do not treat them as quotes.
    """

    def serialize_field(name: str) -> Column:
        text = value[name]
        escaped = F.replace(
            _to_json_string(text), F.lit("'"), F.lit(_ESCAPED_APOSTROPHE)
        )
        quoted = F.when(text.rlike(r"""['"\\\x00-\x1f]"""), escaped).otherwise(
            _quote(text)
        )
        return F.concat(F.lit(f"'{name}': "), quoted)

    members = F.concat_ws(", ", *map(serialize_field, fields))
    return F.when(value.isNotNull(), F.concat(F.lit("{"), members, F.lit("}")))


def _quote(text: Column) -> Column:
    return F.concat(F.lit("'"), text, F.lit("'"))


def _to_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

"""Synthetic training data for PII detection when no labelled data is available.

All values are randomly generated: PII in common formats, and hard negatives such as dates, amounts,
order numbers and hashes. Both appear with and without a preceding cue word.
"""

import string
from collections.abc import Iterator
from random import Random

from airside.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

Example = tuple[str, list[Span]]

# Possible values for each template wildcard. "~" is handled separately and expands to a word.
_WILDCARDS = {
    "#": string.digits,
    "!": string.digits[2:],
    "%": range(256),
    "^": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "&": [f"{day_or_month:02d}" for day_or_month in range(1, 13)],
}
_FORMATS = {
    "email": (
        *("~@~.~", "~.##@~#.~.~", "~é@~.~", "~ñ~.##@~.~"),
        *("~ @ ~.~", "~ [at] ~ [dot] ~", "~(at)~.~", "~ at ~ dot ~"),
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "2^^^:^^^::^^^:^^",
        ":".join(["^^^#"] * 8),
    ),
    "card": (
        *("#" * 16, "4" + "#" * 15, "5" + "#" * 15),
        *("4### #### #### ####", "5###-####-####-####", "37## ###### #####"),
    ),
    "phone": (
        *("+1 (###) !##-####", "(!##) !##-####", "!##-!##-####", "!##.!##.####"),
        *(
            "+4# ## #### ####",
            "+3##########",
            "0# ## ## ## ##",
            "0## #######",
            "0## #### ####",
        ),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00" + "#" * 18,
        "NL00BANK" + "#" * 10,
        "ES00" + "#" * 20,
        "FR00" + "#" * 23,
    ),
    "secret": ("^" * 40, "^" * 32, "Q#" + "*" * 30, "~_#" + "*" * 35, "X#" + "*" * 18),
}
_NON_PII_FORMATS = (
    *(
        "20##-&-&",
        "&.&.19##",
        "&-&-20##",
        "20##-&-& &:&:&",
        "&:&:&",
        "19##-20##",
        "19## 19## 20##",
    ),
    *(
        "! ### ###",
        "!#.###.###",
        "$!######",
        "!###### €",
        "#.########",
        "!#.###### !.######",
    ),
    *(
        "!######",
        "!########",
        "1#########",
        "1############",
        "978-#-###-#####-#",
        "978##########",
    ),
    *(
        "% % % % % % %",
        "# ## # ## ### #",
        "!.#.####.###",
        "%.%.%.!##.%",
        "~ @ !.##",
        "~-~-~-20##",
    ),
    *(
        "~/~/~_#/~",
        "^^^^^^^^-^^^^-4^^^-a^^^-^^^^^^^^^^^^",
        "^" * 40,
        "^" * 32,
        "AB" + "#" * 14,
    ),
)
_AMBIGUOUS_NON_PII_FORMATS = (
    "#" * 16,
    "#" * 14,
    "###-###-####",
    "%.#.#.#",
    "Q#" + "*" * 20,
)
_ENDINGS = ("", "", "", "", ".", ",", ";", "!", " |", ")", ".\n")


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield short texts with labelled PII spans. Output is deterministic for a given seed."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice(KINDS) if rng.random() < 0.6 else None
            prefix, value = _generate_pii(kind, rng) if kind else _generate_non_pii(rng)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + ('"' if prefix.endswith('"') else "")
                + rng.choice(_ENDINGS)
                + " "
            )
        yield text + _random_filler(rng), spans


def _generate_pii(kind: str, rng: Random) -> tuple[str, str]:
    template = rng.choice(_FORMATS[kind])
    value = _fill_template(template, rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        value = rng.choice(("", " ")).join(
            value[i : i + 4] for i in range(0, len(value), 4)
        )
    # A mistyped card number is still PII, so only some get a valid Luhn check digit.
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value[:-1]))
        value = value[:-1] + str(-luhn_remainder(digits + "0") % 10)
    is_hash_like = kind == "secret" and "^" in template
    return (
        _random_cue_prefix(CUES[kind], rng)
        if is_hash_like or rng.random() < 0.4
        else ""
    ), value


def _generate_non_pii(rng: Random) -> tuple[str, str]:
    template = rng.choice(_NON_PII_FORMATS + _AMBIGUOUS_NON_PII_FORMATS)
    has_cue = template in _AMBIGUOUS_NON_PII_FORMATS or rng.random() < 0.3
    return _random_cue_prefix(NON_PII_CUES, rng) if has_cue else "", _fill_template(
        template, rng
    )


def _random_cue_prefix(cues: list[str], rng: Random) -> str:
    return rng.choice(cues) + rng.choice((" ", ": ", " is ", " number ", "=", ' = "'))


def _random_filler(rng: Random) -> str:
    return "".join(
        f"{_random_word(rng)}{rng.choice(_ENDINGS)} " for _ in range(rng.randrange(4))
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        (
            _random_word(rng)
            if char == "~"
            else str(rng.choice(_WILDCARDS.get(char, char)))
        )
        for char in template
    )

"""Synthetic sentences with annotated PII spans, used to train the built-in model.

All names, addresses, numbers and keys are randomly generated. A model trained on annotated text
from your own domain will perform better; see ``train_pii_model``.
"""

import random
import re
import string
from collections.abc import Iterator

from leadledger.llm.pii_patterns import Span, passes_luhn
from leadledger.llm.pii_segments import TITLES
from leadledger.llm.words import FUNCTION_WORDS

# Each entry is (kind, prefixes, value formats). In a format, # is a digit, and placeholders in
# braces are filled by ``_fill_slot``. A kind of None marks hard negatives that only resemble PII.
_TEMPLATES: list[tuple[str | None, tuple[str, ...], tuple[str, ...]]] = [
    (
        "email",
        ("", "", "", "mail ", "contact: ", "<"),
        (
            "{user}@{word}.{domain}",
            "{user}@{word}#.{word}.{domain}",
            "{user} [at] {word} [dot] {domain}",
            "{user}(at){word}(dot){domain}",
            "{user} (at) {word}.{domain}",
            "{user}[at]{word}.{domain}",
            "{user} @ {word}.{domain}",
        ),
    ),
    (
        "ip",
        ("", "", "host ", "from "),
        (
            "{octet}.{octet}.{octet}.{octet}",
            "2001:db8:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
        ),
    ),
    ("card", ("", "", "card ", "Visa "), ("{card}",)),
    ("card", ("card ", "card number ", "Visa ", "Mastercard "), ("{no_card}",)),
    (
        "phone",
        ("", "", "call ", "Tel. ", "phone: "),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
    ),
    (
        "phone",
        ("call ", "Tel. ", "phone: ", "fax ", "mobile "),
        ("##########", "###-####", "### ### ####"),
    ),
    ("national_id", ("", "SSN ", "SSN: ", "social security number "), ("###-##-####",)),
    (
        "secret",
        (
            'token = "',
            "token: ",
            'api_key = "',
            "key=",
            "secret: ",
            "password: ",
            "Bearer ",
        ),
        ("{hex}", "{key}"),
    ),
    (
        "name",
        (
            *(f"{title}{dot} " for title in TITLES for dot in ("", ".")),
            "my name is ",
            "Name: ",
        ),
        ("{Word}", "{Word} {Word}", "{Word} {Word}", "{Word} {Word}-{Word}"),
    ),
    ("name", ("my name is ", "Name: ", "name: "), ("{Word}", "{Word} {Word}")),
    (
        "address",
        ("", "", "at ", "address: "),
        (
            "{house} {Word} {street}",
            "{house} {Word} {street}",
            "{house} {Word} {Word} {street}",
            "{house} rue {Word}",
            "Calle {Word} {house}",
        ),
    ),
    (None, ("", "", "", "order ", "invoice "), ("{no_card}",)),
    (
        None,
        (
            "",
            "",
            "Version ",
            "version ",
            "page ",
            "in ",
            "ISBN ",
            "$",
            "No. ",
            "CC BY ",
        ),
        (
            "#",
            "##",
            "####",
            "#.#",
            "#.##.#",
            "##,###.##",
            "####-##-##",
            "##/##/####",
            "##:##",
        ),
    ),
    (
        None,
        ("", "", "commit ", "id ", "build "),
        (
            "{hex}",
            "##########",
            "9##.###.#.####",
            "978-#-###-#####-#",
            "{house} {Word}",
            "{word}#",
        ),
    ),
    (None, ("the name of ", "name ", "a name is ", "@"), ("{word}", "{word} {word}")),
]

_STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, PII spans) pairs, each with one or two generated values among filler words."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for kind, prefixes, formats in rng.choices(_TEMPLATES, k=rng.randint(1, 2)):
            prefix = rng.choice(prefixes)
            value = re.sub(
                r"#|\{(\w+)\}", lambda m: _fill_slot(rng, m[1]), rng.choice(formats)
            )
            text += prefix + value
            if kind:
                spans.append(Span(kind, len(text) - len(value), len(text)))
            suffix = {'"': '"', "<": ">"}.get(prefix[-1:], "")
            text += (
                suffix
                + rng.choice((" ", " ", " ", ". ", ", ", "\n", "!! "))
                + _random_filler(rng)
            )
        yield text.rstrip(), spans


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in syllables
    )


def _random_filler(rng: random.Random) -> str:
    text = ""
    for _ in range(rng.randint(0, 5)):
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else _random_word(rng)
        apply_case = rng.choices((str.lower, str.title, str.upper), (15, 4, 1))[0]
        text += (
            apply_case(word) + rng.choices((" ", ", ", ". ", " | "), (16, 2, 2, 1))[0]
        )
    return text


def _random_card_number(rng: random.Random, is_valid: bool) -> str:
    payload = "".join(rng.choices(string.digits, k=15))
    digits = payload + rng.choice(
        [d for d in string.digits if passes_luhn(payload + d) == is_valid]
    )
    return rng.choice(("", "", " ", "-", ".")).join(re.findall("....", digits))


def _fill_slot(rng: random.Random, slot: str | None) -> str:
    word = _random_word(rng)
    match slot:
        case None:
            return rng.choice(string.digits)
        case "word" | "Word":
            return word.title() if slot.istitle() else word
        case "user":
            return word + rng.choice(
                ("", "", f".{_random_word(rng)}", f".{rng.randint(1, 99)}", "7")
            )
        case "domain":
            return rng.choice(("com", "org", "net", "edu", "de", "fr", "es"))
        case "octet" | "house":
            return str(
                rng.randint(1, 255) if slot == "octet" else int(10 ** rng.uniform(0, 4))
            )
        case "quad" | "hex":
            size = 4 if slot == "quad" else rng.choice((32, 40, 64))
            return "".join(rng.choices("0123456789abcdef", k=size))
        case "key":
            return (
                "".join(rng.choices(string.ascii_letters, k=rng.randint(9, 40))) + "42"
            )
        case "card" | "no_card":
            return _random_card_number(rng, slot == "card")
        case "street":
            return rng.choice(_STREET_SUFFIXES)
    raise ValueError(f"unknown slot {slot}")

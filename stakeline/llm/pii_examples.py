"""Generate synthetic training examples for the PII detector from templates.

Real PII annotations can rarely be shared, so every value here is random. Entities appear among
filler words, next to each other, and beside *decoys* (hard negatives that resemble PII).
"""

import string
from collections.abc import Iterator
from random import Random

from stakeline.llm.pii_features import (
    CUES,
    KEY_PREFIXES,
    SECRET_CUES,
    STREET_WORDS,
    TITLES,
)
from stakeline.llm.pii_patterns import KINDS, Span, luhn_sum

# Template syntax: # is a random digit, {name} is a random value, and «» enclose the entity.
ENTITY_FORMATS = {
    "email": (
        "«{word}@{word}.{domain}»",
        "«{word}.##@{word}#.{word}.{domain}»",
        "«{word} at {word} dot {domain}»",
        "«{word} [at] {word} [dot] {domain}»",
        "«{word}(at){word}(dot){domain}»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»",
        "«{octet}.{octet}.{octet}.{octet}»:####",
        "from «{octet}.{octet}.{octet}.{octet}»",
    ),
    "card": ("«{card}»", "«{grouped_card}»", "card «{card}»"),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ### ### ####»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
    ),
    "name": (
        "{title} «{Word}»",
        "{title}. «{Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word} {Word}»",
        "my name is «{Word} {Word}»",
        "Name: «{Word} {Word}»",
    ),
    "address": ("«{number} {Word} {street}»", "«{number} {Word} {Word} {street}»"),
    "birth_date": (
        "born «{date}»",
        "born on «{date}»",
        "date of birth: «{date}»",
        "DOB «{date}»",
    ),
    "national_id": ("«###-##-####»", "SSN: «###-##-####»"),
    "iban": (
        "«{country}## #### #### #### #### ##»",
        "IBAN «{country}## #### #### #### ####»",
    ),
    "secret": (
        '{secret_cue} = "«{code}»"',
        "api_{secret_cue}='«{code}»'",
        '"{secret_cue}": "«{code}»"',
        "{secret_cue}=«{code}»",
        "{secret_cue}: «{code}»",
        "{secret_cue} «{code}»",
        "«{access_key}»",
        "«ghp_{code}»",
        "«sk-{code}»",
    ),
}
DECOY_FORMATS = (
    "version #",
    "Version #.#",
    "{country}-{country} #.#",
    "v#.##.#",
    "{number}",
    "{number} {Word}",
    "{number} {number} {number}",
    "{number}, {number} and {number}",
    "({number})",
    "19##-20##",
    "{date}",
    "updated on {date}",
    "##:##:##",
    "$#,###.##",
    "##.#%",
    "ISBN 978-#-###-#####-#",
    "{octet}.9##.{octet}.{octet}",
    "{not_card}",
    "order {not_card}",
    "{code}",
    "commit {code}",
    'id = "{code}"',
    "{word}#",
    "@{word}",
    "at {word}",
    "{cue} {word}",
    "the {cue} is {word}",
    "{word} {secret_cue}. {Word}",
    "{secret_cue} {number}",
)
# Mimic scraped text: sentences, lists, tables and leftover markup.
_SEPARATORS = (*[" "] * 12, ", ", ". ", ".\n", "\n", "; ", ": ", "? ", " | ", " - ")
_MARKUP = "!#$%&*~"
_KEY_ALPHABET = string.ascii_uppercase + string.digits


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts with their PII spans."""
    generator = _FakeValueGenerator(Random(seed))
    for _ in range(count):
        yield generator.example()


class _FakeValueGenerator:
    """Generates random values for template placeholders."""

    def __init__(self, rng: Random):
        self._random = rng
        self._makers = {
            "word": self._word,
            "Word": lambda: self._word().title(),
            "domain": lambda: rng.choice(("com", "org", "net", "de", "fr")),
            "octet": lambda: rng.randrange(256),
            "number": lambda: rng.randrange(1, 10 ** rng.randint(1, 4)),
            "card": self._card,
            "grouped_card": lambda: rng.choice(" -").join(
                self._quarters(self._card(16))
            ),
            "not_card": lambda: self._card(error=rng.randint(1, 9)),
            "title": lambda: rng.choice(TITLES),
            "street": lambda: rng.choice(STREET_WORDS),
            "date": self._date,
            "country": lambda: self._letters(string.ascii_uppercase, 2),
            "cue": lambda: rng.choice(sorted(CUES)),
            "secret_cue": lambda: rng.choice(SECRET_CUES),
            "code": self._code,
            "access_key": lambda: rng.choice(KEY_PREFIXES)
            + self._letters(_KEY_ALPHABET, 16),
        }

    def __getitem__(self, name: str) -> str | int:
        return self._makers[name]()

    def example(self) -> tuple[str, list[Span]]:
        rng = self._random
        text, spans = "", []
        for _ in range(rng.randint(2, 5)):
            draw = rng.random()
            kind = rng.randrange(len(KINDS))
            if draw < 0.4:
                prefix, _, rest = self._filled(ENTITY_FORMATS[KINDS[kind]]).partition(
                    "«"
                )
                entity, _, suffix = rest.partition("»")
                spans.append(
                    Span(len(text + prefix), kind, len(text + prefix + entity))
                )
                text += prefix + entity + suffix
            elif draw < 0.65:
                text += self._filled(DECOY_FORMATS)
            else:
                text += (
                    self._word()
                    if text[-2:-1].isalnum()
                    else self._filled(("{word}", "{Word}"))
                )
            markup = (
                rng.choice(_MARKUP) * rng.randint(1, 3) if rng.random() < 0.1 else ""
            )
            text += markup + rng.choice(_SEPARATORS)
        return text.upper() if rng.random() < 0.05 else text, spans

    def _filled(self, templates: tuple[str, ...]) -> str:
        template = self._random.choice(templates)
        chars = (
            self._random.choice(string.digits) if char == "#" else char
            for char in template
        )
        return "".join(chars).format_map(self)

    def _letters(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _word(self) -> str:
        return self._letters(string.ascii_lowercase, self._random.randint(2, 10))

    def _code(self) -> str:
        alphabet = self._random.choice(
            ("0123456789abcdef", string.ascii_letters + string.digits)
        )
        return self._letters(alphabet, self._random.choice((11, 23, 31, 39, 63))) + "7"

    def _card(self, length: int | None = None, error: int = 0) -> str:
        payload = self._letters(
            string.digits, (length or self._random.choice((15, 16, 16, 19))) - 1
        )
        return f"{payload}{(error - luhn_sum(payload + '0')) % 10}"

    def _date(self) -> str:
        day, month, year = (
            self._random.randint(*bounds) for bounds in ((1, 28), (1, 12), (1930, 2025))
        )
        return self._random.choice(
            (
                f"{year}-{month:02}-{day:02}",
                f"{day:02}.{month:02}.{year}",
                f"{month}/{day}/{year}",
            )
        )

    @staticmethod
    def _quarters(digits: str) -> list[str]:
        return [digits[start : start + 4] for start in range(0, len(digits), 4)]

"""Synthetic PII training examples for unlabelled corpora. All injected names and numbers are randomly generated."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from itertools import chain, islice, repeat

from riskframe.llm.spans import Span

# Sentences that introduce PII, in English, German, French and Spanish.
INTRO_TEMPLATES = (
    "Mr. {family} agreed.",
    "Mrs. {family}",
    "Ms {given} {family}",
    "Dr. {given} {family}",
    "Prof. {family}",
    "My name is {given} {family}.",
    "Dear {given} {family},",
    "Name: {given} {family}\n",
    "Patient {given} {family} was admitted.",
    "Please contact {given} {family} today.",
    "Kind regards, {given} {family}\n",
    "Herr {family} kommt.",
    "Frau {given} {family}",
    "Mein Name ist {given} {family}.",
    "Monsieur {family}",
    "Madame {given} {family}",
    "Je m'appelle {given} {family}.",
    "Señor {family}",
    "Señora {given} {family}",
    "Me llamo {given} {family}.",
    "She lives at {street}.",
    "Address: {street}\n",
    "Send it to {street}",
    "Call {phone} now.",
    "Phone: {phone}\n",
    "Tel. {phone}",
    "SSN {id}",
    "Social security number: {id}",
    "Passport number {id}",
    "Account no. {id}",
    "IBAN {iban}",
)
PREFIX_TEMPLATES = ("", "", "", "{other} ", "{other}: ", "{number}. ")
# Repeat mentions with no context cue.
MENTION_TEMPLATES = {
    "family": ("{family}", "{family} left early.", "We asked {family} again."),
    "id": ("{id}",),
}
# Non-PII sentences with similar cues, capitalization and numbers.
HARD_NEGATIVES = (
    "The name is too long.",
    "Please contact us today. Call now.",
    "Dear Sir or Madam,",
    "The patient was admitted. The address was wrong.",
    "{word} is a large town. We flew to {word} on Monday.",
    "{word} {other} opened in {year}.",
    "{word} rose again. {other} fell. {word} was flat.",
    "Order {number} shipped on {year}-03-14.",
    "See page {count}, Version 2.0 of the {word} {other} License.",
    "It sold {number} copies in {count} days, a large number.",
    "Why {word} Markets Fear {other} {word} Rules\n",
    "{word} {word} {word} {word} {word} {word}",
    "{number}",
    "{word}",
)
STREET_FORMATS = (
    "{count} {word} Street",
    "{count} {word} Road",
    "{count} {word} Avenue",
    "{count} rue {word}",
)
PHONE_FORMATS = ("###-###-####", "(###) ###-####", "0### ######", "0# ## ## ## ##")
ID_FORMATS = ("###-##-####", "???######", "?########")
FIELD_LABELS = {
    "given": "person",
    "family": "person",
    "street": "address",
    "phone": "phone",
    "id": "id",
    "iban": "id",
}

_UPPERCASE_FRACTION = 0.04


def generate_labelled_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``(text, spans)`` examples by injecting synthetic PII and hard negatives into ``passages``.

    Each passage is used at most once, so the model does not learn to treat real PII in a small corpus as non-PII.
    """
    rng = random.Random(seed)
    for passage in islice(chain(passages, repeat("")), count):
        values = _values(rng)
        words = (
            passage.upper() if rng.random() < _UPPERCASE_FRACTION else passage
        ).split(" ")
        sentences = [
            rng.choice(PREFIX_TEMPLATES) + intro
            for intro in rng.sample(INTRO_TEMPLATES, rng.choice((0, 1, 2, 2)))
        ]
        for field, mentions in MENTION_TEMPLATES.items():
            if any(f"{{{field}}}" in sentence for sentence in sentences):
                sentences += rng.choices(mentions, k=rng.randrange(4))
        sentences += rng.choices(
            HARD_NEGATIVES, k=rng.randrange(3) if len(words) > 9 else 4
        )
        parts = [word.replace("{", "{{").replace("}", "}}") for word in words]
        for sentence in sentences:
            parts.insert(rng.randint(0, len(parts)), sentence)
        yield _fill_template(" ".join(parts), values)


def _fill_template(template: str, values: dict[str, str]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for literal, field, _, _ in string.Formatter().parse(template):
        text += literal + values.get(field, "")
        if field in FIELD_LABELS:
            spans.append(
                Span(FIELD_LABELS[field], len(text) - len(values[field]), len(text))
            )
    return text, spans


def _values(rng: random.Random) -> dict[str, str]:
    def random_name() -> str:
        letters = (
            rng.choice("aeiou" if i % 2 else "bcdfghjklmnprstvwz")
            for i in range(rng.randint(3, 11))
        )
        return "".join(letters).capitalize()

    def fill_pattern(pattern: str) -> str:
        return "".join(
            rng.choice(
                {"#": string.digits, "?": string.ascii_uppercase}.get(char, char)
            )
            for char in pattern
        )

    return {
        **{field: random_name() for field in ("given", "family", "word", "other")},
        "street": rng.choice(STREET_FORMATS).format(
            count=rng.randint(1, 10 ** rng.randint(1, 4)), word=random_name()
        ),
        "phone": fill_pattern(rng.choice(PHONE_FORMATS)),
        "id": fill_pattern(rng.choice(ID_FORMATS)),
        "iban": fill_pattern("??" + "#" * 20),
        "number": fill_pattern("#" * rng.randint(3, 17)),
        "count": str(rng.randint(2, 400)),
        "year": str(rng.randint(1950, 2030)),
    }

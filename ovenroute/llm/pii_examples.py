"""Synthetic training data for the entity tagger, for use with unlabelled corpora.

Sentences with fake names, addresses, secrets and id numbers are inserted into corpus passages,
along with hard negatives that resemble PII. All values are randomly generated.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from ovenroute.llm.word_features import GIVEN_NAMES

# A text and its (kind, start, end) entity spans, with offsets in code points.
Example = tuple[str, list[tuple[str, int, int]]]

KINDS = ("name", "address", "secret", "id")

_CUED_TEMPLATES = """
My name is {name}.|Mr {name}|Mr. {name}|Mrs {name}|Mrs. {name}|Ms {name}|Ms. {name}|Dr {name}
Dr. {name}|Prof. {name}|Dear {name},|Name: {name}|Contact {name}|Contact: {name}|Signed by {name}.
Written by {name}|Regards, {name}|Sincerely, {name}|Patient {name}|Author: {name}|I am {name}.
Monsieur {name}|Madame {name}|Mme {name}|Je m'appelle {name}.|Herr {name}|Frau {name}
Ich heiße {name}.|Mein Name ist {name}.|Señor {name}|Señora {name}|Sra. {name}|Me llamo {name}.
She lives at {address}.|Address: {address}|Send it to {address}|Adresse: {address}
Il habite au {address}.|Sie wohnt in der {address}.|Dirección: {address}|Vive en {address}.
password={secret}|Password: {secret}|The password is {secret}|passwd {secret}|token = "{secret}"
token: {secret}|api_key={secret}|API key: {secret}|secret = '{secret}'|secret_key: {secret}
Bearer {secret}|Passwort: {secret}|mot de passe : {secret}|contraseña: {secret}|apikey={secret}
SSN {id}|SSN: {id}|social security number {id}|Passport number {id}|passport no. {id}|IBAN {id}
IBAN: {id}|account number: {id}|Ausweisnummer {id}|numéro de passeport {id}|DNI {id}
"""
# Maps formats that are recognisable without a context cue to their entity kind. A key is a long
# mix of uppercase letters and digits, which distinguishes it from a non-sensitive plain hash.
_UNCUED_KINDS = {
    "address": "address",
    "full_name": "name",
    "dashed_id": "id",
    "key": "secret",
}
_MENTION_TEMPLATES = (
    "{}|{} said so.|{} agreed|with {}|and {},|by {}.|{}'s|avec {}|mit {}|con {}|, {}"
)
_SUFFIXES = ("", "", "", "", "", "", ".", ",", ";", "!", ")", "**", "\n")
_HARD_NEGATIVE_TEMPLATES = """
in {proper}|the {proper} {proper}|{proper}|{proper} {proper}|from {proper} to {proper}|at {proper}.
{proper} {proper} {proper} {proper}|St {proper}|{proper}, {proper}
under the {proper} {proper} License,
version {number}.{number}|page {number}|{number} {proper}|{proper} {number}|{number}|{digits}
order {digits}|{digits} {digits}|commit {code}|sha256: {code}|{code}|width={number}|id={code}
{date}|{number}-{number}-{number}|{number}.{number}.{number}.{number}|+{number} ({number}) {digits}
the street is|his name is not|a token of|the password is not|the secret of|Dear reader,|Contact us
the key to|I am here.|written by hand|Address the|All rights reserved.|Copyright {number} {proper}
"""
_ADDRESS_TEMPLATES = """
{number} {proper} Street|{number} {proper} Road|{number} {proper} Avenue|{number} {proper} Lane
{number} {proper} St|{number} {proper} Drive|{number} rue {proper}|{number} avenue {proper}
{proper} Straße {number}|{proper} Allee {number}|Calle {proper} {number}|Avenida {proper} {number}
"""


def generate_annotated_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, cycling through ``passages`` (templates only if it is empty)."""
    random = Random(seed)
    # Drop words with digits or "@": they could be real secrets and must not be labelled negative.
    cleaned = [re.sub(r"(?<!\S)\S*[0-9@]\S*", "", passage) for passage in passages] or [
        ""
    ]
    return [_generate_example(random, cleaned[i % len(cleaned)]) for i in range(count)]


def _generate_example(random: Random, passage: str) -> Example:
    segments = [[(word, None)] for word in passage.split(" ")]
    sentences = [
        [
            (
                _fill_template(
                    random, _choose_option(random, _HARD_NEGATIVE_TEMPLATES)
                ),
                None,
            )
        ]
        for _ in range(4)
    ]
    # Use the mention templates for a non-PII proper noun too, so they don't leak the label.
    noun = _generate_value(random, "proper")
    sentences += [
        [(_choose_option(random, _MENTION_TEMPLATES).format(noun), None)]
        for _ in range(3)
    ]
    # Add a run of capitalised words, as seen in headings or spam, as another hard negative.
    word = random.choice([noun, *passage.split()]).capitalize()
    sentences.append([(" ".join([word] * random.randint(2, 6)), None)])
    for generate_entity in (_generate_cued_entity, _generate_uncued_entity) * 2:
        prefix, kind, value, suffix = generate_entity(random)
        sentences.append([(prefix, None), (value, kind), (suffix, None)])
        for _ in range(random.randrange(3) if kind in ("name", "secret") else 0):
            prefix, suffix = _choose_option(random, _MENTION_TEMPLATES).split("{}")
            mention = random.choice([value, *value.split()])
            sentences.append([(prefix, None), (mention, kind), (suffix, None)])
    for sentence in sentences:
        separator = random.choice(["", "", ". ", "\n"])
        segments.insert(
            random.randint(0, len(segments)), [(separator, None), *sentence]
        )

    text, spans = "", []
    for segment in segments:
        for part, kind in segment:
            spans += [(kind, len(text), len(text) + len(part))] if kind else []
            text += part
        text += " "
    return text, spans


def _generate_cued_entity(random: Random) -> tuple[str, str, str, str]:
    """Return ``(prefix, kind, value, suffix)`` for a random entity with a context cue."""
    prefix, kind, suffix = re.split("[{}]", _choose_option(random, _CUED_TEMPLATES))
    return (
        prefix,
        kind,
        _generate_value(random, kind),
        suffix + random.choice(_SUFFIXES),
    )


def _generate_uncued_entity(random: Random) -> tuple[str, str, str, str]:
    fmt = random.choice(list(_UNCUED_KINDS))
    return (
        "",
        _UNCUED_KINDS[fmt],
        _generate_value(random, fmt),
        random.choice(_SUFFIXES),
    )


def _choose_option(random: Random, choices: str) -> str:
    return random.choice(re.split(r"[|\n]", choices.strip()))


def _fill_template(random: Random, template: str) -> str:
    return re.sub(r"\{(\w+)\}", lambda slot: _generate_value(random, slot[1]), template)


def _generate_value(random: Random, kind: str) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            random.choices(alphabet, k=random.randint(min_length, max_length))
        )

    match kind:
        case "proper":
            return random_string(string.ascii_lowercase, 3, 10).capitalize()
        case "number":
            return random_string(string.digits, 1, 4)
        case "date":
            return "-".join(
                random_string(string.digits, size, size) for size in (4, 2, 2)
            )
        case "digits":
            return random_string(string.digits, 6, 19)
        case "code":
            return random_string("0123456789abcdef", 7, 40)
        case "secret":
            alphabets = [
                "abcdef",
                "ABCDEF",
                string.ascii_letters,
                string.ascii_uppercase,
            ]
            return random_string(random.choice(alphabets) + string.digits * 2, 8, 40)
        case "key":
            alphabet = random.choice([string.ascii_letters, string.ascii_uppercase])
            return random_string(alphabet + string.digits * 2, 16, 40)
        case "full_name":
            return _fill_template(random, random.choice(GIVEN_NAMES) + " {proper}")
        case "name":
            return _fill_template(
                random, _choose_option(random, "{full_name}|{proper} {proper}|{proper}")
            )
        case "address":
            return _fill_template(random, _choose_option(random, _ADDRESS_TEMPLATES))
        case "dashed_id":
            return "-".join(
                random_string(string.digits, size, size) for size in (3, 2, 4)
            )
        case _:
            prefixed = random_string(string.ascii_uppercase, 0, 2) + random_string(
                string.digits, 7, 20
            )
            return random.choice([_generate_value(random, "dashed_id"), prefixed])

"""Synthetic labelled training data for the PII tagger. All names, secrets and numbers are randomly generated."""

from __future__ import annotations

import random
import string

from reelrank.llm.personal_graph import LEXICON
from reelrank.llm.personal_patterns import Span

# A field named after a PII kind is labelled as that kind. Its value is fixed within a text, so it can be repeated.
PERSONAL_PHRASES = (
    "{Title} {name:family}",
    "{Title}. {name:family}",
    "{Title}. {name:rare}",
    "{Address} {Title}. {name:family}",
    "{name:common}",
    "{address} {name:rare}",
    "{Address}: {name:common}",
    "{address} {link} {name:rare}",
    '{secret_cue} = "{secret:code}"',
    "{secret_cue}={secret:code}",
    "{secret_cue}={secret:word}",
    "{SECRET_CUE}: {secret:code}",
    "{secret_cue} {link} {secret:code}",
    "{secret_cue} {secret:code}",
    "{secret:key}",
    "{word}. {secret:key} {Word}",
    "{word}.\n{secret:key} {Word}",
    "{WORD} | {secret:key} | {number:long} | {WORD}",
    "{number_cue} {number:grouped}",
    "{number_cue}: {number:grouped}",
    "{number_cue} {link} {number:grouped}",
    "{number:long}",
    "{word} {number:long} {Word}",
)
HARMLESS_PHRASES = (
    "{Word} {Word}",
    "{Word} {Word} {Word} {Word}",
    "{Word}, {public} {small}.{small}",
    "{WORD} {WORD}-{WORD} {small}.{small}",
    "{WORD}!! {WORD}!! {WORD}!!",
    "{topic} {topic} {topic} {topic} {topic} {topic}",
    "{topic} {word} {word} {topic}",
    "{Word} {topic}.\n{Word} {topic}.\n{Word} {topic}.",
    "{word} {word} {topic}. {topic}. {topic}. {topic}",
    "{word} {Word}. {Word} {word}",
    "{word}. | {Word}. | {topic} | {word}, | {topic}, | {word}",
    "{word}### {word}.### {Word}### {word}",
    "{Word} {word} {Word}",
    "{word} | {Word} | {Word} | {word}",
    "{Word} | {Word} | {Word} {word}",
    "{Word}, {Word}, {Word} {word}",
    "{topic}, {topic}, {topic}, {topic}",
    "{word}. {Given} {word}",
    "{word}.\n{Given}, {word}",
    "{word}. {Given}",
    "{Link} {Link} {Link} {Link} {Link} {Link}",
    "{Word} {link} {Word} {Word}",
    "{Word}{Word} {word}",
    "{word} {word}{Word}",
    "{year}",
    "{year}-{small}-{small}",
    "{small} {word} {small}{small}",
    "{public} {code}",
    "{public} {digits}",
    "{secret_cue} {word}",
    "{secret_cue} {link} {word}",
    "{address} {word} {Word}",
    "{title} {word}",
    "{number_cue} {word} {small}",
    "{word}-{word}{small} {Initial}",
)
PHRASE_PREFIXES = ("{Word} {word} ", "{Word} {word}, ", "")
PHRASE_SUFFIXES = (" {word}. ", " {word}.\n", ", {word}. ", ". ", ".\n", "\n")
NUMBER_FORMATS = (
    "###-###-####",
    "### ### ####",
    "###-##-####",
    "#### #### ####",
    "########",
    "###) ###-####",
)


def generate_examples(n_texts: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate labelled texts that mix random words, PII and non-PII phrases, and PII repeated without context cues."""
    rng = random.Random(seed)
    return [_ExampleBuilder(rng).write() for _ in range(n_texts)]


class _ExampleBuilder:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._text = ""
        self._spans = []
        family_name = self._word().capitalize()
        self._topic = self._word().capitalize()
        self._personal = {
            "family": family_name,
            "rare": f"{self._word().capitalize()} {family_name}",
            "common": f"{rng.choice(LEXICON['given']).capitalize()} {family_name}",
            "code": self._code(),
            "word": self._word(),
            "key": "AKIA" + self._draw(string.ascii_uppercase + "234567", 16),
            "grouped": "".join(
                self._draw(string.digits, 1) if c == "#" else c
                for c in rng.choice(NUMBER_FORMATS)
            ),
            "long": self._draw(string.digits, rng.randint(12, 19)),
        }

    def write(self) -> tuple[str, list[Span]]:
        rng = self._chance
        phrases = rng.sample(PERSONAL_PHRASES, rng.randint(0, 2))
        for field, repeat_template in (
            ("{name:", "{name:family}"),
            ("{secret:code}", "{secret:code}"),
        ):
            phrases += (
                [repeat_template]
                * rng.randint(0, 3)
                * any(field in phrase for phrase in phrases)
            )
        phrases += rng.sample(HARMLESS_PHRASES, 4)
        rng.shuffle(phrases)
        for phrase in phrases:
            self._add(
                rng.choice(PHRASE_PREFIXES) + phrase + rng.choice(PHRASE_SUFFIXES)
            )
        return self._text, self._spans

    def _add(self, template: str) -> None:
        for literal, field, variant, _ in string.Formatter().parse(template):
            self._text += literal
            value = (
                self._personal[variant]
                if variant
                else self._harmless(field) if field else ""
            )
            if variant:
                self._spans.append(
                    Span(field, len(self._text), len(self._text) + len(value))
                )
            self._text += value

    def _harmless(self, field: str) -> str:
        """Generate a non-PII value for the field, matching the letter case of the field name."""
        generators = {
            "word": self._word,
            "code": self._code,
            "topic": lambda: self._topic,
            "initial": lambda: self._word()[0],
            "small": lambda: str(self._chance.randint(0, 31)),
            "year": lambda: str(self._chance.randint(1900, 2030)),
            "digits": lambda: self._draw(string.digits, self._chance.randint(3, 13)),
        }
        name = field.lower()
        value = (
            generators[name]()
            if name in generators
            else self._chance.choice(LEXICON[name.removesuffix("_cue")])
        )
        return (
            value.upper()
            if field.isupper()
            else value.capitalize() if field.istitle() else value
        )

    def _word(self) -> str:
        n_syllables = self._chance.randint(2, 4)
        return "".join(
            self._draw("bdfgklmnprstvz", 1) + self._draw("aeiou", 1)
            for _ in range(n_syllables)
        )

    def _code(self) -> str:
        alphabet = self._chance.choice(
            ("0123456789abcdef", string.ascii_letters + string.digits)
        )
        prefix = self._chance.choice(
            ("", "", "", self._word() + "_", self._word() + "-")
        )
        return (
            prefix
            + self._draw(alphabet, self._chance.choice((7, 11, 17, 31, 39)))
            + self._draw(string.digits, 1)
        )

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self._chance.choices(alphabet, k=length))

"""Synthetic labelled training examples for the secret tagger.

Real credentials cannot be collected for training, so random credentials in common formats and hard
negatives (harmless look-alikes) are inserted into configuration lines and prose from the corpus.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator, Sequence

# A text and the (start, end) code point offsets of each secret in it.
Example = tuple[str, list[tuple[int, int]]]

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SERVICE_PREFIXES = "ghp_ gho_ ghs_ glpat- xoxb- xoxp- sk- sk_live_ rk_live_ npm_ hf_ pypi- AIza".split()
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey auth credential access_key client_secret "
    "private_key db_password auth_token secret_key"
).split()
_PLAIN_NAMES = "id uuid commit version build order ref name host path user email date port mode request_id".split()
_PLAIN_WORDS = (
    "the of and to in is was for with that report service account update value public reset required expired "
    "missing stored changed configuration administrator internationalization responsibilities"
).split()
_ASSIGNMENTS = (
    '{} = "|"',
    "{}='|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    '{} := "|";',
    "--{} |",
)
_SECRET_PHRASES = (
    "the {} is |",
    "my {} is |",
    "Authorization: Bearer |",
    "postgres://admin:|@db.example.com/main",
)


def generate_examples(
    prose: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Generate ``count`` examples deterministically. ``prose`` must not contain secrets."""
    generator = _ExampleGenerator(
        random.Random(seed),
        [words for text in prose if (words := text.split())] or [_PLAIN_WORDS],
    )
    return (generator.example() for _ in range(count))


class _ExampleGenerator:
    def __init__(self, rng: random.Random, prose: list[list[str]]) -> None:
        self.chance, self.prose = rng, prose

    def example(self) -> Example:
        is_config = self.chance.random() < 0.3
        text = "" if is_config else self._words(0, 20)
        spans = []
        for _ in range(self.chance.randint(1, 4 if is_config else 2)):
            is_secret = self.chance.random() < 0.45
            template, value = self._secret() if is_secret else self._look_alike()
            prefix, suffix = template.split("|")
            text += prefix
            if is_secret:
                spans.append((len(text), len(text) + len(value)))
            text += (
                value
                + suffix
                + (
                    "\n"
                    if is_config
                    else self._pick(" ", " ", " ", ". ", ", ", ".\n", "\n")
                )
            )
            text += "" if is_config else self._words(0, 14)
        return text, spans

    def _secret(self) -> tuple[str, str]:
        """Return a template and a secret value to substitute for its ``|`` placeholder."""
        if self.chance.random() < 0.35:
            return "|", self._recognisable_key()
        value = self._pick(
            self._recognisable_key(), self._password(), self._text(_HEX, 16, 64)
        )
        return self._frame(_ASSIGNMENTS + _SECRET_PHRASES, _SECRET_NAMES), value

    def _recognisable_key(self) -> str:
        return self._pick(
            self._pick(*_SERVICE_PREFIXES) + self._text(_BASE62, 20, 48),
            self._pick(*_SERVICE_PREFIXES) + self._text(_BASE62 + "-_", 20, 40),
            f"{self._pick('xoxb', 'xoxp')}-{self._digits(10, 13)}-{self._digits(10, 13)}-{self._text(_BASE62, 24, 32)}",
            ".".join(
                prefix + self._text(_BASE62 + "-_", 20, 44)
                for prefix in ("eyJ", "eyJ", "")
            ),
            self._pick("AKIA", "ASIA")
            + self._text(string.ascii_uppercase + "234567", 16, 16),
            self._text(_BASE62 + "+/", 32, 64) + self._pick("", "", "=", "=="),
            self._text(_BASE62, 24, 48),
            self._text(self._pick(_HEX, _HEX.upper()), 32, 64),
        )

    def _password(self) -> str:
        return self._pick(
            self._text(_BASE62, 7, 18) + self._digits(1, 1),
            self._text(_BASE62, 3, 8)
            + self._text("!#$%^&*", 1, 1)
            + self._digits(1, 2)
            + self._text(_BASE62, 3, 8),
            self._pick(*_PLAIN_WORDS[10:]).title() + self._digits(2, 4),
        )

    def _look_alike(self) -> tuple[str, str]:
        word = self._word()
        other_word = self._word()
        plain_word = self._pick(*_PLAIN_WORDS)
        if self.chance.random() < 0.25:
            placeholder = self._pick(
                "None",
                "null",
                "true",
                "",
                "********",
                f"${{{plain_word.upper()}}}",
                f"get_{plain_word}()",
            )
            return self._pick(
                (self._frame(_ASSIGNMENTS, _SECRET_NAMES), placeholder),
                (
                    self._frame(("the {} is |", "{} |", "a {} of |"), _SECRET_NAMES),
                    self._pick(word, plain_word),
                ),
            )
        digits = self._digits
        value = self._pick(
            str(uuid.UUID(int=self.chance.getrandbits(128))),
            self._text(_HEX, 6, 12),
            digits(1, 12),
            digits(13, 20),
            f"20{digits(2, 2)}-0{digits(1, 1)}-1{digits(1, 1)}{self._pick('', 'T10:20:30Z')}",
            f"v{digits(1, 2)}.{digits(1, 2)}.{digits(1, 2)}{self._pick('', '-rc1')}",
            f"+1 ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}",
            ".".join(digits(1, 3) for _ in range(4)),
            f"{word}{self._pick('.', '', '_')}{digits(0, 4)}@{plain_word}{digits(0, 1)}.example.com",
            f"https://www.example.org/{word}/{other_word}-{digits(1, 6)}.html",
            f"/usr/lib/{plain_word}{digits(0, 2)}/{word}_{other_word}.py",
            f"{self._text(string.ascii_uppercase, 2, 4)}{self._pick('', '-')}{digits(2, 20)}",
            plain_word
            + "".join(
                part.title() for part in self.chance.sample(_PLAIN_WORDS[10:], 2)
            ),
            self._pick(str.lower, str.upper, str.title)(
                word + other_word + self._word() + self._word()
            ),
            word + self._text("!#$%&*", 1, 1) * 3,
        )
        return self._pick("|", "|", self._frame(_ASSIGNMENTS, _PLAIN_NAMES)), value

    def _frame(self, templates: Sequence[str], names: Sequence[str]) -> str:
        return self._pick(*templates).format(
            self._pick(str.lower, str.lower, str.upper)(self._pick(*names))
        )

    def _words(self, fewest: int, most: int) -> str:
        words = self._pick(*self.prose)
        start = self.chance.randrange(len(words))
        return "".join(
            f"{word} "
            for word in words[start : start + self.chance.randint(fewest, most)]
        )

    def _word(self) -> str:
        return "".join(filter(str.isalpha, self._pick(*self._pick(*self.prose))))

    def _text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.chance.choices(alphabet, k=self.chance.randint(min_length, max_length))
        )

    def _digits(self, fewest: int, most: int) -> str:
        return self._text(string.digits, fewest, most)

    def _pick(self, *options):
        return self.chance.choice(options)

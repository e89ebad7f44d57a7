"""Detection, validation and format-preserving encryption for each supported PII format.

Each format's function returns the pseudonym for a matched string, or None if validation fails.
Punctuation is excluded from the permutation, so differently formatted copies of a value stay linked.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache

from flowtrace.llm.feistel import FeistelCipher

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAME_PATTERN = (
    f"(?P<month>{'|'.join(_MONTHS)}|{'|'.join(name[:3] for name in _MONTHS)})"
)
_DAY = "(?P<day>[0-9]{1,2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_YEAR = "(?P<year>[0-9]{4})"
# Patterns are tried in order; the first that yields a valid date determines the format.
_DATE_PATTERNS = (
    f"{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY}[-/.]{_MONTH}[-/.]{_YEAR}",
    f"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}",
    f"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}",
)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _replace_matches(text: str, pattern: str, replacements: Iterable[object]) -> str:
    """Replace each match of ``pattern`` with the next value from ``replacements``."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: str(next(replacements)), text)


def _permute_digits(
    cipher: FeistelCipher, digits: Sequence[int], tweak: str, invariant: Callable = len
) -> list[int]:
    return cipher.permute_symbols(digits, [range(10)] * len(digits), tweak, invariant)


@cache
def _alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block, or the input if not alphanumeric."""
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(character)
    )


def _permute_text(cipher: FeistelCipher, text: str, tweak: str) -> str:
    """Permute letters and digits within their alphabets. ASCII case is preserved and does not affect the mapping."""
    folded = [
        character.lower() if character.isascii() else character for character in text
    ]
    permuted = cipher.permute_symbols(folded, list(map(_alphabet, folded)), tweak)
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(text, permuted, strict=True)
    )


def email(cipher: FeistelCipher, text: str) -> str:
    address, dot, tld = text.rpartition(".")
    return _permute_text(cipher, address, "email") + dot + tld


def iban_remainder(compact: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def iban(cipher: FeistelCipher, text: str) -> str | None:
    """Pseudonymise an IBAN and recompute its check digits, preserving the country and any trailing non-IBAN groups."""
    compact = text.replace(" ", "")
    if len(compact) < 15 or not "02" <= compact[2:4] <= "98":
        return None
    if iban_remainder(compact) != 1:
        head, separator, tail = text.rpartition(" ")
        return (
            head_pseudonym := iban(cipher, head)
        ) and head_pseudonym + separator + tail
    country = compact[:2]
    account = _permute_text(cipher, compact[4:], f"iban {compact[:2]}")
    return _replace_matches(
        text,
        r"\S",
        f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}",
    )


def luhn_remainder(digits: Sequence[int]) -> int:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _permute_card(cipher: FeistelCipher, text: str) -> str:
    """Permute a card number, preserving the first digit (the card network) and the Luhn remainder."""
    digits = _digits(text)
    remainder = luhn_remainder(digits)
    permuted = [
        digits[0],
        *_permute_digits(cipher, digits[1:-1], f"card {digits[0]} {remainder}"),
    ]
    return _replace_matches(
        text, "[0-9]", [*permuted, (remainder - luhn_remainder([*permuted, 0])) % 10]
    )


def card(cipher: FeistelCipher, text: str) -> str | None:
    return _permute_card(cipher, text) if luhn_remainder(_digits(text)) == 0 else None


def mistyped_card(cipher: FeistelCipher, text: str) -> str | None:
    """Pseudonymise 16 digits that fail the Luhn check, as they may be a mistyped card. The result stays invalid."""
    return _permute_card(cipher, text) if luhn_remainder(_digits(text)) != 0 else None


def social_security_number(cipher: FeistelCipher, text: str) -> str | None:
    def is_valid(digits: Sequence[int]) -> bool:
        return bool(
            re.fullmatch(
                r"(?!000|666|9)...(?!00)..(?!0000)....", "".join(map(str, digits))
            )
        )

    digits = _digits(text)
    return (
        _replace_matches(
            text, "[0-9]", _permute_digits(cipher, digits, "ssn", is_valid)
        )
        if is_valid(digits)
        else None
    )


def phone(cipher: FeistelCipher, text: str) -> str | None:
    """Pseudonymise a phone number, preserving the country code prefix and North American dialability."""

    def is_dialable(digits: Sequence[int]) -> bool:
        return digits[0] > 1 and digits[3] > 1

    digits = _digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    if digits[:-10] == [1] or not text.startswith("+"):
        permuted = digits[:-10] + _permute_digits(
            cipher, digits[-10:], "phone", is_dialable
        )
    else:
        permuted = digits[:2] + _permute_digits(
            cipher, digits[2:], f"phone {digits[:2]}"
        )
    return _replace_matches(text, "[0-9]", permuted)


def ip_address(cipher: FeistelCipher, text: str) -> str | None:
    """Pseudonymise an IPv4 address, preserving each octet's digit count and zero padding."""
    parts = text.split(".")
    octets = list(map(int, parts))
    if max(octets) > 255:
        return None
    alphabets = [
        (range(10), range(10, 100), range(100, 256))[len(str(octet)) - 1]
        for octet in octets
    ]
    permuted = cipher.permute_symbols(octets, alphabets, "ip")
    return ".".join(
        str(octet).zfill(len(part)) for octet, part in zip(permuted, parts, strict=True)
    )


def calendar_date(cipher: FeistelCipher, text: str) -> str | None:
    """Map a date to a valid date between ``FIRST_DATE`` and ``LAST_DATE`` in the same format."""
    if not (parsed := _parse_date(text)):
        return None
    match, parsed_date = parsed
    day_offset = (parsed_date - FIRST_DATE).days
    n_days = (LAST_DATE - FIRST_DATE).days + 1
    while True:
        day_offset = cipher.permute(day_offset, n_days, "date")
        pseudonym = _format_date(
            match, date.fromordinal(FIRST_DATE.toordinal() + day_offset)
        )
        # Only day-first dates with slashes can need a retry, as the result may parse as month-first.
        if _parse_date(pseudonym)[0].re == match.re:
            return pseudonym


def _parse_date(text: str) -> tuple[re.Match, date] | None:
    for match in filter(
        None, (re.fullmatch(pattern, text) for pattern in _DATE_PATTERNS)
    ):
        month = match["month"]
        month = (
            int(month)
            if month.isdigit()
            else [name[:3] for name in _MONTHS].index(month[:3]) + 1
        )
        try:
            parsed_date = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if FIRST_DATE <= parsed_date <= LAST_DATE:
            return match, parsed_date
    return None


def _format_date(template: re.Match, value: date) -> str:
    if template["month"].isdigit():
        width = min(len(template["month"]), len(template["day"]))
        month = str(value.month).zfill(width)
    else:
        width = 2 if template["day"].startswith("0") else 1
        month = _MONTHS[value.month - 1][: None if template["month"] in _MONTHS else 3]
    parts = {"year": value.year, "month": month, "day": str(value.day).zfill(width)}
    return _replace_matches(
        template[0], r"\w+", (parts[name] for name in sorted(parts, key=template.start))
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so it cannot match inside a longer word or decimal number. A time suffix may follow."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{pattern})(?!\.?[0-9]|(?!T[0-9])[A-Za-z])"
    )


_SIXTEEN_DIGITS_PATTERN = r"[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
# Earlier formats take precedence when matches overlap.
FORMATS: dict[str, tuple[re.Pattern, Callable[[FeistelCipher, str], str | None]]] = {
    "email": (
        re.compile(r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}"),
        email,
    ),
    "iban": (
        _compile_with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        iban,
    ),
    "card": (
        _compile_with_boundaries(
            rf"(?<!\+)[0-9]{{13,19}}|{_SIXTEEN_DIGITS_PATTERN}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}"
        ),
        card,
    ),
    "mistyped_card": (_compile_with_boundaries(_SIXTEEN_DIGITS_PATTERN), mistyped_card),
    "ssn": (
        _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        social_security_number,
    ),
    "ip": (_compile_with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), ip_address),
    "date": (
        _compile_with_boundaries(re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS))),
        calendar_date,
    ),
    "phone": (
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"
        ),
        phone,
    ),
}

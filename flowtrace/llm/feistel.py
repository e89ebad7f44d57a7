"""Keyed permutations of finite sets: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

ROUNDS = 10
Symbol = TypeVar("Symbol")


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher with one permutation per ``tweak`` and domain size. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Apply the permutation to an integer in ``[0, domain_size)``.

        The network permutes a slightly larger domain whose size is a perfect square. Cycle walking
        reapplies it until the result is in range, which takes fewer than two iterations on average.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        round_key = hmac.digest(self.key, f"{domain_size:x}:{tweak}".encode(), "sha256")
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(
                    round_key + f"{round_index}:{half:x}".encode()
                ).digest(digest_size)
            )

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
        invariant: Callable[[Sequence[Symbol]], object] = len,
    ) -> list[Symbol]:
        """Apply the permutation to a sequence, preserving each position's alphabet and the value of ``invariant``."""
        value = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = value = self.permute(value, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[index])
            if invariant(permuted) == invariant(symbols):
                return permuted

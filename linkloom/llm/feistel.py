"""Keyed permutations over integer domains of any size, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_NUM_ROUNDS = 12


@dataclass(frozen=True)
class Permutation:
    """A family of permutations derived from a secret `key`. Set `backwards` to apply their inverses."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map `value` to another integer below `size` that satisfies `is_allowed`.

        Each `tweak` selects an independent permutation. The network arranges the domain in a single secret cycle
        and maps `value` to the next allowed integer, so there are no fixed points unless only one value is allowed.
        """
        network = _FeistelNetwork(
            hmac.digest(self.key, f"{size:x}/{tweak}".encode(), "sha256"), size
        )
        position = network.encrypt(value)
        while True:
            position = (position + (-1 if self.backwards else 1)) % network.side**2
            if (value := network.decrypt(position)) < size and is_allowed(value):
                return value

    def symbols[T](
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute `symbols` as one mixed-radix integer, keeping each symbol within the alphabet for its position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]


class _FeistelNetwork:
    """A balanced Feistel network whose domain size is the smallest perfect square >= `size`."""

    def __init__(self, key: bytes, size: int) -> None:
        self._key = key
        self.side = math.isqrt(size - 1) + 1

    def encrypt(self, value: int) -> int:
        left, right = divmod(value, self.side)
        for round_idx in range(_NUM_ROUNDS):
            left, right = right, (left + self._scramble(round_idx, right)) % self.side
        return left * self.side + right

    def decrypt(self, value: int) -> int:
        left, right = divmod(value, self.side)
        for round_idx in reversed(range(_NUM_ROUNDS)):
            left, right = (right - self._scramble(round_idx, left)) % self.side, left
        return left * self.side + right

    def _scramble(self, round_idx: int, half: int) -> int:
        # Use 16 extra bytes to make modulo bias negligible.
        num_bytes = self.side.bit_length() // 8 + 17
        return int.from_bytes(
            hashlib.shake_256(
                self._key + bytes([round_idx]) + half.to_bytes(num_bytes)
            ).digest(num_bytes)
        )

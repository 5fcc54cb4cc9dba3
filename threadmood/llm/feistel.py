"""Keyed permutations of any finite set, using a Feistel network with cycle walking.

Follows Black and Rogaway (2002), with keyed SHAKE-256 as the round function.
"""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Permutation:
    """A permutation of ``range(size)`` that depends on a secret ``key`` and a public ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
        self._half_bytes = math.ceil(self._half_bits / 8)
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size}:".encode()
        )

    def forward(self, number: int) -> int:
        """Apply the permutation to ``number``."""
        return self._walk(number, range(ROUNDS))

    def backward(self, number: int) -> int:
        """Apply the inverse permutation to ``number``."""
        return self._walk(number, range(ROUNDS - 1, -1, -1))

    def advance(self, number: int, steps: int) -> int:
        """Step along a single secret cycle over the whole domain, which avoids fixed points."""
        return self.backward((self.forward(number) + steps) % self._size)

    def _walk(self, number: int, rounds: range) -> int:
        """Cycle-walk: re-encrypt over a power-of-four domain until the result is in range."""
        mask = (1 << self._half_bits) - 1
        while True:
            left = number >> self._half_bits
            right = number & mask
            for round_index in rounds:
                hasher = self._keyed.copy()
                hasher.update(bytes([round_index]) + right.to_bytes(self._half_bytes))
                left, right = right, left ^ (
                    int.from_bytes(hasher.digest(self._half_bytes)) & mask
                )
            number = right << self._half_bits | left
            if number < self._size:
                return number


def permute_fields(
    key: bytes, steps: int, tweak: str, values: Sequence, choices: Sequence[Sequence]
) -> list:
    """Jointly permute a tuple of values, keeping each within its own ``choices``.

    ``steps=-1`` inverts ``steps=1``. Raises ``ValueError`` if a value is not among its choices.
    """
    rank = 0
    for value, domain in zip(values, choices, strict=True):
        rank = rank * len(domain) + domain.index(value)
    rank = Permutation(key, tweak, math.prod(map(len, choices))).advance(rank, steps)
    permuted = []
    for domain in reversed(choices):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]

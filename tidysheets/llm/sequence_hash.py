"""Spark SQL expression builders for polynomial hashes that support concatenation and prefix removal.

In each of several lanes, the fingerprint of items `x0, x1, ...` is `hash(x0) + hash(x1) * base + ...` modulo a prime
(Karp and Rabin, 1987). A (fingerprint, length) pair forms a monoid under concatenation, and because the base has a
modular inverse, a prefix can also be removed. Neither operation needs the original items.
"""

import random
from dataclasses import dataclass, replace

from tidysheets.functions.text import array_of, comma_join


@dataclass(frozen=True)
class SequenceHash:
    """Polynomial hash whose fingerprints are arrays of `lanes` integers modulo `prime`.

    The product of any two such integers must fit in 63 bits.
    """

    lanes: int = 4
    prime: int = 2**31 - 1

    def wider(self) -> "SequenceHash":
        """Return a hash with twice as many lanes."""
        return replace(self, lanes=2 * self.lanes)

    def empty(self) -> str:
        """Return the fingerprint of an empty sequence."""
        return array_of(["0L"] * self.lanes)

    def single(self, *fields: str) -> str:
        """Return the fingerprint of a single item with the given fields."""
        return array_of(
            f"pmod(xxhash64({lane}, {comma_join(fields)}), {self.prime}L)"
            for lane in range(self.lanes)
        )

    def moved(self, fingerprint: str, offset: str) -> str:
        """Shift a fingerprint by `offset` items, giving its contribution to a longer sequence's fingerprint."""
        return self._scaled(fingerprint, self._bases(), offset)

    def from_sums(self, lane_sums: list[str]) -> str:
        """Return a sequence's fingerprint from the per-lane sums of its shifted parts (see `moved`)."""
        return array_of(f"{lane_sum} % {self.prime}L" for lane_sum in lane_sums)

    def joined(self, left: str, left_length: str, right: str) -> str:
        """Return the fingerprint of the concatenation of two sequences."""
        return f"zip_with({left}, {self.moved(right, left_length)}, (x, y) -> (x + y) % {self.prime}L)"

    def rest(self, fingerprint: str, prefix: str, prefix_length: str) -> str:
        """Return the fingerprint of the suffix that remains after removing a prefix."""
        difference = (
            f"zip_with({fingerprint}, {prefix}, (x, y) -> pmod(x - y, {self.prime}L))"
        )
        return self._scaled(
            difference,
            [pow(base, -1, self.prime) for base in self._bases()],
            prefix_length,
        )

    def _bases(self) -> list[int]:
        return [
            random.Random(lane).randrange(2, self.prime) for lane in range(self.lanes)
        ]

    def _scaled(self, fingerprint: str, bases: list[int], exponent: str) -> str:
        square_and_multiply = (
            f"power * power % {self.prime}L * if(digit = '1', b, 1L) % {self.prime}L"
        )
        power_expr = f"aggregate(split(bin({exponent}), ''), 1L, (power, digit) -> {square_and_multiply})"
        bases_expr = array_of(f"{base}L" for base in bases)
        return f"zip_with({fingerprint}, {bases_expr}, (x, b) -> x * {power_expr} % {self.prime}L)"

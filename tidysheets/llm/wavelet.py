"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): stores a sequence as one bit plane per bit position.

Each plane holds one bit of every symbol, most significant first, after the symbols have been stably sorted by the
higher bits. Equal symbols therefore end up contiguous, and rank and select map positions down and up the planes.
"""

from functools import cached_property

import numpy as np

BLOCK_BITS = 512

# Symbols per scan chunk, sized so that temporary arrays fit in the CPU cache.
SCAN_SYMBOLS = 2**16
SELECTS_AT_ONCE = 2**13


class BitPlane:
    """Packed bit vector with a cumulative popcount per block, so rank and select only need to read one block."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self.blocks = packed.view(np.uint64).reshape(-1, BLOCK_BITS // 64)

    @cached_property
    def ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.blocks).sum(axis=1), dtype=np.int64)]
        )

    @property
    def zeros(self) -> int:
        return self.size - int(self.ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        bits_per_word = np.clip(
            offset[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        masked_words = self.blocks[block] & ~(np.uint64(2**64 - 1) << bits_per_word)
        return self.ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th (zero-based) occurrence of `bit` for each n in `ranks`."""
        prefix_counts = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        block = np.searchsorted(prefix_counts, ranks, side="right") - 1
        matches = (
            np.unpackbits(self.blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        exceeds_rank = (
            matches.cumsum(axis=1, dtype=np.int16)
            > (ranks - prefix_counts[block])[:, None]
        )
        return block * BLOCK_BITS + exceeds_rank.argmax(axis=1)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of `size` unsigned integers, backed by the serialized `planes` that `build` returns."""

    def __init__(self, planes: bytes, size: int):
        rows = np.frombuffer(planes, np.uint8).reshape(-1, _plane_bytes(size))
        self.planes = [BitPlane(row, size) for row in rows]
        self.size = size

    @staticmethod
    def build(symbols: np.ndarray) -> bytes:
        """Serialize a sequence as bit planes, one per bit of its largest symbol."""
        max_symbol = int(symbols.max(initial=1))
        planes = np.zeros(
            (max_symbol.bit_length(), _plane_bytes(len(symbols))), np.uint8
        )
        symbols = symbols.astype(np.min_scalar_type(max_symbol))
        for plane, bit_idx in zip(planes, reversed(range(len(planes)))):
            zeros, ones = [symbols[:0]], []
            for offset in range(0, len(symbols), SCAN_SYMBOLS):
                chunk = symbols[offset : offset + SCAN_SYMBOLS]
                bits = (chunk & (1 << bit_idx)) != 0
                plane[offset // 8 : (offset + len(chunk) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            np.concatenate(zeros + ones, out=symbols)
        return planes.tobytes()

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts bottom-up. Much faster than `access` on every position."""
        source, target = np.zeros(
            (2, self.size), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for bit_idx, plane in enumerate(reversed(self.planes)):
            zero_pos, one_pos = 0, plane.zeros
            source[one_pos:] |= 1 << bit_idx
            for offset in range(0, self.size, SCAN_SYMBOLS):
                chunk = target[offset : offset + SCAN_SYMBOLS]
                bits = np.unpackbits(
                    plane.packed[offset // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                chunk[zeros], chunk[ones] = (
                    source[zero_pos : zero_pos + len(zeros)],
                    source[one_pos : one_pos + len(ones)],
                )
                zero_pos = zero_pos + len(zeros)
                one_pos = one_pos + len(ones)
            source, target = target, source
        return source

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return symbols

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `symbol` in the range `[start, stop)`."""
        span_start, span_stop = self._span(
            symbol, start, self.size if stop is None else stop
        )
        return span_stop - span_start

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return all positions of `symbol` in ascending order."""
        positions = np.arange(*self._span(symbol, 0, self.size))
        for offset in range(0, len(positions), SELECTS_AT_ONCE):
            batch = positions[offset : offset + SELECTS_AT_ONCE]
            for bit_idx, plane in enumerate(reversed(self.planes)):
                bit = symbol >> bit_idx & 1
                batch[:] = plane.select(bit, batch - bit * plane.zeros)
        return positions

    def _span(self, symbol: int, start: int, stop: int) -> tuple[int, int]:
        """Map the occurrences of `symbol` in `[start, stop)` to their contiguous range after the last plane's sort."""
        if not 0 <= symbol < 2 ** len(self.planes):
            return 0, 0
        bounds = np.array([start, stop])
        for plane, bit_idx in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.descend(bounds, symbol >> bit_idx & 1)
        return int(bounds[0]), int(bounds[1])


def _plane_bytes(size: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks so that a rank query at `size` stays in bounds."""
    return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8

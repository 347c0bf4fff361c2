"""Elias-Fano encoding: stores n sorted integers up to U in about 2 + log2(U / n) bits each, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256

# Header fields: value count, low bits per value, and word count of the high bit vector.
_HEADER = struct.Struct("<QII")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Low bits are bit-packed in `low`, and value i sets bit i + (its high bits) of `high`.

    Decoding value i requires a select query for the i-th set bit. `samples` stores the position of every 256th
    set bit as a uint32.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]) or len(values) >= 2**30:
            raise ValueError(
                "Elias-Fano coding takes under 2^30 numbers in rising order."
            )
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.zeros((count, low_bits), bool)
        for bit in range(low_bits):
            low[:, bit] = values >> bit & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        high = np.zeros(positions[-1] + 1 if count else 0, bool)
        high[positions] = True
        return cls(
            count,
            low_bits,
            _pack_words(low.ravel()),
            _pack_words(high),
            positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    def __len__(self) -> int:
        return self.count

    def take(self, indices) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"There are {self.count} numbers.")
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self.low_bits | self._low_part(indices)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank.

        Starts at the preceding sample, scans forward word by word, then binary searches within the word.
        """
        sample_positions = self.samples[ranks // SAMPLE_INTERVAL].astype(np.uint64)
        word_index = (sample_positions // 64).astype(np.int64)
        to_skip = ranks % SAMPLE_INTERVAL
        bits = self.high[word_index] >> sample_positions % 64 << sample_positions % 64
        pending = np.arange(len(ranks))
        while len(
            pending := pending[to_skip[pending] >= np.bitwise_count(bits[pending])]
        ):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_index[pending] += 1
            bits[pending] = self.high[word_index[pending]]
        position = word_index * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & (_ONE << half_width) - _ONE)
            in_upper_half = to_skip >= lower_popcount
            to_skip -= in_upper_half * lower_popcount
            position += in_upper_half * half_width
            bits = np.where(in_upper_half, bits >> half_width, bits)
        return position

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = np.divmod(indices.astype(np.uint64) * self.low_bits, 64)
        next_word_bits = self.low[word_index + 1] << 1 << 63 - shift
        return (self.low[word_index] >> shift | next_word_bits) & (
            _ONE << self.low_bits
        ) - _ONE

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialize from a binary stream, consuming exactly the bytes produced by `to_bytes`."""
        count, low_bits, high_words = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read(8 * _word_count(count * low_bits)), "<u8")
        high = np.frombuffer(stream.read(8 * high_words), "<u8")
        return cls(
            count,
            low_bits,
            low,
            high,
            np.frombuffer(stream.read(4 * -(-count // SAMPLE_INTERVAL)), "<u4"),
        )


def _word_count(n_bits: int) -> int:
    """Return the 64-bit word count for `n_bits`, plus a padding word because reads also access the next word."""
    return n_bits // 64 + 2


def _pack_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * _word_count(len(bits)) - len(packed))).view("<u8")
